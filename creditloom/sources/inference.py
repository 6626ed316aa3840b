"""CSV schema inference from per-file headers and a full scan of the values.

Spark's built-in inference uses one header for all files and accepts numbers such as `1.5d`. Here
each file uses its own header, and a column gets the narrowest type that fits all of its values. The
types are ordered by width, so taking the maximum merges them within a task, a file or a source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import array_of, case_by_value, literal
from creditloom.operators.frames import (
    aggregate,
    collect_bounded,
    select_columns,
    with_expressions,
)
from creditloom.operators.lookup import lookup_join
from creditloom.session import checkpointed
from creditloom.sources.csv_lines import DECIMAL_PATTERN
from creditloom.sources.csv_records import split_fields_strict

# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")
EMPTY_COLUMN_TYPE = "double"
MISSING_VALUES = "('', 'NaN')"

# Total across all sources. Only column metadata is collected to the driver, to build the schemas.
MAX_COLUMNS = 100_000

LINEAGE_COLUMNS = ("_file_name", "_line_no")
COLUMNS_SCHEMA = "name string, kind string, stored_as string"

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_FILE_KEY_EXPR = "struct(source, file_name)"
_NAME_BYTES = 24


class InferredColumn(NamedTuple):
    """A column's header `name`, inferred data type (`kind`) and output name (`stored_as`)."""

    name: str
    kind: str
    stored_as: str


@dataclass(frozen=True)
class ParsedCsvFiles:
    """Records (`source`, `file_name`, `line_no`, `line_text`) validated against their file header.

    `records` holds the records after the header, with their `fields` and a `status`: 'quotes' for a
    stray or unclosed quote, 'shape' for a missing or unparseable header or a field count mismatch,
    'header' for a repeated header, and otherwise 'ok'. It also includes unparseable headers.
    """

    headers: DataFrame
    header_bytes: int
    records: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> ParsedCsvFiles:
        """Parse and validate records, using the one with `line_no` 1 as each file's header."""
        split_df = with_expressions(
            lines_df,
            {"file": _FILE_KEY_EXPR, "fields": split_fields_strict("line_text")},
        )
        is_header = "line_no = 1 AND fields IS NOT NULL"
        headers_df = checkpointed(
            split_df.filter(is_header).selectExpr("file", "fields AS names")
        )
        size_expr = (
            f"sum(octet_length(string(struct(*))) + {_NAME_BYTES} * (size(names) + 4))"
        )
        header_bytes = headers_df.selectExpr(size_expr).first()[0] or 0
        status_expr = """CASE WHEN fields IS NULL THEN 'quotes'
            WHEN NOT array_size(fields) <=> array_size(names) THEN 'shape'
            WHEN fields = names THEN 'header' ELSE 'ok' END"""
        data_df = split_df.filter(f"line_no >= 1 AND NOT ({is_header})")
        validated_df = with_expressions(
            lookup_join(data_df, headers_df, "file", header_bytes),
            {"status": status_expr},
        )
        records_df = validated_df.selectExpr(
            "file",
            "line_no",
            "status",
            "IF(status = 'ok', fields, NULL) AS fields",
            "IF(status = 'ok', NULL, line_text) AS line_text",
        )
        return cls(headers_df, header_bytes, records_df)

    def stored(self) -> ParsedCsvFiles:
        """Return a copy with checkpointed records, so multiple consumers do not reparse them."""
        return ParsedCsvFiles(
            self.headers, self.header_bytes, checkpointed(self.records)
        )

    def rejected(self) -> DataFrame:
        """Return the records that are not 'ok', with their lineage, status and raw text."""
        rejected_df = self.records.filter("status != 'ok'")
        return rejected_df.select("file.*", "line_no", "status", "line_text")

    def profile(self) -> DataFrame:
        """Return the non-missing count (`present`) and inferred `type_no` per file and column.

        `type_no` is an index into `INFERRED_TYPES`, or null if the column has no values. If a
        header has duplicate names, the first occurrence is used.
        """
        cells_df = self.records.selectExpr(
            "file", "posexplode_outer(fields) AS (place, value)"
        )
        cell_types_df = cells_df.selectExpr(
            "file.*", "place", f"{_infer_type_index('value')} AS type_no"
        )
        keys = ["source", "file_name", "place"]
        stats_df = aggregate(
            cell_types_df, keys, present="count(type_no)", type_no="max(type_no)"
        )
        names_df = self.headers.selectExpr(
            "file.*", "posexplode(names) AS (place, column_name)"
        )
        first_positions_df = aggregate(
            names_df, ["source", "file_name", "column_name"], place="min(place)"
        )
        return first_positions_df.join(stats_df, keys, "left").selectExpr(
            "source",
            "file_name",
            "column_name",
            "coalesce(present, 0) AS present",
            "type_no",
        )

    def typed(self, source: str, columns: Sequence[InferredColumn]) -> DataFrame:
        """Return a source's 'ok' records as `LINEAGE_COLUMNS` followed by the typed `columns`.

        Columns missing from a file are null.
        """
        names_expr = array_of((literal(column.name) for column in columns), "string")
        positions_expr = f"transform({names_expr}, name -> int(array_position(names, name)) - 1) AS places"
        source_filter = f"file.source = {literal(source)}"
        headers_df = self.headers.filter(source_filter)
        size_bytes = self.header_bytes + 4 * len(columns) * headers_df.count()
        valid_df = self.records.filter(f"status = 'ok' AND {source_filter}")
        field_exprs = (f"get(fields, places[{i}])" for i in range(len(columns)))
        value_exprs = (
            f"cast(IF({field} IN {MISSING_VALUES}, NULL, {field}) AS {column.kind})"
            for field, column in zip(field_exprs, columns)
        )
        joined_df = lookup_join(
            valid_df, headers_df.selectExpr("file", positions_expr), "file", size_bytes
        )
        output_names = (column.stored_as for column in columns)
        return joined_df.selectExpr("file.file_name", "line_no", *value_exprs).toDF(
            *LINEAGE_COLUMNS, *output_names
        )


def merge_source_schemas(profile_df: DataFrame) -> dict[str, list[InferredColumn]]:
    """Merge file schemas per source, sorting columns by name and keeping each one's widest type."""
    merged_df = aggregate(profile_df, ["source", "column_name"], type_no="max(type_no)")
    types_by_source: dict[str, dict[str, str]] = {}
    for source, name, type_index in sorted(
        collect_bounded(merged_df, MAX_COLUMNS, "column names")
    ):
        dtype = EMPTY_COLUMN_TYPE if type_index is None else INFERRED_TYPES[type_index]
        types_by_source.setdefault(source, {})[name] = dtype
    return {
        source: list(
            map(InferredColumn, types, types.values(), _make_unique_names(types))
        )
        for source, types in types_by_source.items()
    }


def detect_schema_drift(
    profile_df: DataFrame, schemas: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compare each file's columns with those that `schemas` declares for its source.

    A column's `drift` is the first matching category: 'added', 'missing' (from the header),
    'empty', 'retyped' or 'same'. `int` and `bigint` are treated as the same type.
    """

    def to_map_expr(types: Mapping[str, str]) -> str:
        pairs = (
            (name, "bigint" if dtype == "int" else dtype)
            for name, dtype in types.items()
        )
        return f"map({', '.join(literal(text) for pair in pairs for text in pair)})"

    map_exprs = {source: to_map_expr(types) for source, types in schemas.items()}
    schema_expr = case_by_value(
        "source", map_exprs, "cast(NULL AS map<string, string>)"
    )
    files_df = profile_df.select("source", "file_name").distinct()
    declared_df = files_df.selectExpr(
        "*", f"explode({schema_expr}) AS (column_name, declared_type)"
    )
    inferred_exprs = {
        "inferred_type": f"get({array_of(map(literal, INFERRED_TYPES))}, type_no)"
    }
    joined_df = with_expressions(profile_df, inferred_exprs).join(
        declared_df, declared_df.columns[:-1], "full"
    )
    drift_expr = """CASE WHEN declared_type IS NULL THEN 'added' WHEN present IS NULL THEN 'missing'
        WHEN present = 0 THEN 'empty' WHEN inferred_type != declared_type THEN 'retyped'
        ELSE 'same' END"""
    drift_df = with_expressions(
        joined_df, {"drift": drift_expr, "present": "coalesce(present, 0)"}
    )
    report_columns = ("present", "inferred_type", "declared_type", "drift")
    return select_columns(
        drift_df, "file_name", "column_name", "source", *report_columns
    )


def _infer_type_index(field: str) -> str:
    is_integer = f"{field} RLIKE {literal(_INTEGER_PATTERN)} AND try_cast({field} AS bigint) IS NOT NULL"
    is_finite = f"abs(try_cast({field} AS double)) < double('inf')"
    return f"""CASE WHEN {field} IS NULL OR {field} IN {MISSING_VALUES} THEN NULL
        WHEN {is_integer} THEN 0 WHEN {field} RLIKE {literal(DECIMAL_PATTERN)} AND {is_finite} THEN 1
        ELSE 2 END"""


def _make_unique_names(names: Iterable[str]) -> list[str]:
    """Append underscores to any name that is empty or already in use, ignoring case."""
    names = list(names)
    input_names = {name.lower() for name in names}
    used_names = {"", *LINEAGE_COLUMNS}
    unique_names = []
    for name in names:
        if name.lower() in used_names:
            while name.lower() in used_names or name.lower() in input_names:
                name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
