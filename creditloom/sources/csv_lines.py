"""Parsing and validation of raw CSV lines.

Every file has its own header, which rules out Spark's CSV reader: it assumes one column order for
all files and parses numbers leniently. Each line is instead split and validated independently with
SQL expressions, so a large file is processed with the same parallelism as a large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.functions.dates import parse_date
from creditloom.functions.sqltext import array_of, case_by_value, literal, quoted
from creditloom.operators.frames import (
    align_to_schema,
    select_columns,
    union_tables,
    with_expressions,
)
from creditloom.operators.lookup import lookup_join
from creditloom.session import checkpointed
from creditloom.sources.schemas import (
    DATE_SEPARATORS,
    LOAN_SOURCES,
    LOAN_TYPES,
    TABLE_TYPES,
    to_ddl,
)

LINE_COLUMNS = tuple(TABLE_TYPES["loan_csv_lines"])
LINE_KEYS = ["file_name", "line_no"]
REJECTED_TYPES = {**TABLE_TYPES["loan_csv_lines"], "status": "string"}
REJECTED_SCHEMA = to_ddl(REJECTED_TYPES)
ROUTED_TYPES = {
    **REJECTED_TYPES,
    **LOAN_TYPES,
    "issue_date": "date",
    "destination": "string",
}
QUARANTINE = "quarantine"
HEADER_SCHEMA = "file string, field_count int, positions array<int>"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Two sources may use the same file name.
_FILE_KEY_EXPR = "concat(source, '/', file_name) AS file"
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_INVALID_HEADER_FIELD_COUNT = -1
_HEADER_BYTES = 64 + 4 * len(LOAN_TYPES)


def count_quotes(line: str) -> str:
    """Return SQL that counts the double quotes in a line."""
    return f"""(octet_length({line}) - octet_length(replace({line}, '"', '')))"""


def split_fields(line: str) -> str:
    """Return SQL that splits a line into unquoted fields, or yields null on an unclosed quote."""
    fields = f"regexp_extract_all(concat({line}, ','), {literal(_FIELD_PATTERN)}, 1)"
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted = (
        f"""IF(startswith(field, '"') AND endswith(field, '"'), {unescaped}, field)"""
    )
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1) """
        f"WHEN {count_quotes(line)} % 2 = 0 THEN transform({fields}, field -> {unquoted}) END"
    )


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return the field count and the position of each loan column for every file with a header.

    The position is negative or null if the header or the file's source lacks the column.
    """
    columns_by_source = {
        source: array_of(
            literal(c) if c in TABLE_TYPES[source] else "NULL" for c in LOAN_TYPES
        )
        for source in LOAN_SOURCES
    }
    position_expr = "name -> int(array_position(names, name)) - 1"
    headers_df = (
        lines_df.filter("line_no = 1")
        .select("file_name", "source", "line_text")
        .distinct()
    )
    return with_expressions(
        headers_df, {"names": split_fields("line_text")}
    ).selectExpr(
        _FILE_KEY_EXPR,
        f"coalesce(array_size(names), {_INVALID_HEADER_FIELD_COUNT}) AS field_count",
        f"transform({case_by_value('source', columns_by_source)}, {position_expr}) AS positions",
    )


def join_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Left join each line to its file's header. The header columns are null if there is none."""
    size_bytes = headers_df.selectExpr(
        f"sum(octet_length(file) + {_HEADER_BYTES})"
    ).first()[0]
    return lookup_join(
        lines_df.selectExpr("*", _FILE_KEY_EXPR), headers_df, "file", size_bytes or 0
    ).drop("file")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add `status` and the typed loan columns to lines already joined to their headers.

    The status is the first failed check: 'shape' (no header, an unclosed quote or a wrong field
    count), 'type' (no loan id or a malformed number) or 'date'; otherwise it is 'ok'. Only 'ok'
    lines have parsed values, and only rejected lines keep their raw text. `issue_date` remains a
    string, and `issued` holds the parsed date.
    """
    split_df = with_expressions(lines_df, {"fields": split_fields("line_text")})
    field_exprs = {
        f"{name}_text": f"get(fields, positions[{i}])"
        for i, name in enumerate(LOAN_TYPES)
    }
    value_exprs = {
        name: _cast_field(f"{name}_text", dtype) for name, dtype in LOAN_TYPES.items()
    }
    date_exprs = {
        source: parse_date("issue_date_text", sep)
        for source, sep in DATE_SEPARATORS.items()
    }
    value_exprs["issued"] = case_by_value("source", date_exprs)
    typed_df = with_expressions(with_expressions(split_df, field_exprs), value_exprs)

    malformed_exprs = [
        _is_malformed(name, dtype)
        for name, dtype in LOAN_TYPES.items()
        if dtype != "string"
    ]
    status_expr = f"""
        CASE WHEN (array_size(fields) = field_count) IS NOT TRUE THEN 'shape'
             WHEN loan_id IS NULL OR array_contains({array_of(malformed_exprs)}, true) THEN 'type'
             WHEN issue_date IS NOT NULL AND issued IS NULL THEN 'date'
             ELSE 'ok' END"""
    return with_expressions(typed_df, {"status": status_expr}).selectExpr(
        *(name for name in LINE_COLUMNS if name != "line_text"),
        "IF(status = 'ok', NULL, line_text) AS line_text",
        "status",
        *(
            f"IF(status = 'ok', {name}, NULL) AS {name}"
            for name in map(quoted, value_exprs)
        ),
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate the data lines of complete files and validate them with `parse_lines`."""
    headers_df = checkpointed(read_headers(lines_df))
    return parse_lines(
        join_headers(lines_df.filter("line_no > 1").distinct(), headers_df)
    )


def get_accepted_types(source: str) -> dict[str, str]:
    """Return the accepted-row schema: lineage, then source columns with `issue_date` as a date."""
    lineage_types = {"file_name": "string", "line_no": "bigint", "sent_at": "timestamp"}
    return {**lineage_types, **TABLE_TYPES[source], "issue_date": "date"}


def select_accepted_loans(validated_df: DataFrame, source: str) -> DataFrame:
    """Return the valid lines of one source as typed rows."""
    accepted_df = validated_df.filter(f"status = 'ok' AND source = {literal(source)}")
    return align_to_schema(
        with_expressions(accepted_df, {"issue_date": "issued"}),
        get_accepted_types(source),
    )


def select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and status."""
    return select_columns(validated_df.filter("status != 'ok'"), *REJECTED_TYPES)


def route_lines(validated_df: DataFrame) -> DataFrame:
    """Align lines to one schema, with `destination` set to the source if valid, else quarantine."""
    destination_expr = f"IF(status = 'ok', source, '{QUARANTINE}')"
    routed_df = with_expressions(
        validated_df, {"issue_date": "issued", "destination": destination_expr}
    )
    return align_to_schema(routed_df, ROUTED_TYPES)


def union_accepted_and_rejected(
    accepted_by_source: dict[str, DataFrame], rejected_df: DataFrame
) -> DataFrame:
    """Union the accepted rows of each source with the rejected lines, including their status."""
    valid_df = with_expressions(union_tables(accepted_by_source), {"status": "'ok'"})
    invalid_df = rejected_df.withColumnRenamed("line_text", "rejected_text")
    lines_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return select_columns(
        lines_df, *LINE_KEYS, "source", "status", "rejected_text", *LOAN_TYPES
    )


def _cast_field(field: str, dtype: str) -> str:
    if dtype == "string":
        return f"IF({field} = '', NULL, {field})"
    pattern = DECIMAL_PATTERN if dtype == "double" else _INTEGER_PATTERN
    return f"IF({field} RLIKE {literal(pattern)}, try_cast({field} AS {dtype}), NULL)"


def _is_malformed(name: str, dtype: str) -> str:
    cast_failed = f"({quoted(name)} IS NULL AND {name}_text NOT IN ('', 'NaN'))"
    return (
        f"({cast_failed} OR abs({quoted(name)}) = double('inf'))"
        if dtype == "double"
        else cast_failed
    )
