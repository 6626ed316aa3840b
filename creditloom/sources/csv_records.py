"""Read CSV records whose quoted fields may contain line breaks, from files of any size.

Spark's multi-line mode reads a whole file in one task, skips blank records, and does not report the
position of malformed records. This module reads files in splits, line by line. Only lines that open
or close a quoted field are paired, and only the lines spanned by such a pair are concatenated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sqltext import literal
from creditloom.operators.frames import aggregate, with_expressions
from creditloom.operators.lookup import lookup_join
from creditloom.operators.ranking import with_running_totals, with_rank
from creditloom.session import checkpointed
from creditloom.sources.csv_lines import count_quotes, split_fields
from creditloom.sources.text_files import read_numbered_lines

# A quote spanning more lines is treated as unclosed, which limits how much one task concatenates.
MAX_RECORD_LINES = 100_000

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = literal(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
_ENTRY_BYTES = 96


def split_fields_strict(record: str) -> str:
    """Return SQL that splits a record into unquoted fields (null on a stray or unclosed quote)."""
    return f"IF({is_well_quoted(record)}, {split_fields(record)}, NULL)"


def is_well_quoted(record: str) -> str:
    """Return SQL that checks that every quote encloses a whole field or is doubled inside one."""
    return f"""(NOT contains({record}, '"') OR {record} RLIKE {_RECORD_PATTERN})"""


def read_numbered_records(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read one row per CSV record, with its `path`, starting `line_no` and full `line_text`.

    A line with a stray quote, or with a quote that is not closed before the next one opens, is
    treated as a single-line record. Subsequent records are read normally.
    """
    lines = with_expressions(
        read_numbered_lines(spark, paths), {"line": "struct(path, line_no)"}
    )
    span_lookup = checkpointed(_find_multiline_spans(lines))
    size_bytes = span_lookup.selectExpr(
        f"sum(octet_length(line.path) + {_ENTRY_BYTES})"
    ).first()[0]
    joined = lookup_join(lines, span_lookup, "line", size_bytes or 0)

    part = r"struct(line_no, IF(line_no = last, line_text, line_text || ending || '\n') AS text)"
    multiline = aggregate(
        joined.filter("first IS NOT NULL"),
        ["path", "first"],
        line_text=f"array_join(sort_array(collect_list({part})).text, '')",
    )
    return (
        joined.filter("first IS NULL")
        .select("path", "line_no", "line_text")
        .union(multiline)
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Map each `line` of a multi-line record to that record's `first` and `last` line numbers."""
    completions = {
        "opens": """concat(line_text, '"')""",
        "closes": """concat('"', line_text)""",
    }
    unbalanced_lines = lines.filter(f"{count_quotes('line_text')} % 2 = 1")
    flags = (f"{is_well_quoted(expr)} AS {name}" for name, expr in completions.items())
    boundaries = unbalanced_lines.selectExpr("path", "line_no", *flags).filter(
        "opens OR closes"
    )
    # Boundary lines alternately open and close a quote. A line that cannot close starts a new run.
    runs = with_running_totals(boundaries, ["path"], ["line_no"], "int(NOT closes)")
    runs = runs.selectExpr("path", "line_no", "opens", "running AS run")
    ranked = with_rank(runs, ["path", "run"], ["line_no"], "mark_no")
    spans = aggregate(
        with_expressions(ranked, {"pair": "(mark_no - 1) DIV 2"}),
        ["path", "run", "pair"],
        first="min(line_no)",
        last="max(line_no)",
        opens="min_by(opens, line_no)",
    ).filter(f"opens AND last - first BETWEEN 1 AND {MAX_RECORD_LINES - 1}")
    span_lines = with_expressions(spans, {"line_no": "explode(sequence(first, last))"})
    return span_lines.selectExpr("struct(path, line_no) AS line", "first", "last")
