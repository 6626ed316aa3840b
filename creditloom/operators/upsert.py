"""Upsert incoming loan records into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from creditloom.functions.sqltext import array_of, literal, quoted
from creditloom.operators.frames import aggregate, with_expressions

# Version columns that record a row's origin, highest precedence first. All are null for base rows.
VERSION_TYPES = {"sent_at": "timestamp", "file_name": "string", "line_no": "bigint"}


def to_stored_rows(loans: DataFrame) -> DataFrame:
    """Build the initial stored table by adding null version columns and an `outcome` of 'kept'."""
    version_exprs = {
        name: f"cast(NULL AS {dtype})" for name, dtype in VERSION_TYPES.items()
    }
    return with_expressions(loans, {**version_exprs, "outcome": "'kept'"})


def to_delivered_rows(loans: DataFrame) -> DataFrame:
    """Mark incoming rows, which already have version columns, as 'inserted'."""
    return with_expressions(loans, {"outcome": "'inserted'"})


def newest_loans(rows: DataFrame) -> DataFrame:
    """Return the latest record for each loan across stored and incoming rows.

    Rows are ordered by their version columns, so late or duplicate deliveries never overwrite
    newer data. A delivered loan's `outcome` is 'updated' if it was in the initial table, and
    'inserted' otherwise.
    """
    latest = aggregate(
        rows,
        ["loan_id"],
        newest=f"max_by(struct(*), struct({', '.join(VERSION_TYPES)}))",
        was_stored="bool_or(outcome != 'inserted')",
    )
    outcome = {"outcome": "IF(outcome = 'inserted' AND was_stored, 'updated', outcome)"}
    return with_expressions(latest.select("newest.*", "was_stored"), outcome).drop(
        "was_stored"
    )


def corrected_cells(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a cell-level diff of two versions of the same loans, with the newer row's file name.

    `change` is 'filled', 'emptied' or 'changed'. Values of numeric columns are reported in
    `old_number` and `new_number`, and all others in `old_text` and `new_text`.
    """

    def build_diff_expr(name: str) -> str:
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        is_numeric = isinstance(after.schema[name].dataType, NumericType)
        values = (
            (old, new, "NULL", "NULL") if is_numeric else ("NULL", "NULL", old, new)
        )
        change_type = (
            f"IF({old} IS NULL, 'filled', IF({new} IS NULL, 'emptied', 'changed'))"
        )
        return f"""IF({old} <=> {new}, NULL, struct(
            {literal(name)} AS column_name, {change_type} AS change,
            double({values[0]}) AS old_number, double({values[1]}) AS new_number,
            string({values[2]}) AS old_text, string({values[3]}) AS new_text))"""

    joined = before.selectExpr("loan_id", "struct(*) AS old").join(
        after.selectExpr("loan_id", "struct(*) AS new"), "loan_id"
    )
    diffs = joined.selectExpr(
        "loan_id", "new.file_name", f"inline({array_of(map(build_diff_expr, columns))})"
    )
    return diffs.filter("column_name IS NOT NULL")
