"""Approximate quantiles from one scan that shuffles only sketches (KLL, Karnin et al. 2016)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import literal
from creditloom.operators.frames import (
    aggregate,
    aggregate_columns,
    select_columns,
    with_null_row,
)

# This size keeps the normalised rank error below 0.02% with 99% confidence.
SKETCH_SIZE = 16_384

SKETCHES_PER_MERGE = 1_024


def sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a KLL `sketch` and the exact `n`, `min_val` and `max_val` per numeric column.

    Each input partition produces one sketch per column. Sketches are merged in two stages because
    a single task would be a bottleneck with a very large number of partitions.
    """
    merge_key_expr = f"spark_partition_id() DIV {SKETCHES_PER_MERGE} AS merge_no"
    partial_df = aggregate_columns(
        with_null_row(select_columns(df, *columns)).selectExpr("*", merge_key_expr),
        columns,
        by=["merge_no"],
        n="count(value)",
        min_val="min(value)",
        max_val="max(value)",
        sketch=f"kll_sketch_agg_double(value, {SKETCH_SIZE})",
    )
    return aggregate(
        partial_df,
        ["column_name"],
        n="sum(n)",
        min_val="min(min_val)",
        max_val="max(max_val)",
        sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
    )


def sketch_quantile_sql(share: float) -> str:
    """Return SQL for the approximate quantile at `share` over the output of `sketch_columns`.

    The result is an observed value of the column, and is exact at 0 and 1.
    """
    quantile_expr = (
        f"IF(n > 0, kll_sketch_get_quantile_double(sketch, {literal(share)}), NULL)"
    )
    return {0: "min_val", 1: "max_val"}.get(share, quantile_expr)
