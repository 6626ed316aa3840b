"""Running totals, ranks and exact quantiles within groups of any size.

A window partitioned by group, like Spark's exact `percentile`, processes each group in a single
task. Here large inputs are range-partitioned instead, and partitions exchange only their subtotals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.frames import aggregate, aggregate_columns, with_expressions
from creditloom.session import checkpointed

# A single task can sort this many rows quickly, so a plain window is cheaper up to this size.
PLAIN_WINDOW_ROWS = 500_000


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weight: str,
    rows: int | None = None,
) -> DataFrame:
    """Add `running`, the cumulative sum of `weight` within each group, and the group's `total`.

    `order` must be unique within a group, so aggregate ties first. Pass the row count as `rows`
    if the DataFrame is already materialised and counted.
    """
    if rows is None:
        df = checkpointed(df)
        rows = df.count()
    if rows <= PLAIN_WINDOW_ROWS:
        return _with_window_totals(df, by, order, weight)
    return with_range_partitioned_totals(df, by, order, weight)


def with_range_partitioned_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], weight: str
) -> DataFrame:
    """Like `with_running_totals`, but always use range partitioning. Expects materialised input."""
    # Range boundaries are sampled. Checkpoint so that both consumers see the same partitioning.
    partitioned_df = df.repartitionByRange(*by, *order).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned_df = checkpointed(
        partitioned_df.withColumn("piece", F.struct("range_no", *by))
    )
    subtotals_df = aggregate(
        partitioned_df, ["piece", "range_no", *by], subtotal=f"sum({weight})"
    )
    # Only a partition's first and last groups can span partitions: at most two offset rows each.
    offsets_df = (
        _with_window_totals(subtotals_df, by, ["range_no"], "subtotal")
        .selectExpr(
            "piece", "running - subtotal AS earlier", "total - subtotal AS elsewhere"
        )
        .filter("earlier != 0 OR elsewhere != 0")
    )
    local_totals_df = _with_window_totals(
        partitioned_df, ["range_no", *by], order, weight
    )
    global_totals_df = with_expressions(
        local_totals_df.join(F.broadcast(offsets_df), "piece", "left"),
        {
            "running": "running + coalesce(earlier, 0)",
            "total": "total + coalesce(elsewhere, 0)",
        },
    )
    return global_totals_df.select(*df.columns, "running", "total")


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    ranked_df = with_running_totals(df, by, order, "1", rows)
    return ranked_df.withColumnRenamed("running", name).drop("total")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency (`cells`) of each `value` per numeric column. Null has a count of 0."""
    return aggregate_columns(df, columns, by=["value"], cells="count(value)")


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], parts: int | str, rows: int | None = None
) -> DataFrame:
    """Compute each group's `quantile` at `k / parts` for every `k` from 0 to `parts`.

    `counts` holds the frequency (`cells`) of each `value`; `parts` may be an expression over `by`.
    Positions use integer arithmetic, with linear interpolation between adjacent positions.
    See `with_running_totals` for `rows`.
    """
    non_null_df = counts.filter("value IS NOT NULL")
    cumulative_df = with_running_totals(
        non_null_df, by, ["value"], "cells", rows
    ).selectExpr("*", f"{parts} AS parts", f"explode(sequence(0, {parts})) AS k")
    lower_idx = "((total - 1) * k) DIV parts"
    upper_idx = "((total - 1) * k + parts - 1) DIV parts"
    bounds_df = aggregate(
        cumulative_df.filter(
            f"{lower_idx} < running AND {upper_idx} >= running - cells"
        ),
        [*by, "k"],
        low="min(value)",
        high="max(value)",
        fraction="max(((total - 1) * k) % parts / parts)",
    )
    return bounds_df.selectExpr(*by, "k", "low + (high - low) * fraction AS quantile")


def exact_medians(
    counts: DataFrame, by: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Compute each group's exact `median` from value counts."""
    return (
        exact_quantiles(counts, by, 2, rows)
        .filter("k = 1")
        .selectExpr(*by, "quantile AS median")
    )


def _with_window_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], weight: str
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum(F.expr(weight))
    return df.withColumns(
        {
            "running": weight_sum.over(running_window),
            "total": weight_sum.over(full_window),
        }
    )
