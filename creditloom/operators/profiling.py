"""Column profiling: summary statistics, distinct counts, value counts and missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import array_of, literal, quoted
from creditloom.operators.frames import (
    aggregate,
    aggregate_columns,
    select_columns,
    union_tables,
    with_null_row,
    with_expressions,
)
from creditloom.operators.ranking import exact_quantiles, value_counts, with_rank
from creditloom.operators.sketches import sketch_columns, sketch_quantile_sql
from creditloom.session import checkpointed

# Columns with fewer distinct values than this are treated as categorical.
LOW_CARDINALITY_THRESHOLD = 20

# HyperLogLog sketches use 2^14 registers, giving a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per column of numeric tables.

    Each table is scanned once to get its value counts, from which all statistics are derived.
    """
    keys = ["source", "column_name"]
    counts_df = checkpointed(
        union_tables(
            {
                name: value_counts(with_null_row(df), df.columns)
                for name, df in tables.items()
            }
        )
    )
    summary_df = aggregate(
        counts_df,
        keys,
        n="sum(cells)",
        mean_val="IF(min(value) = max(value), min(value), sum(cells * value) / sum(cells))",
        min_val="min(value)",
        max_val="max(value)",
    )
    # The summary has one row per input column regardless of table size, so it is safe to broadcast.
    stddev_expr = "sqrt(try_divide(sum(cells * pow(value - mean_val, 2)), n - 1))"
    moments_df = aggregate(
        counts_df.join(F.broadcast(summary_df), keys),
        summary_df.columns,
        std_val=stddev_expr,
    )
    quartile_exprs = {
        f"q{25 * k}": f"max(IF(k = {k}, quantile, NULL))" for k in (1, 2, 3)
    }
    quartiles_df = aggregate(
        exact_quantiles(counts_df, keys, 4, counts_df.count()), keys, **quartile_exprs
    )
    stats_df = moments_df.join(quartiles_df, keys, "left")
    return select_columns(
        stats_df,
        *keys,
        "n",
        "mean_val",
        "std_val",
        "min_val",
        *quartile_exprs,
        "max_val",
    )


def describe_approximately(df: DataFrame) -> DataFrame:
    """Compute per-column count, min, max and approximate quartiles of numeric data in one scan."""
    quartile_exprs = [f"{sketch_quantile_sql(k / 4)} AS q{25 * k}" for k in (1, 2, 3)]
    sketches_df = sketch_columns(df, df.columns)
    return sketches_df.selectExpr(
        "column_name", "n", "min_val", *quartile_exprs, "max_val"
    )


def count_distinct(df: DataFrame) -> DataFrame:
    """Return the exact `distinct_values` count per column, comparing values in their own type."""
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault("bigint" if dtype == "int" else dtype, []).append(
            name
        )
    count_dfs = [
        aggregate_columns(
            with_null_row(select_columns(df, *columns)),
            columns,
            ["value"],
            dtype,
            cells="count(value)",
        ).drop("value")
        for dtype, columns in columns_by_type.items()
    ]
    combined_df = reduce(DataFrame.union, count_dfs)
    return aggregate(
        combined_df, ["column_name"], distinct_values="count_if(cells > 0)"
    )


def estimate_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's non-null and approximate distinct counts, per table and overall.

    Each table is scanned once. The per-table sketches are merged to produce the 'all' source.
    """
    sketch_expr = f"hll_sketch_agg(value, {DISTINCT_SKETCH_BITS})"
    sketch_dfs = {}
    for source, df in tables.items():
        hash_exprs = {
            name: f"IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
            for name in df.columns
        }
        hashed_df = with_null_row(with_expressions(df, hash_exprs))
        sketch_dfs[source] = aggregate_columns(
            hashed_df,
            df.columns,
            value_type="bigint",
            n="count(value)",
            sketch=sketch_expr,
        )
    exploded_df = with_expressions(
        union_tables(sketch_dfs), {"source": "explode(array(source, 'all'))"}
    )
    estimate_expr = "hll_sketch_estimate(hll_union_agg(sketch))"
    return aggregate(
        exploded_df,
        ["source", "column_name"],
        n="sum(n)",
        distinct_estimate=estimate_expr,
    )


def rank_values_by_frequency(df: DataFrame) -> DataFrame:
    """Return each column's distinct values as strings, with `loans`, `share` and `count_rank`."""
    counts_df = aggregate_columns(df, df.columns, ["value"], "string", loans="count(1)")
    shares_df = counts_df.filter("value IS NOT NULL").selectExpr(
        "column_name", "value AS category", "loans", f"loans / {df.count()} AS share"
    )
    return with_rank(
        shares_df, ["column_name"], [F.desc("loans"), "category"], "count_rank"
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Return each column's null count, NaN count and fraction of missing values."""
    counts_expr = array_of(
        f"struct({literal(name)} AS column_name, count(1) AS loans, "
        f"count(1) - count({quoted(name)}) AS nulls, "
        f"{f'count_if(isnan({quoted(name)}))' if dtype == 'double' else '0L'} AS nans)"
        for name, dtype in df.dtypes
    )
    counts_df = aggregate(df, [], counts=counts_expr).selectExpr("inline(counts)")
    missing_expr = "(`nulls` + nans)"
    return with_expressions(
        counts_df,
        {
            "missing_share": f"try_divide({missing_expr}, loans)",
            "has_missing": f"{missing_expr} > 0",
        },
    )


def compute_category_coverage(
    train_df: DataFrame, tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Measure how well the categories in `train_df` cover each table's rows and values.

    Both sides are pre-aggregated to one row per value, so hot keys cannot skew the join.
    """

    def count_categories(df: DataFrame) -> DataFrame:
        flagged_df = with_null_row(df.selectExpr(*columns, "true AS is_loan"))
        return aggregate_columns(
            flagged_df, columns, ["value"], "bigint", loans="count(is_loan)"
        )

    seen_df = count_categories(train_df).selectExpr(
        "column_name", "value", "true AS seen"
    )
    counts_df = union_tables(
        {source: count_categories(df) for source, df in tables.items()}
    )
    is_unseen = "seen IS NULL AND value IS NOT NULL"
    return aggregate(
        counts_df.join(seen_df, ["column_name", "value"], "left"),
        ["source", "column_name"],
        seen_loans="sum(IF(seen, loans, 0))",
        unseen_loans=f"sum(IF({is_unseen}, loans, 0))",
        null_loans="sum(IF(value IS NULL, loans, 0))",
        unseen_values=f"count_if({is_unseen})",
        covered_share="try_divide(sum(IF(seen, loans, 0)), sum(loans))",
        top_unseen=f"min_by(value, struct(-loans, value)) FILTER (WHERE {is_unseen})",
    )
