"""Simple imputation methods and their error metrics.

All operators expect NaN to be converted to null already, and leave all-null columns null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numeric import keyed_uniform
from creditloom.functions.sqltext import array_of, case_by_value, literal, quoted
from creditloom.operators.frames import (
    aggregate,
    aggregate_columns,
    collect_column_statistics,
    select_columns,
    with_null_row,
    with_expressions,
)
from creditloom.operators.profiling import LOW_CARDINALITY_THRESHOLD, count_distinct
from creditloom.operators.ranking import exact_medians, value_counts
from creditloom.operators.scaling import RANGE_PADDING
from creditloom.session import run_concurrently

# Upper bound on the noise that replaces missing values in an imputation network's input.
MAX_NOISE = 0.01

# The fraction of observed values that a hint mask reveals as observed.
HINT_RATE = 0.8


def fill(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls in each named column with its fill value."""
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {literal(value)})"
        for name, value in values.items()
    }
    return with_expressions(df, fill_exprs)


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column."""
    stats = collect_column_statistics(df, columns, mean="avg(value)")
    return {name: stats[name].mean for name in columns}


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column."""
    medians = dict(exact_medians(value_counts(df, columns), ["column_name"]).collect())
    return {name: medians.get(name) for name in columns}


def find_low_cardinality_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns whose exact distinct count is low enough to treat them as categorical.

    Approximate counts first exclude clearly continuous columns to avoid shuffling their values.
    This is safe: a few values cannot fill enough HyperLogLog registers to give a high estimate.
    """
    estimates_df = aggregate_columns(
        df, columns, estimate="approx_count_distinct(value)"
    )
    estimates = dict(estimates_df.collect())
    candidates = [
        name
        for name in columns
        if estimates.get(name, 0) < 10 * LOW_CARDINALITY_THRESHOLD
    ]
    counts = (
        dict(count_distinct(select_columns(df, *candidates)).collect())
        if candidates
        else {}
    )
    return [name for name in candidates if counts[name] < LOW_CARDINALITY_THRESHOLD]


def round_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round values to the nearest integer, with ties to even."""
    return with_expressions(df, {name: f"rint({quoted(name)})" for name in columns})


def with_imputer_matrices(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], seed: int
) -> DataFrame:
    """Add the arrays `mask`, `zero_filled`, `noise_filled` and `hint`, seeded per row by `keys`."""
    arrays: dict[str, list[str]] = {
        "mask": [],
        "zero_filled": [],
        "noise_filled": [],
        "hint": [],
    }
    for index, column in enumerate(map(quoted, columns)):
        # A value needs either noise or a hint, so one random draw serves both.
        random_expr = keyed_uniform(seed, *keys, str(index))
        arrays["mask"].append(f"int({column} IS NOT NULL)")
        arrays["zero_filled"].append(f"coalesce({column}, 0D)")
        arrays["noise_filled"].append(
            f"coalesce({column}, {random_expr} * {literal(MAX_NOISE)})"
        )
        arrays["hint"].append(
            f"int({column} IS NOT NULL AND {random_expr} < {literal(HINT_RATE)})"
        )
    return with_expressions(
        df, {name: array_of(elements) for name, elements in arrays.items()}
    )


def compare_fill_methods(
    train_df: DataFrame, truth_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the `rmse` of imputing observed values with 0, -1 or the `train_df` mean or median.

    Errors are measured against `truth_df` after clamping and scaling to its bounds, per column and
    overall ('all'). A constant's MSE is its squared bias plus the variance, so one scan suffices.
    """
    means, medians = run_concurrently(
        train_df.sparkSession,
        lambda: column_means(train_df, columns),
        lambda: column_medians(train_df, columns),
    )
    mean, median = (
        case_by_value("column_name", {name: literal(values[name]) for name in columns})
        for values in (means, medians)
    )
    methods = f"map('zero', 0D, 'minus_one', -1D, 'mean', {mean}, 'median', {median})"
    stats_df = aggregate_columns(
        with_null_row(select_columns(truth_df, *columns)),
        columns,
        n="count(value)",
        mean="avg(value)",
        variance="var_pop(value)",
        low="min(value)",
        high="max(value)",
    )
    bias = "least(greatest(fill, low), high) - mean"
    value_range = f"high - low + {literal(RANGE_PADDING)}"
    errors_df = stats_df.selectExpr(
        "*", f"explode({methods}) AS (method, fill)"
    ).selectExpr(
        "method",
        "explode(array(column_name, 'all')) AS column_name",
        "IF(fill IS NULL, 0, n) AS n",
        f"(pow({bias}, 2) + variance) / pow({value_range}, 2) AS mse",
    )
    rmse = "sqrt(try_divide(sum(n * mse), sum(n)))"
    return aggregate(errors_df, ["method", "column_name"], cells="sum(n)", rmse=rmse)


def mask_random_cells(
    df: DataFrame, mask_rate: float, key: str, seed: int
) -> DataFrame:
    """Mask each element of `features` with probability `mask_rate`, moving it to `truths`."""
    is_masked = f"{keyed_uniform(seed, quoted(key), 'slot')} < {literal(mask_rate)}"
    element_exprs = {
        "features": f"IF({is_masked}, NULL, cell)",
        "truths": f"IF({is_masked}, cell, NULL)",
    }
    array_exprs = {
        name: f"transform(features, (cell, slot) -> {expr})"
        for name, expr in element_exprs.items()
    }
    return with_expressions(df, array_exprs)


def compute_imputation_error(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the `rmse` of `features` against `truths`, per `feature` and overall ('all').

    Values without ground truth are ignored. `baseline_rmse` is the error of mean imputation.
    """
    names = array_of(map(literal, features))
    values_df = (
        with_null_row(select_columns(df, "truths", "features"))
        .selectExpr("*", f"posexplode({names}) AS (slot, feature)")
        .selectExpr("feature", "truths[slot] AS truth", "features[slot] AS estimate")
    )
    feature_errors_df = aggregate(
        values_df,
        ["feature"],
        n="count(truth)",
        squares="sum(pow(estimate - truth, 2))",
        baseline_squares="count(truth) * var_pop(truth)",
    )
    return aggregate(
        with_expressions(
            feature_errors_df, {"feature": "explode(array(feature, 'all'))"}
        ),
        ["feature"],
        cells="sum(n)",
        rmse="sqrt(try_divide(sum(squares), sum(n)))",
        baseline_rmse="sqrt(try_divide(sum(baseline_squares), sum(n)))",
    )
