"""Imputation of missing numeric values by least-squares regression on other columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from creditloom.functions.numeric import clamp
from creditloom.functions.sqltext import array_of, literal, quoted
from creditloom.operators.frames import (
    aggregate,
    collect_column_statistics,
    with_expressions,
)
from creditloom.operators.matrices import RowBlocks, map_matrix, sum_batch_statistic

CHAINED_SWEEPS = 5


def fill_by_linear_regression(
    df: DataFrame, predictors: Mapping[str, str]
) -> DataFrame:
    """Impute each target column from one predictor, counting imputed values per row in `filled`.

    Predictions are clamped to the target's observed range. The target's mean is used if the
    predictor is also missing or no regression can be fitted. An all-null target stays null and is
    not counted. All regressions are fitted in one scan.
    """
    pairs = {
        target: (quoted(target), quoted(source))
        for target, source in predictors.items()
    }
    fit_exprs = {
        target: f"""struct(
            regr_slope({y}, {x}) AS slope, regr_intercept({y}, {x}) AS intercept,
            min(IF({y} IS NULL, NULL, {x})) < max(IF({y} IS NULL, NULL, {x})) AS has_line,
            min({y}) AS low, max({y}) AS high, avg({y}) AS mean)"""
        for target, (y, x) in pairs.items()
    }
    fits = aggregate(df, [], **fit_exprs).first()

    fillable = [y for target, (y, _) in pairs.items() if fits[target].mean is not None]
    fill_exprs = {"filled": " + ".join(["0", *(f"int({y} IS NULL)" for y in fillable)])}
    for target, (y, x) in pairs.items():
        fit = fits[target]
        linear_expr = f"({literal(fit.intercept)} + {literal(fit.slope)} * {x})"
        prediction = clamp(linear_expr, fit.low, fit.high) if fit.has_line else "NULL"
        fill_exprs[target] = f"coalesce({y}, {prediction}, {literal(fit.mean)})"
    return with_expressions(df, fill_exprs)


def fill_by_chained_regression(
    df: DataFrame, columns: Sequence[str], num_iterations: int = CHAINED_SWEEPS
) -> DataFrame:
    """Iteratively impute each column from all the others, starting from the column means.

    Each iteration sums cross products in one pass and solves all regressions from them. Complete
    rows never change, so they are summed once and only incomplete rows are cached and rescanned.
    No intermediate table is stored: imputed values are recomputed from the earlier coefficients.
    """
    stats = collect_column_statistics(
        df, columns, mean="avg(value)", low="min(value)", high="max(value)"
    )
    columns = [name for name in columns if stats[name].mean is not None]
    if not columns:
        return df
    means, lows, highs = np.array([stats[name] for name in columns]).T
    # Clipping makes a constant column's mean exact, so the column drops out of the regressions.
    state = _ChainedRegressionState(means.clip(lows, highs), lows, highs)

    vector_expr = array_of(map(quoted, columns))
    has_nulls = " OR ".join(f"{quoted(name)} IS NULL" for name in columns)
    complete_sums = sum_batch_statistic(
        df.filter(f"NOT ({has_nulls})"), vector_expr, state.cross_products
    )
    with RowBlocks.of(
        df.filter(has_nulls), vector_expr, len(columns)
    ) as incomplete_rows:
        for _ in range(num_iterations):
            state = state.with_sweep(
                complete_sums + incomplete_rows.sum_blocks(state.cross_products)
            )

    filled_df = df.withColumn(
        "filled_values", map_matrix(state.fill, vector_expr, "array<double>")
    )
    fill_exprs = {name: f"filled_values[{index}]" for index, name in enumerate(columns)}
    return with_expressions(filled_df, fill_exprs).drop("filled_values")


@dataclass(frozen=True)
class _ChainedRegressionState:
    """Column statistics and a coefficient matrix per completed iteration, one column per target."""

    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sweeps: tuple[np.ndarray, ...] = ()

    def _design(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([values - self.means, np.ones(len(values))])

    def fill(self, values: np.ndarray) -> np.ndarray:
        missing = np.isnan(values)
        imputed = np.where(missing, self.means, values)
        row_indices = np.flatnonzero(missing.any(axis=1))
        for coefficients in self.sweeps:
            predicted = self._design(imputed[row_indices]) @ coefficients + self.means
            clipped = predicted.clip(self.lows, self.highs)
            imputed[row_indices] = np.where(
                missing[row_indices], clipped, values[row_indices]
            )
        return imputed

    def cross_products(self, values: np.ndarray) -> np.ndarray:
        """Return a Gram matrix per column, over the design rows where that column is observed."""
        design = self._design(self.fill(values))
        observed = ~np.isnan(values)
        full_gram = design.T @ design
        return np.stack(
            [
                full_gram if mask.all() else design[mask].T @ design[mask]
                for mask in observed.T
            ]
        )

    def with_sweep(self, cross_products: np.ndarray) -> _ChainedRegressionState:
        num_cols = len(self.means)
        coefficients = np.zeros((num_cols + 1, num_cols))
        for target, gram in enumerate(
            cross_products.reshape(num_cols, num_cols + 1, num_cols + 1)
        ):
            # Normalise the columns so that the numerical rank does not depend on their units.
            predictors = np.flatnonzero(
                (np.arange(num_cols + 1) != target) & (gram.diagonal() > 0)
            )
            norms = np.sqrt(gram.diagonal()[predictors])
            scaled = gram[np.ix_(predictors, predictors)] / np.outer(norms, norms)
            solution, *_ = np.linalg.lstsq(
                scaled, gram[predictors, target] / norms, rcond=1e-13
            )
            coefficients[predictors, target] = solution / norms
        return replace(self, sweeps=(*self.sweeps, coefficients))
