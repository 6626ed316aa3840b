"""Min-max scaling and standardisation. Fitting takes one scan; transforming is a projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.numeric import clamp
from creditloom.functions.sqltext import NULL_DOUBLE, literal, quoted
from creditloom.operators.frames import collect_column_statistics, with_expressions
from creditloom.sources.storage import Folder

# Epsilon added to the range in clamped scaling to avoid division by zero for constant columns.
RANGE_PADDING = 1e-6


@dataclass(frozen=True)
class Bounds:
    """A column's fitted minimum and maximum. Both are None if it had no non-null values."""

    low: float | None
    high: float | None

    @property
    def range(self) -> float | None:
        """The maximum minus the minimum."""
        return None if self.low is None else self.high - self.low

    def scale_inside(self, expr: str) -> str:
        """Return SQL that scales an in-bounds value to [0, 1]. Constant columns map to 0."""
        if not self.range:
            return literal(self.range)
        if (self.low, self.high) == (0, 1):
            return f"double({expr})"
        return f"(({expr} - {literal(self.low)}) / {literal(self.range)})"

    def scale(self, expr: str, cap_outliers: bool = False) -> str:
        """Like `scale_inside`, but also handle outliers. Values below the minimum map to 0.

        Values above the maximum map to low / range, the high-outlier sentinel that the saved
        models were trained with, or to 1 if `cap_outliers` is set.
        """
        if not self.range:
            return self.scale_inside(expr)
        outlier_value = 1.0 if cap_outliers else self.low / self.range
        return (
            f"CASE WHEN {expr} < {literal(self.low)} THEN 0D "
            f"WHEN {expr} > {literal(self.high)} THEN {literal(outlier_value)} "
            f"ELSE {self.scale_inside(expr)} END"
        )

    def scale_clamped(self, expr: str) -> str:
        """Return SQL that clamps to the bounds and scales to [0, 1). Use `restore` to unscale."""
        if self.range is None:
            return NULL_DOUBLE
        clamped_expr = clamp(expr, self.low, self.high)
        return f"(({clamped_expr} - {literal(self.low)}) / {literal(self.range + RANGE_PADDING)})"

    def restore(self, scaled_expr: str) -> str:
        """Return SQL that maps the output of `scale_clamped` back to the original units."""
        if self.range is None:
            return NULL_DOUBLE
        return f"({scaled_expr} * {literal(self.range + RANGE_PADDING)} + {literal(self.low)})"


@dataclass(frozen=True)
class MinMaxScalerModel:
    """A fitted min-max scaler holding the bounds of each column."""

    bounds: dict[str, Bounds]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScalerModel:
        """Compute each column's minimum and maximum, ignoring nulls."""
        stats = collect_column_statistics(
            df, columns, low="min(value)", high="max(value)"
        )
        return cls(
            {name: Bounds(stats[name].low, stats[name].high) for name in columns}
        )

    def scale(self, df: DataFrame, cap_outliers: bool = False) -> DataFrame:
        """Apply `Bounds.scale` to every fitted column."""
        exprs = {
            name: b.scale(quoted(name), cap_outliers) for name, b in self.bounds.items()
        }
        return with_expressions(df, exprs)

    def scale_clamped(self, df: DataFrame) -> DataFrame:
        """Apply `Bounds.scale_clamped` to every fitted column."""
        exprs = {name: b.scale_clamped(quoted(name)) for name, b in self.bounds.items()}
        return with_expressions(df, exprs)

    def restore(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Inverse-transform `scale_clamped` output, in place or into columns ending in `suffix`."""
        exprs = {
            name + suffix: b.restore(quoted(name)) for name, b in self.bounds.items()
        }
        return with_expressions(df, exprs)

    def save(self, folder: Folder) -> None:
        """Write the bounds, one row per column."""
        rows = [(name, bounds.low, bounds.high) for name, bounds in self.bounds.items()]
        folder.write_rows(
            "bounds", rows, "column_name string, min_val double, max_val double"
        )

    @classmethod
    def load(cls, folder: Folder) -> MinMaxScalerModel:
        """Load a scaler written by `save`."""
        rows = folder.read_rows("bounds")
        return cls(
            {row["column_name"]: Bounds(row["min_val"], row["max_val"]) for row in rows}
        )


@dataclass(frozen=True)
class StandardScalerModel:
    """A fitted standard scaler holding the mean and standard deviation of each column."""

    moments: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], population: bool = False
    ) -> StandardScalerModel:
        """Compute each column's mean and sample stddev, or population stddev if requested."""
        stddev_expr = "stddev_pop(value)" if population else "stddev_samp(value)"
        # Force 0 for constant columns, where floating-point error could give a nonzero stddev.
        guarded_expr = f"{stddev_expr} * int(min(value) < max(value))"
        stats = collect_column_statistics(
            df, columns, mean="avg(value)", deviation=guarded_expr
        )
        return cls(
            {name: (stats[name].mean, stats[name].deviation) for name in columns}
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Standardise the fitted columns. Constant columns map to 0; a null stddev gives null."""
        exprs = {
            name: (
                f"({quoted(name)} - {literal(mean)}) / {literal(stddev)}"
                if stddev
                else literal(stddev)
            )
            for name, (mean, stddev) in self.moments.items()
        }
        return with_expressions(df, exprs)

    def save(self, folder: Folder) -> None:
        """Write the mean and standard deviation, one row per column."""
        rows = [(name, *moments) for name, moments in self.moments.items()]
        folder.write_rows(
            "moments", rows, "column_name string, mean_val double, std_val double"
        )

    @classmethod
    def load(cls, folder: Folder) -> StandardScalerModel:
        """Load a scaler written by `save`."""
        rows = folder.read_rows("moments")
        return cls(
            {row["column_name"]: (row["mean_val"], row["std_val"]) for row in rows}
        )
