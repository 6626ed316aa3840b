"""Equal-frequency (quantile) binning with right-closed intervals."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import array_of, case_by_value, literal, quoted
from creditloom.operators.frames import with_expressions
from creditloom.operators.ranking import exact_quantiles, value_counts
from creditloom.operators.sketches import sketch_columns, sketch_quantile_sql
from creditloom.sources.storage import Folder

# Number of bins for each derived column that is binned.
BIN_COUNTS = {"class": 5, "issue_year": 8, "house_exist": 4, "earlies_credit_mon": 7}

# The loan grade bin stays ordinal rather than one-hot encoded, because its order is informative.
ONE_HOT_BINS = ("issue_year_bin", "house_exist_bin", "earlies_credit_mon_bin")

EDGES_SCHEMA = "column_name string, edge_no int, edge double"


def compute_exact_edges(
    df: DataFrame, bin_counts: Mapping[str, int] = BIN_COUNTS
) -> DataFrame:
    """Return the exact quantile as `edge` for each `column_name` and `k` from 0 to its bin count."""
    num_bins_expr = case_by_value(
        "column_name", {column: literal(count) for column, count in bin_counts.items()}
    )
    quantiles_df = exact_quantiles(
        value_counts(df, list(bin_counts)), ["column_name"], num_bins_expr
    )
    return quantiles_df.withColumnRenamed("quantile", "edge")


def compute_approximate_edges(
    df: DataFrame, bin_counts: Mapping[str, int] = BIN_COUNTS
) -> DataFrame:
    """Like `compute_exact_edges`, but in one scan that shuffles only sketches. `n` is the value count.

    The outer edges are exact, and the inner edges are column values close to the target rank.
    """
    edge_exprs = {
        column: array_of(sketch_quantile_sql(k / count) for k in range(count + 1))
        for column, count in bin_counts.items()
    }
    return (
        sketch_columns(df, list(bin_counts))
        .filter("n > 0")
        .selectExpr(
            "*", f"posexplode({case_by_value('column_name', edge_exprs)}) AS (k, edge)"
        )
        .select("column_name", "k", "n", "edge")
    )


@dataclass(frozen=True)
class Bins:
    """The distinct bin edges of each column, in ascending order."""

    edges: dict[str, list[float]]

    @classmethod
    def from_edges(cls, edges_df: DataFrame) -> Bins:
        """Collect and deduplicate the output of `compute_exact_edges` or `compute_approximate_edges`."""
        return cls._from_rows(edges_df.select("column_name", "edge").collect())

    @classmethod
    def _from_rows(cls, rows: list) -> Bins:
        edges: dict[str, list[float]] = {}
        for column, edge in sorted({(row["column_name"], row["edge"]) for row in rows}):
            edges.setdefault(column, []).append(edge)
        return cls(edges)

    def bin_of(self, column: str, include_lowest: bool) -> str:
        """Return SQL for the bin index i where edges[i] < value <= edges[i + 1], or null if none."""
        edges = self.edges.get(column, [])
        value = quoted(column)
        if len(edges) < 2:
            return "cast(NULL AS int)"
        below_range = f"{value} {'<' if include_lowest else '<='} {literal(edges[0])}"
        when_clauses = [
            f"WHEN {value} <= {literal(edge)} THEN {i}"
            for i, edge in enumerate(edges[1:])
        ]
        return f"CASE WHEN {below_range} THEN NULL {' '.join(when_clauses)} END"

    def assign(
        self,
        df: DataFrame,
        include_lowest: bool,
        bin_counts: Mapping[str, int] = BIN_COUNTS,
    ) -> DataFrame:
        """Replace each binned column with `<column>_bin`.

        `include_lowest` puts the lowest edge in bin 0 and is intended for the data used in fitting.
        """
        bin_exprs = {
            f"{column}_bin": self.bin_of(column, include_lowest)
            for column in bin_counts
        }
        return with_expressions(df, bin_exprs).drop(*bin_counts)

    def save(self, folder: Folder) -> None:
        """Write one row per edge."""
        rows = [
            (name, *edge)
            for name, edges in self.edges.items()
            for edge in enumerate(edges)
        ]
        folder.write_rows("edges", rows, EDGES_SCHEMA)

    @classmethod
    def load(cls, folder: Folder) -> Bins:
        """Load bins written by `save`."""
        return cls._from_rows(folder.read_rows("edges"))
