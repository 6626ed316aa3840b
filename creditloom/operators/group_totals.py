"""Incrementally maintained group counts over a table that receives inserts and updates.

An update subtracts the old row's contribution and adds the new row's (the counting algorithm of
Gupta, Mumick and Subrahmanian, 1993). A refresh reads only the changed buckets, shuffles only the
changed rows, and writes only the groups whose counts change.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import quoted
from creditloom.operators.frames import aggregate, align_to_schema
from creditloom.session import checkpointed, run_concurrently
from creditloom.sources.buckets import BucketedTable
from creditloom.sources.schemas import to_ddl
from creditloom.sources.storage import Folder


@dataclass(frozen=True)
class GroupTotals:
    """A materialised view of `summarise` over all rows of `source`, stored in `folder`.

    `summarise` must return the `group_types` columns and the integer `counts` columns. The counts
    must be additive over any partitioning of the rows. Null is a valid group value.
    """

    folder: Folder
    source: BucketedTable
    summarise: Callable[[DataFrame], DataFrame]
    group_types: Mapping[str, str]
    counts: Sequence[str]

    @property
    def table(self) -> BucketedTable:
        """The table of each group's counts and the source commit at which they last changed."""
        # Wrapping the group columns in a struct makes the join key null-safe.
        types = {
            "group_key": f"struct<{to_ddl(self.group_types)}>",
            **self._count_types,
        }
        return BucketedTable.derived(self.folder, ["group_key"], to_ddl(types))

    def refresh(self) -> None:
        """Apply each source change since the last refresh exactly once."""
        self.table.follow(self.source, self._moved_totals)

    def read(self) -> DataFrame:
        """Return the group counts as of the last refresh, excluding all-zero groups."""
        return self._nonzero(self.table.read()).selectExpr(
            "group_key.*", *map(quoted, self.counts)
        )

    @property
    def _count_types(self) -> dict[str, str]:
        return dict.fromkeys(self.counts, "bigint")

    def _moved_totals(self, after: int, up_to: int) -> DataFrame:
        additions, retractions = run_concurrently(
            self.folder.spark,
            lambda: self._signed(self.source.changes(after, up_to), 1),
            lambda: self._signed(self.source.replaced(after, up_to), -1),
        )
        deltas = checkpointed(self._nonzero(self._summed(additions.union(retractions))))
        totals = self._summed(deltas.union(self.table.find(deltas).drop("commit_no")))
        return totals.selectExpr("*", f"{up_to} AS commit_no")

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        summary = align_to_schema(
            self.summarise(df), {**self.group_types, **self._count_types}
        )
        return summary.selectExpr(
            f"struct({', '.join(map(quoted, self.group_types))}) AS group_key",
            *(f"{sign} * {name} AS {name}" for name in map(quoted, self.counts)),
        )

    def _summed(self, partial_counts: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({quoted(name)})" for name in self.counts}
        return aggregate(partial_counts, ["group_key"], **sum_exprs)

    def _nonzero(self, totals: DataFrame) -> DataFrame:
        return totals.filter(
            " OR ".join(f"{quoted(name)} != 0" for name in self.counts)
        )
