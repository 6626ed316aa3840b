"""An exact k-nearest-neighbour graph, maintained incrementally under inserts and updates.

A full search scales superlinearly, but a batch of changes leaves most neighbour lists intact. Only
points that are new, changed or have lost a neighbour become query points (`seekers`). Any other
point can only gain a new or changed point that outranks its k-th neighbour. One scan handles both
cases without shuffling vectors, and only the affected lists are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.operators.forest_search import rank_top_k_pairs
from creditloom.operators.frames import aggregate
from creditloom.operators.lookup import ID_BYTES, fits_broadcast
from creditloom.operators.membership import StoredKeySet
from creditloom.operators.neighbours import NUM_NEIGHBOURS, nearest_neighbours
from creditloom.operators.point_blocks import PAIR_SCHEMA, TopKNeighbours, Points
from creditloom.session import checkpointed, run_concurrently
from creditloom.sources.buckets import BucketedTable
from creditloom.sources.storage import Folder

# Comparing a point with this many query points costs as much as probing four cells. Above this
# limit, a full search is used instead and gives the same result.
SCANNED_SEEKERS = 16_384

_SCHEMA = """id bigint, vector array<double>,
    neighbours array<struct<distance: double, neighbour_id: bigint>>"""


@dataclass(frozen=True)
class NeighbourGraph:
    """A materialised view of `nearest_neighbours` over the points of `source`, stored in `folder`.

    `points_of` must process each row independently, either dropping it or returning its key as `id`
    with a `vector` that contains no nulls.
    """

    folder: Folder
    source: BucketedTable
    points_of: Callable[[DataFrame], DataFrame]
    k: int = NUM_NEIGHBOURS

    @property
    def table(self) -> BucketedTable:
        """The table of points and their sorted `neighbours`. A null `vector` is a tombstone."""
        return BucketedTable.derived(self.folder, ["id"], _SCHEMA)

    def refresh(self) -> None:
        """Apply each source change since the last refresh exactly once."""
        self.table.follow(self.source, self._touched_lists)

    def read(self) -> DataFrame:
        """Return `id`, `neighbour_rank`, `neighbour_id` and `distance` as of the last refresh."""
        pairs = self.table.read().selectExpr("id", "posexplode(neighbours) AS (n, it)")
        return pairs.selectExpr(
            "id", "n + 1 AS neighbour_rank", "it.neighbour_id", "it.distance"
        )

    def _touched_lists(self, after: int, up_to: int) -> DataFrame:
        changed, stored = run_concurrently(
            self.folder.spark, lambda: self._moved(after, up_to), self.table.read
        )
        changed_ids = StoredKeySet.of(changed.select("id"))
        _, unchanged = changed_ids.split(stored.filter("vector IS NOT NULL"))
        stale_pairs, _ = changed_ids.named("neighbour_id").split(
            _explode_neighbour_pairs(unchanged)
        )
        invalidated = self.table.find(checkpointed(stale_pairs.select("id").distinct()))
        upserted = changed.filter("vector IS NOT NULL")
        query_points = checkpointed(
            upserted.selectExpr("id", "vector", "true AS has_arrived").union(
                invalidated.selectExpr("id", "vector", "false")
            )
        )

        points = unchanged.unionByName(upserted, allowMissingColumns=True)
        candidate_pairs = checkpointed(self._search(points, query_points))
        query_pairs, other_pairs = StoredKeySet.of(query_points.select("id")).split(
            candidate_pairs
        )
        new_pairs, _ = changed_ids.named("neighbour_id").split(other_pairs)
        points_to_rerank = self.table.find(
            checkpointed(new_pairs.select("id").distinct())
        )

        top_k = rank_top_k_pairs(
            query_pairs.union(new_pairs).unionByName(
                _explode_neighbour_pairs(points_to_rerank)
            ),
            self.k,
        )
        neighbours_sql = "sort_array(collect_list((distance, neighbour_id)))"
        affected = changed.filter("vector IS NULL")
        for df in (query_points, points_to_rerank):
            affected = affected.union(df.select("id", "vector"))
        updates = affected.join(
            aggregate(top_k, ["id"], neighbours=neighbours_sql), "id", "left"
        )
        return updates.selectExpr("*", f"{up_to} AS commit_no")

    def _moved(self, after: int, up_to: int) -> DataFrame:
        """Return the points whose `vector` is new or changed. It is null for removed points."""
        current = self.points_of(self.source.changes(after, up_to)).select(
            "id", "vector"
        )
        previous = self.points_of(self.source.replaced(after, up_to))
        joined = current.join(
            previous.selectExpr("id", "vector AS before"), "id", "full"
        )
        return checkpointed(joined.filter("NOT vector <=> before").drop("before"))

    def _search(self, points: DataFrame, seekers: DataFrame) -> DataFrame:
        """Return candidate pairs covering all neighbours of `seekers` and new ones of the rest."""
        size = f"coalesce(sum({ID_BYTES} + 8 * size(vector)), 0)"
        num_queries, size = seekers.selectExpr("count(1)", size).first()
        if not num_queries:
            return self.folder.spark.createDataFrame([], PAIR_SCHEMA).limit(0)
        if num_queries > SCANNED_SEEKERS or not fits_broadcast(size):
            return nearest_neighbours(points, self.k).drop("neighbour_rank")
        kth_neighbour_sql = f"get(neighbours, {self.k - 1})"
        points_with_radius = points.selectExpr(
            "id",
            "vector",
            f"coalesce({kth_neighbour_sql}.distance, double('inf')) AS radius",
            f"coalesce({kth_neighbour_sql}.neighbour_id, 0) AS kth_id",
        )
        return points_with_radius.mapInArrow(
            partial(_scan, seekers.toArrow(), self.k), PAIR_SCHEMA
        )


def _explode_neighbour_pairs(points: DataFrame) -> DataFrame:
    return points.selectExpr("id", "inline(neighbours)")


def _scan(
    seekers: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query point's top k in one partition, and new neighbours of its other points."""
    top_k = TopKNeighbours(Points.of(seekers), k)
    upserted = top_k.points.take(seekers["has_arrived"].to_numpy()).first_copies(k + 1)
    for batch in batches:
        top_k.meet(Points.of(batch).first_copies(k + 1))
        other_points = batch.filter(~np.isin(batch["id"], top_k.points.ids))
        if len(other_points) and len(upserted.ids):
            yield from _find_closer_pairs(other_points, upserted, k).to_batches()
    yield from top_k.pairs().to_batches()


def _find_closer_pairs(points: pa.RecordBatch, candidates: Points, k: int) -> pa.Table:
    """Return pairs where a candidate outranks a point's k-th neighbour by distance, then by id."""
    radius = points["radius"].to_numpy()
    kth_ids = points["kth_id"].to_numpy()
    top_k = TopKNeighbours(Points.of(points), k)
    top_k.points.radius[:] = radius
    top_k.meet(candidates)
    margins = radius[top_k.rows] - top_k.distances
    wins_tie = (margins == 0) & (top_k.ids < kth_ids[top_k.rows])
    return top_k.pairs().filter((margins > 0) | wins_tie)
