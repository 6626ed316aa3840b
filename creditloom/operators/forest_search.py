"""Approximate nearest neighbour search with a randomised k-d forest grown to a target recall.

Each tree is a locality-sensitive hash: it splits the points on randomly chosen axes until its
cells are of bounded size, and points are compared only within a cell (Silpa-Anan and Hartley 2008).
A tree therefore shuffles every vector once and takes time linear in the number of points.

The number of trees needed depends on the data, so recall is measured. One scan finds the true
neighbours of a few probe points, and trees are added until the forest finds enough of them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.cells import CellTree
from creditloom.operators.exact_search import exact_candidates
from creditloom.operators.frames import aggregate
from creditloom.operators.point_blocks import PAIR_SCHEMA, TopKNeighbours, Points
from creditloom.session import (
    checkpointed,
    run_concurrently,
    run_for_each_key,
    repartition_if_needed,
    settled,
)

TREES_PER_PASS = 6
MAX_TREES = 96

# Enough probes to estimate a recall of 0.95 to within about 0.01.
PROBES = 1_000

# Memory per pair in the deduplication hash table and the subsequent sort.
_PAIR_BYTES = 128

log = logging.getLogger(__name__)


def rank_top_k_pairs(pairs_df: DataFrame, k: int) -> DataFrame:
    """Return the k closest pairs per `id` with their `neighbour_rank`. Pairs must be distinct."""
    rank = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS neighbour_rank"
    return pairs_df.selectExpr("id", rank, "neighbour_id", "distance").filter(
        f"neighbour_rank <= {k}"
    )


def find_forest_candidates(
    points: DataFrame, num_points: int, k: int, recall: float
) -> DataFrame:
    """Find k neighbours for each of `num_points` materialised packed points at the given `recall`.

    Falls back to exact search if `MAX_TREES` trees do not reach that recall.
    """
    if not CellTree(num_points).depth:
        return exact_candidates(points, num_points, k)
    passes = _iter_forest_passes(points, num_points, k)
    true_radii_df, candidates_df = run_concurrently(
        points.sparkSession,
        lambda: _compute_probe_radii(points, k),
        lambda: next(passes),
    )
    neighbours_per_point = min(k, num_points - 1)
    while candidates_df is not None:
        evaluation_df = candidates_df.join(F.broadcast(true_radii_df), "id", "left")
        num_pairs, hits = evaluation_df.selectExpr(
            "count(1)", "count_if(distance <= radius)"
        ).first()
        measured_recall = hits / (neighbours_per_point * min(num_points, PROBES))
        log.info("The forest finds %.3f of the true neighbours", measured_recall)
        if measured_recall >= recall and num_pairs == neighbours_per_point * num_points:
            return candidates_df
        candidates_df = next(passes, None)
    return exact_candidates(points, num_points, k)


def _iter_forest_passes(
    points: DataFrame, num_points: int, k: int
) -> Iterator[DataFrame]:
    """Yield the running top k pairs after each pass of trees. Only one pass is kept on disk."""
    point_bytes = num_points * points.selectExpr("length(vector)").first()[0]

    def search_tree(seed: int) -> DataFrame:
        assigned_df = CellTree(num_points, seed=seed).locate(points)
        by_cell = repartition_if_needed(assigned_df, point_bytes, "cell").groupBy(
            "cell"
        )
        return by_cell.applyInArrow(lambda cell: _search_cell(cell, k), PAIR_SCHEMA)

    previous_dfs = []
    for seeds in batched(range(MAX_TREES), TREES_PER_PASS):
        pair_dfs = [
            *previous_dfs,
            *run_for_each_key(points.sparkSession, seeds, search_tree).values(),
        ]
        pairs_df = reduce(DataFrame.union, pair_dfs).repartition("id")
        pairs_df = repartition_if_needed(
            pairs_df, len(pair_dfs) * num_points * k * _PAIR_BYTES, "id"
        )
        top_k_df = rank_top_k_pairs(pairs_df.dropDuplicates(["id", "neighbour_id"]), k)
        previous_dfs = [settled(top_k_df.drop("neighbour_rank"))]
        yield from previous_dfs


def _compute_probe_radii(points: DataFrame, k: int) -> DataFrame:
    """Compute the exact k-th neighbour distance (`radius`) for up to `PROBES` points."""
    probes = (
        points.orderBy(F.xxhash64(F.lit("probe"), "id"), "id").limit(PROBES).toArrow()
    )
    top_k_df = rank_top_k_pairs(
        points.mapInArrow(partial(_search_partition, probes, k), PAIR_SCHEMA), k
    )
    return checkpointed(aggregate(top_k_df, ["id"], radius="max(distance)"))


def _search_partition(
    probes: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    top_k = TopKNeighbours(Points.of(probes), k)
    for batch in batches:
        top_k.meet(Points.of(batch))
    yield from top_k.pairs().to_batches()


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    top_k = TopKNeighbours(Points.of(cell), k)
    top_k.meet(top_k.points)
    return top_k.pairs()
