"""Euclidean k-nearest-neighbour search for every point, without a cross join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.exact_search import exact_candidates
from creditloom.operators.forest_search import find_forest_candidates, rank_top_k_pairs
from creditloom.operators.frames import aggregate
from creditloom.operators.lookup import lookup_join
from creditloom.operators.matrices import to_matrix, to_packed
from creditloom.session import settled

NUM_NEIGHBOURS = 5

# Target recall: the fraction of returned neighbours that must be true nearest neighbours.
EXACT_RECALL = 1.0
APPROXIMATE_RECALL = 0.93

_SITE_SCHEMA = """id bigint, vector binary, fingerprint struct<col1: bigint, col2: bigint>,
    copy_rank int"""


def nearest_neighbours(
    points: DataFrame, k: int = NUM_NEIGHBOURS, recall: float = EXACT_RECALL
) -> DataFrame:
    """Find each point's k nearest other points. Requires a unique `id` and a null-free `vector`.

    Returns `id`, a 1-based `neighbour_rank`, `neighbour_id` and the exact `distance`, with ties
    broken by lowest id. The per-point cost of exact search grows with the number of points. With
    `recall` below 1, a forest of random trees still finds k neighbours per point at nearly constant
    cost each, and that fraction of them is no further away than the true k-th neighbour.
    """
    points = points.selectExpr(
        "bigint(id) AS id",
        "vector",
        "struct(xxhash64(vector), xxhash64(1, vector)) AS fingerprint",
    )
    # Among duplicate vectors, only the k + 1 lowest ids can be neighbours. Spark also applies this
    # limit before the shuffle, so a huge group of duplicates never ends up in a single task.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("id")
    )
    search_points = points.withColumn("copy_rank", duplicate_rank).filter(
        f"copy_rank <= {k + 1}"
    )
    search_points = settled(search_points.mapInArrow(_pack_vectors, _SITE_SCHEMA))
    num_points, num_capped_groups = search_points.selectExpr(
        "count(1)", f"count_if(copy_rank > {k})"
    ).first()

    if recall < EXACT_RECALL:
        pairs = find_forest_candidates(
            search_points.select("id", "vector"), num_points, k, recall
        )
    else:
        pairs = exact_candidates(search_points.select("id", "vector"), num_points, k)
    if num_capped_groups:
        pairs = pairs.union(
            _pair_excess_duplicates(points, search_points, num_capped_groups, k)
        )
    return rank_top_k_pairs(pairs, k)


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = to_packed(to_matrix(batch["vector"]).astype(np.float64, copy=False))
        yield from pa.table(batch).set_column(1, "vector", packed).to_batches()


def _pair_excess_duplicates(
    points: DataFrame, search_points: DataFrame, num_capped_groups: int, k: int
) -> DataFrame:
    """Pair each duplicate excluded from the search with the k lowest ids that share its vector."""
    vector_groups = aggregate(
        search_points, ["fingerprint"], twins="sort_array(collect_list(id))"
    )
    capped_groups = vector_groups.filter(f"size(twins) > {k}")
    joined = lookup_join(
        points.drop("vector"),
        capped_groups,
        "fingerprint",
        num_capped_groups * (96 + 8 * k),
    )
    return joined.filter(f"id > get(twins, {k})").selectExpr(
        "id", f"explode(slice(twins, 1, {k})) AS neighbour_id", "0D AS distance"
    )
