"""Generate candidate pairs guaranteed to include every point's k nearest neighbours.

Each point first searches its own compact cell. The k-th distance found there bounds the distance
to any closer neighbour, so only cells within that radius are searched next, and within them only
the `CodeIndex` leaves not pruned by the point's categories. Cells are shuffled as packed blocks
rather than as a row per point and target cell. Neighbouring cells form small groups (`party`), and
two groups are compared in one task if a point in either needs to search a cell in the other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.operators.cells import (
    CellTree,
    cell_group_key,
    remaining_squared_radius,
)
from creditloom.operators.code_index import CodeIndex, detect_indicator_axes
from creditloom.operators.lookup import fits_broadcast
from creditloom.operators.matrices import to_lists, to_packed
from creditloom.operators.point_blocks import PAIR_SCHEMA, TopKNeighbours, Points
from creditloom.session import checkpointed, repartition_if_needed

_LOCAL_SEARCH_SCHEMA = """id bigint, cell string, vector binary, radius double,
    neighbour_id array<bigint>, distance array<double>, low array<double>, high array<double>,
    block binary"""
_CELL_ASSIGNMENT_BYTES = 160


def exact_candidates(points: DataFrame, num_points: int, k: int) -> DataFrame:
    """Return each point's top k candidates from its own cell and from each cell group searched.

    `points` must be materialised and have `num_points` rows.
    """
    tree = CellTree(num_points)
    by_cell = tree.locate(points).groupBy("cell")
    local_results_df = checkpointed(
        by_cell.applyInArrow(
            lambda cell: _search_within_cell(cell, k), _LOCAL_SEARCH_SCHEMA
        )
    )
    pairs_df = local_results_df.selectExpr(
        "id", "inline(arrays_zip(neighbour_id, distance))"
    )
    if not tree.depth:
        return pairs_df

    queries_df = local_results_df.selectExpr(
        "id", "vector", "radius AS reach", "cell AS own_cell"
    )
    query_cells_df = tree.in_reach(queries_df, boxes=local_results_df).filter(
        "cell != own_cell"
    )
    assignments_df = (
        query_cells_df.selectExpr("array(cell, own_cell) AS ends")
        .distinct()
        .selectExpr(
            f"array_sort(transform(ends, name -> {cell_group_key('name')})) AS meeting",
            "explode(ends) AS cell",
        )
        .distinct()
    )
    blocks_df = local_results_df.filter("block IS NOT NULL").selectExpr(
        "cell",
        f"{cell_group_key('cell')} AS party",
        "size(low) AS width",
        "length(block) AS size",
        "block",
    )
    assignments_df = checkpointed(assignments_df)
    # Spark estimates each block at 100 bytes, so without a join hint it might broadcast them all.
    join_hint = (
        "broadcast"
        if fits_broadcast(assignments_df.count() * _CELL_ASSIGNMENT_BYTES)
        else "merge"
    )
    replicated_df = blocks_df.join(assignments_df.hint(join_hint), "cell")
    shuffle_bytes = replicated_df.selectExpr("coalesce(sum(size), 0)").first()[0]
    by_group_pair = repartition_if_needed(
        replicated_df, shuffle_bytes, "meeting"
    ).groupBy("meeting")
    return pairs_df.union(
        by_group_pair.applyInArrow(
            lambda blocks: _search_across_cells(blocks, k), PAIR_SCHEMA
        )
    )


def _search_within_cell(cell: pa.Table, k: int) -> pa.Table:
    """Find each point's nearest neighbours within its cell, and its search `radius`.

    Only the first row holds the cell's bounding box and packed block.
    """
    points = Points.of(cell)
    top_k = TopKNeighbours(points, k)
    top_k.meet(points)
    box_lengths = (np.arange(len(cell)) == 0) * points.vectors.shape[1]
    return pa.table(
        {
            "id": cell["id"],
            "cell": cell["cell"],
            "vector": to_packed(points.vectors),
            "radius": points.radius,
            "neighbour_id": to_lists(top_k.ids, top_k.counts),
            "distance": to_lists(top_k.distances, top_k.counts),
            "low": to_lists(points.vectors.min(axis=0), box_lengths),
            "high": to_lists(points.vectors.max(axis=0), box_lengths),
            "block": [points.pack(), *[None] * (len(cell) - 1)],
        }
    )


def _search_across_cells(blocks: pa.Table, k: int) -> pa.Table:
    """Find up to k candidates per point in the other cell group, or its own if there is only one."""
    cells_by_group: dict[str, list[Points]] = {}
    for row in blocks.select(["party", "block", "width"]).to_pylist():
        cells_by_group.setdefault(row["party"], []).append(
            Points.unpack(row["block"], row["width"])
        )
    groups = list(cells_by_group.values())
    return pa.concat_tables(
        _visit(queries, targets, k) for queries, targets in zip(groups, groups[::-1])
    )


def _visit(
    query_cells: Sequence[Points], target_cells: Sequence[Points], k: int
) -> pa.Table:
    """Find each query point's top k candidates in the target cells, excluding its own cell."""
    queries = Points.joined(query_cells)
    query_cell_ids = np.concatenate(
        [np.full(len(cell.ids), cell.ids[0]) for cell in query_cells]
    )
    is_indicator = detect_indicator_axes(
        queries.vectors, *(cell.vectors for cell in target_cells)
    )
    codes = queries.vectors[:, is_indicator].astype(np.float32)
    numeric_values = queries.vectors[:, ~is_indicator]
    indexes = [
        CodeIndex.of(cell.vectors[:, is_indicator] == 1) for cell in target_cells
    ]

    def iter_candidate_leaves() -> Iterator[tuple[np.ndarray, range]]:
        offset = 0
        for cell, index in zip(target_cells, indexes):
            box = (
                cell.vectors.min(axis=0)[~is_indicator],
                cell.vectors.max(axis=0)[~is_indicator],
            )
            remaining_sq_radius = remaining_squared_radius(
                numeric_values, queries.radius, *box
            )
            query_idx = np.flatnonzero(
                (remaining_sq_radius >= 0) & (query_cell_ids != cell.ids[0])
            )
            max_mismatches = np.floor(
                np.minimum(remaining_sq_radius[query_idx], len(is_indicator))
            ).astype(np.float32)
            bounds = offset + index.bounds
            for leaf, in_radius in enumerate(
                index.gaps(codes[query_idx]) <= max_mismatches
            ):
                yield query_idx[in_radius], range(bounds[leaf], bounds[leaf + 1])
            offset = bounds[-1]

    top_k = TopKNeighbours(queries, k)
    targets = Points.joined(
        [cell.take(index.order) for cell, index in zip(target_cells, indexes)]
    )
    top_k.meet(targets, iter_candidate_leaves())
    return top_k.pairs()
