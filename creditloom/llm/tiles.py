"""Pairwise comparisons within groups of any size, partitioned into tiles that each fit one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.llm.arrays import columns_to_numpy
from creditloom.llm.groups import join_summary, summarise


def assign_tiles(members: DataFrame, cost_expr: str, block_budget: int) -> DataFrame:
    """Assign `members` to tiles so each probe is paired once with every other member of its group.

    `members` must be materialized with `stored` and have `group`, `id` and a boolean `probe` column.
    Probes and non-probes are hashed into separate blocks whose `cost_expr` sums to about
    `block_budget`, and each tile pairs a probe block with one block of the group. Only members are
    shuffled, never pairs, so the cost of a group with few probes is linear in its size.
    """
    block_counts = summarise(
        members,
        ["group"],
        members="count(*)",
        probes=f"ceil(sum(IF(probe, {cost_expr}, 0)) / {block_budget})",
        others=f"ceil(sum(IF(probe, 0, {cost_expr})) / {block_budget})",
    ).filter("members > 1 AND probes > 0")
    replicated = join_summary(members, block_counts, ["group"]).selectExpr(
        "*",
        "IF(probe, pmod(xxhash64(id), probes), probes + pmod(xxhash64(id), others)) AS block",
        "explode(sequence(0, IF(probe, probes + others, probes) - 1)) AS partner",
    )
    return replicated.selectExpr(
        *(name for name in members.columns if name not in ("probe", "lane")),
        "least(block, partner) AS row_block",
        "greatest(block, partner) AS column_block",
        "block <= partner AS is_row",
        "block >= partner AS is_column",
    )


def map_tiles(
    tiles: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply `kernel` to the members of each tile and return the combined rows."""
    by_tile = tiles.groupBy("group", "row_block", "column_block")
    return by_tile.applyInArrow(lambda tile: kernel(tile), schema)


def get_tile_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return a tile's row indices, column indices and whether it pairs a block with itself."""
    is_row, is_column = columns_to_numpy(tile, "is_row", "is_column")
    return (
        np.flatnonzero(is_row),
        np.flatnonzero(is_column),
        bool((is_row & is_column).any()),
    )
