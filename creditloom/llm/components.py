"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from creditloom.llm.groups import join_summary, stored, summarise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `id` with the minimum id in its `component`, omitting the minimum id itself.

    `edges_df` holds undirected edges in the columns `id` and `other`. Each iteration moves a node's
    edges to its minimum neighbour and then pointer-jumps to that neighbour's minimum, so path
    lengths halve and the edge list never grows. The loop converges when every edge points directly
    at the minimum id.
    """
    while True:
        directed_df = stored(
            edges_df.filter("id != other")
            .selectExpr("greatest(id, other) AS id", "least(id, other) AS parent")
            .distinct()
        )
        endpoints_df = directed_df.selectExpr(
            "explode(array(id, parent)) AS id", "parent", "lane"
        )
        nodes_df = summarise(
            endpoints_df, ["id"], lowest="min(parent)", highest="max(parent)"
        )
        if not nodes_df.filter("lowest != highest").count():
            return directed_df.selectExpr("id", "parent AS component")
        parent_min_df = nodes_df.selectExpr("id AS parent", "lowest AS other", "lanes")
        node_min_df = nodes_df.select("id", "lowest", "lanes")
        edges_df = join_summary(
            join_summary(directed_df, node_min_df, ["id"]), parent_min_df, ["parent"]
        ).selectExpr("IF(parent = lowest, id, lowest) AS id", "other")


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the `left`-`right` edges into `roots` locally; return each node's minimum root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
