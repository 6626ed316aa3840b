"""Exact near-duplicate detection by cosine similarity, prefiltered with tiled int8 dot products.

Each vector is assigned to the cell of its nearest pivot and replicated to every cell whose boundary
is within half the distance threshold. In any matching pair, at least one vector is replicated to
the other's cell, so no match is missed, and the fraction of cells searched falls as the number of
cells grows. Only the int8 codes are replicated. Full vectors are joined back just for the
candidates that could match once quantisation error is allowed for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    columns_to_numpy,
    to_list_array,
    lengths_to_offsets,
    records,
)
from creditloom.llm.components import connected_components, union_find
from creditloom.llm.groups import join_summary, stored, summarise
from creditloom.llm.texts import TextBuffer
from creditloom.llm.tiles import map_tiles, get_tile_indices, assign_tiles
from creditloom.operators.frames import aggregate

CELL_ROWS = 2048
BLOCK_ROWS = 8192
BLOCK_COMPONENTS = 2 << 20
ROWS_PER_STEP = 256

# Pivots are sent to every task, so cap their size. Past the cap, cells grow and are tiled.
PIVOT_BYTES = 32 << 20
PRODUCTS_PER_STEP = 1 << 20

# Safety margin, well above any floating-point rounding error in the bounds.
COSINE_TOLERANCE = 1e-5

# Up to this dimension, dot products of int8 codes are exact in float32.
MAX_FLOAT32_EXACT_DIM = 2**24 // 127**2

VALID_EMBEDDING_FILTER = """vec_id IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)"""
ROUTE_SCHEMA = "home int, cells array<int>, codes binary, scale double, error double"
MATCH_SCHEMA = "id bigint, first bigint, other bigint, links bigint"


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows match if their embeddings have the same dimension and a double-precision cosine
    similarity of at least `threshold`. `n_links` counts a row's matches, and `component_id` is the
    minimum id in its connected component. Identical vectors, including duplicate rows, are
    deduplicated before the search and match each other. A row with a null id, or whose embedding is
    null, empty, all zeros or has a null or non-finite element, matches nothing and is kept. Other
    columns are ignored, and empty input returns no rows.
    """
    input_df = stored(
        vectors.selectExpr(
            "cast(vec_id AS bigint) AS vec_id",
            f"IF({VALID_EMBEDDING_FILTER}, embedding, NULL) AS vector",
        )
    )
    distinct_df = summarise(
        input_df.filter("vector IS NOT NULL"),
        ["vector"],
        first="min(vec_id)",
        copies="count(*)",
    )
    distinct_df = stored(distinct_df.withColumn("id", F.monotonically_increasing_id()))

    matches_df = stored(_search(distinct_df, threshold))
    components_df = connected_components(matches_df.selectExpr("first AS id", "other"))
    results_df = (
        distinct_df.join(
            aggregate(matches_df, ["id"], links="sum(links)"), "id", "left"
        )
        .join(components_df.withColumnRenamed("id", "first"), "first", "left")
        .selectExpr(
            "vector",
            "lanes",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, first) AS component",
        )
    )
    return join_summary(input_df, results_df, ["vector"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "(component < vec_id) IS NOT TRUE AS kept",
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors approximated as int8 `codes` times `scale`, with L2 quantisation `error`."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        scale = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
        return cls(
            codes, scale, np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
        )

    def possible_pairs(
        self, tile: pa.Table, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, column indices and a candidate-pair mask per batch of tile rows.

        A pair is a candidate if its similarity could reach the threshold. By Cauchy-Schwarz, for
        vectors with quantisation errors `a` and `b`, the quantised dot product differs from the
        true cosine by at most `a + b + a * b`.
        """
        all_rows, columns, same_block = get_tile_indices(tile)
        dtype = (
            np.float32 if self.codes.shape[1] <= MAX_FLOAT32_EXACT_DIM else np.float64
        )
        codes, scale, error = (
            array.astype(dtype) for array in (self.codes, self.scale, self.error)
        )
        column_codes = codes[columns].T
        for start in range(0, len(all_rows), ROWS_PER_STEP):
            rows = all_rows[start : start + ROWS_PER_STEP]
            upper_bound = codes[rows] @ column_codes
            upper_bound *= scale[columns]
            upper_bound *= scale[rows, None]
            upper_bound += error[columns] * (1 + error[rows].max())
            pair_mask = upper_bound >= threshold - COSINE_TOLERANCE - error[rows, None]
            if same_block:
                pair_mask &= rows[:, None] < columns
            yield rows, columns, pair_mask


def _search(distinct_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per matched vector and tile.

    `links` is the vector's match count in that tile, and `other` is an id in the same component.
    """
    pivots = _sample_pivots(distinct_df)

    @F.arrow_udf(ROUTE_SCHEMA)
    def route(vectors: pa.Array) -> pa.Array:
        return _assign_cells(pivots, threshold, vectors)

    base_cols = ["id", "first", "copies", "vector"]
    routed_df = stored(
        distinct_df.select(*base_cols, route("vector").alias("route")).select(
            *base_cols, "route.*"
        )
    )
    replicated_df = routed_df.withColumn("cell", F.explode("cells")).selectExpr(
        "shiftleft(bigint(cell), 32) + length(codes) AS group",
        "cell = home AS probe",
        *("id", "lane", "codes", "scale", "error"),
    )
    cost_expr = f"greatest(length(codes), {BLOCK_COMPONENTS // BLOCK_ROWS})"
    tiles_df = assign_tiles(replicated_df, cost_expr, BLOCK_COMPONENTS)
    candidates_df = map_tiles(
        tiles_df, partial(_find_candidates, threshold), tiles_df.schema
    )
    candidate_vectors_df = candidates_df.join(
        routed_df.select(*base_cols, "home", "cells"), "id"
    )
    return map_tiles(
        candidate_vectors_df, partial(_verify_candidates, threshold), MATCH_SCHEMA
    )


def _sample_pivots(distinct_df: DataFrame) -> np.ndarray:
    """Sample a bounded number of pivots. The choice affects performance but never the result."""
    num_vectors, max_dim = distinct_df.selectExpr(
        "count(*)", "max(size(vector))"
    ).first()
    if num_vectors <= CELL_ROWS:
        return np.ones((1, 1))
    num_pivots = min(
        math.ceil(num_vectors / CELL_ROWS), max(PIVOT_BYTES // (8 * max_dim), 1)
    )
    oversampled_df = distinct_df.filter(
        f"pmod(xxhash64(vector), {num_vectors}) < {2 * num_pivots + 50}"
    )
    sample = (
        oversampled_df.orderBy(F.xxhash64("vector"))
        .limit(num_pivots)
        .select("vector")
        .toArrow()
    )
    return _normalise_rows(_to_scaled_matrix(sample["vector"]))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Zero-pad vectors into a matrix, scaling rows by powers of two so squares cannot overflow."""
    dims = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(dims.max()) < dims[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(pivots: np.ndarray, threshold: float, vectors: pa.Array) -> pa.Array:
    radius = math.sqrt(2 - 2 * threshold) / 2
    batch_size = min(max(PRODUCTS_PER_STEP // len(pivots), 1), ROWS_PER_STEP)
    routes = []
    for start in range(0, len(vectors), batch_size):
        unit_vectors = _normalise_rows(
            _to_scaled_matrix(vectors[start : start + batch_size])
        )
        dims = pc.list_value_length(vectors[start : start + batch_size]).to_numpy()
        common_dim = min(unit_vectors.shape[1], pivots.shape[1])
        similarities = unit_vectors[:, :common_dim] @ pivots[:, :common_dim].T
        home_cells = similarities.argmax(axis=1)
        pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
        cell_mask = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= radius * pivot_distances + COSINE_TOLERANCE
        )
        quantised = QuantisedVectors.of(unit_vectors)
        codes = quantised.codes[np.arange(unit_vectors.shape[1]) < dims[:, None]]
        routes.append(
            records(
                home=home_cells.astype(np.int32),
                cells=to_list_array(
                    cell_mask.nonzero()[1].astype(np.int32),
                    lengths_to_offsets(cell_mask.sum(axis=1)),
                ),
                codes=TextBuffer(
                    codes.view(np.uint8), lengths_to_offsets(dims)
                ).to_arrow(),
                scale=quantised.scale,
                error=quantised.error,
            )
        )
    return pa.concat_arrays(routes)


def _read_quantised(tile: pa.Table) -> QuantisedVectors:
    codes = TextBuffer.of(tile["codes"]).data.view(np.int8).reshape(len(tile), -1)
    return QuantisedVectors(codes, *columns_to_numpy(tile, "scale", "error"))


def _find_candidates(threshold: float, tile: pa.Table) -> pa.Table:
    """Filter the tile to vectors that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for rows, columns, pair_mask in _read_quantised(tile).possible_pairs(
        tile, threshold
    ):
        is_candidate[rows[pair_mask.any(axis=1)]] = is_candidate[
            columns[pair_mask.any(axis=0)]
        ] = True
    return tile.filter(is_candidate)


def _verify_candidates(threshold: float, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs in double precision, then count and union the matches."""
    ids, min_vec_ids, copies, home_cells = columns_to_numpy(
        tile, "id", "first", "copies", "home"
    )
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)

    # Vectors replicated to each other's cell are paired twice; count only the lower-numbered cell.
    cells, home_indices = np.unique(home_cells, return_inverse=True)
    replica_rows = np.repeat(np.arange(len(tile)), pc.list_value_length(tile["cells"]))
    replica_cells = pc.list_flatten(tile["cells"]).to_numpy()
    is_lower_cell = np.isin(replica_cells, cells) & (
        replica_cells < home_cells[replica_rows]
    )
    already_compared = np.zeros((len(tile), len(cells)), bool)
    already_compared[
        replica_rows[is_lower_cell],
        np.searchsorted(cells, replica_cells[is_lower_cell]),
    ] = True

    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns, pair_mask in _read_quantised(tile).possible_pairs(
        tile, threshold
    ):
        pair_mask &= ~already_compared[rows][:, home_indices[columns]]
        column_mask = pair_mask.any(axis=0)
        columns = columns[column_mask]
        cosines = (
            matrix[rows] @ matrix[columns].T / (norms[rows, None] * norms[columns])
        )
        is_match = pair_mask[:, column_mask] & (cosines >= threshold)
        match_counts[rows] += is_match @ copies[columns]
        match_counts[columns] += copies[rows] @ is_match
        left, right = (is_match & (roots[rows, None] != roots[columns])).nonzero()
        roots = union_find(roots, rows[left], columns[right])
    matches = pa.table(
        {
            "id": ids,
            "first": min_vec_ids,
            "other": min_vec_ids[roots],
            "links": match_counts,
        }
    )
    return matches.filter(match_counts > 0)
