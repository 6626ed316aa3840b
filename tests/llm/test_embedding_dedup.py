"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from creditloom.llm import embedding_dedup
from creditloom.llm.embedding_dedup import QuantisedVectors, similar_vectors
from tests.llm.corpora import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows, element_type="float"):
    return spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_dedup(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return {n: (n, adjacency[n].sum(), root, root == n) for n, root in roots.items()}


def make_clustered_vectors():
    """Generate clusters with cosine similarity around 0.95, exact and scaled duplicates, and an arc."""
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(12, 24))
    clustered = centroids[rng.integers(12, size=500)] + rng.normal(
        scale=0.23, size=(500, 24)
    )
    angles = np.arange(0, 3, 0.25)[:, None]
    arc = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    parts = [
        clustered,
        clustered[:20],
        3 * clustered[:9],
        np.tile(clustered[0], (99, 1)),
        arc,
    ]
    return rng.permutation(np.vstack([*parts, rng.normal(size=(200, 24))])).astype(
        np.float32
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_neighbour_counts_and_components_match_brute_force(
    spark, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 25)
        monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
        monkeypatch.setattr(embedding_dedup, "ROWS_PER_STEP", 7)
    matrix = make_clustered_vectors()
    result_df = similar_vectors(
        with_conflicting_columns(make_embeddings_df(spark, enumerate(matrix.tolist())))
    )
    assert collect_by_id(result_df) == brute_force_dedup(matrix.astype(np.float64))


def test_handles_dimensions_exceeding_float32_precision_and_pivot_budget(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 5)
    monkeypatch.setattr(embedding_dedup, "PIVOT_BYTES", 20_000)
    rng = np.random.default_rng(7)
    signs = np.sign(rng.normal(size=(3, 1_100)))[rng.integers(3, size=60)]
    matrix = np.where(rng.random(signs.shape) < 0.0125, -signs, signs) + 0.001
    assert collect_by_id(
        similar_vectors(make_embeddings_df(spark, enumerate(matrix.tolist()), "double"))
    ) == (brute_force_dedup(matrix))


def test_edge_case_vectors_match_only_at_or_above_cosine_threshold(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    extreme = [[1e300, 1e300], [1e-310, 1e-310], [1.0, 1.0, 0.0]]
    at_threshold = [[1.0, 0.0, 0.0, 0.0, 0.0], [19.0, 6.0, 1.0, 1.0, 1.0]]
    below_threshold = [[19.0, -6.0, -1.0, -1.0, -1.000001]]
    rows = [
        *enumerate([*extreme, *at_threshold, *below_threshold, *invalid]),
        (None, [1.0, 1.0]),
    ]
    expected = {n: (n, 0, n, True) for n, _ in rows}
    expected |= {
        0: (0, 1, 0, True),
        1: (1, 1, 0, False),
        3: (3, 1, 3, True),
        4: (4, 1, 3, False),
    }
    assert (
        collect_by_id(similar_vectors(make_embeddings_df(spark, rows, "double")))
        == expected
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    assert (
        similar_vectors(make_embeddings_df(spark, [(4, [1.0])] * 2)).collect()
        == [(4, 1, 4, True)] * 2
    )
    assert similar_vectors(make_embeddings_df(spark, [])).collect() == []


def test_quantised_dot_products_stay_within_error_bound():
    vectors = np.random.default_rng(6).standard_cauchy((400, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = QuantisedVectors.of(unit_vectors)
    assert quantised.codes.dtype == np.int8
    dequantised = quantised.codes * quantised.scale[:, None]
    error = quantised.error
    bound = error[:, None] + error + error[:, None] * error
    assert np.all(
        np.abs(dequantised @ dequantised.T - unit_vectors @ unit_vectors.T) <= bound
    )
    assert bound.max() < 0.05
