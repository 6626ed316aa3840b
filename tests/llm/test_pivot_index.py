"""Test the pivot-distance index against brute-force search."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import pivot_index
from creditloom.llm.pivot_index import (
    NO_SCORE,
    Annuli,
    PivotIndex,
    Pivots,
    quantise_embeddings,
    search_page,
)
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf],
    [-math.inf, 0.0],
    [1e30],
]


def reference_search(rows, queries, k):
    def quantise(pairs):
        return [(n, [math.floor(256 * x) for x in vector]) for n, vector in pairs]

    candidates, results = quantise(rows), Counter()
    for query_id, query in quantise(queries):
        products = (
            (sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        top_k = sorted((-score, n) for score, n in products if n != query_id)[:k]
        results.update(
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        )
    return results


def search(spark, rows, queries, k):
    dfs = [
        with_conflicting_columns(spark.createDataFrame(data, VECTOR_SCHEMA))
        for data in (rows, queries)
    ]
    result_df = PivotIndex.build(quantise_embeddings(dfs[0])).search(
        quantise_embeddings(dfs[1]), k
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    return Counter(map(tuple, result_df.collect()))


def clustered(rng, num_rows, clusters=12, width=8):
    points = rng.normal(size=(clusters, width))[rng.integers(clusters, size=num_rows)]
    points += rng.normal(0, 0.1, points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.fixture
def small_pages(monkeypatch, uncoalesced):
    monkeypatch.setattr(pivot_index, "CLUSTER_ROWS", 50)
    monkeypatch.setattr(pivot_index, "PAGE_ROWS", 64)
    monkeypatch.setattr(pivot_index, "PRODUCTS_PER_STEP", 500)


@pytest.mark.parametrize("shape", ["clustered", "of all lengths", "tied", "huge"])
def test_search_matches_brute_force(spark, small_pages, shape):
    rng = np.random.default_rng(1)
    matrix = {
        "clustered": clustered(rng, 900),
        "of all lengths": clustered(rng, 900) * rng.lognormal(0, 2, (900, 1)),
        "tied": rng.integers(-1, 2, (900, 3)) / 256,
        "huge": 4e6 * clustered(rng, 900, clusters=1).round(1)
        + rng.random((900, 8)) / 50,
    }[shape]
    rows = list(zip(rng.permutation(900).tolist(), matrix.tolist()))
    queries = rows[:150] + [
        (-1 - n, (-vector).tolist()) for n, vector in enumerate(matrix[:20])
    ]
    assert search(spark, rows, queries, 5) == reference_search(rows, queries, 5)


def test_handles_edge_case_vectors_and_many_duplicates(spark, small_pages):
    rng = np.random.default_rng(2)
    edge_cases = [[], [0.0] * 8, [-0.001], [1.0] * 900]
    rows = list(
        enumerate([*clustered(rng, 200).tolist(), *[[0.5] * 8] * 200, *edge_cases])
    )
    rows += rows[:10] + [(3, [1.0, 2.0])]
    invalid_rows = [(1000 + n, vector) for n, vector in enumerate(INVALID_VECTORS)] + [
        (None, [9.0])
    ]
    assert search(
        spark, rows + invalid_rows, rows + invalid_rows, 3
    ) == reference_search(rows, rows, 3)
    pages = PivotIndex.build(
        quantise_embeddings(spark.createDataFrame(rows, VECTOR_SCHEMA))
    ).rows.groupBy("page")
    assert max(row["count"] for row in pages.count().collect()) < 100


def test_duplicate_vectors_are_not_scored_pairwise(spark, monkeypatch):
    original_exact_products = pivot_index.exact_products
    pair_count = spark.sparkContext.accumulator(0)

    def exact_products_spy(left, right):
        pair_count.add(len(left) * len(right))
        return original_exact_products(left, right)

    monkeypatch.setattr(pivot_index, "exact_products", exact_products_spy)
    duplicates_df = spark.range(60_000).selectExpr(
        "id AS vec_id", "array(3L, 4L) AS vector"
    )
    actual = (
        PivotIndex.build(duplicates_df).search(duplicates_df, 3).toArrow().to_pandas()
    )
    neighbours = (
        actual.pivot(index="query_id", columns="rank", values="vec_id")
        .to_numpy()
        .tolist()
    )
    assert neighbours == [[1, 2, 3], [0, 2, 3], [0, 1, 3], *[[0, 1, 2]] * 59_997]
    assert set(actual.score) == {25} and 0 < pair_count.value < 100


def test_excludes_self_matches_when_one_id_fills_top_k(spark, small_pages):
    rows = (
        [(0, [2.0, 0.0])] * 9
        + [(0, [3.0, 0.0])]
        + [(n, [2.0, 0.0]) for n in range(1, 9)]
    )
    queries = [*rows, (0, [0.0, 0.0]), (77, [2.0, 0.0])]
    assert search(spark, rows, queries, 3) == reference_search(rows, queries, 3)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    rows = [(n, [n - 1.0, 0.25]) for n in range(size)]
    queries = [*rows, (9, [1.0])]
    assert search(spark, rows, queries, 5) == reference_search(rows, queries, 5)
    assert not search(spark, rows, [], 5)


@pytest.mark.parametrize("size", [0, 300])
def test_saved_index_can_be_queried(spark, small_pages, outputs, size):
    rows = list(enumerate(clustered(np.random.default_rng(4), size).tolist()))
    queries = [(-1, [0.3] * 8), *rows[:9]]
    vectors_df, queries_df = (
        quantise_embeddings(spark.createDataFrame(data, VECTOR_SCHEMA))
        for data in (rows, queries)
    )
    result_df = outputs.save("index", PivotIndex.build(vectors_df)).search(
        queries_df, 4
    )
    assert Counter(map(tuple, result_df.collect())) == reference_search(
        rows, queries, 4
    )


def test_saved_index_can_be_extended_with_larger_norms_and_more_dimensions(
    spark, small_pages, outputs
):
    rng = np.random.default_rng(5)
    old_rows = list(enumerate(clustered(rng, 300).tolist()))
    outliers = clustered(rng, 100, width=11) * rng.lognormal(0, 1, (100, 1))
    new_rows = list(
        enumerate(
            [*outliers.tolist(), *(vector for _, vector in old_rows[:50])], start=290
        )
    )
    old_df, empty_df, new_df = (
        quantise_embeddings(spark.createDataFrame(data, VECTOR_SCHEMA))
        for data in (old_rows, [], new_rows)
    )
    extended_index = (
        outputs.save("index", PivotIndex.build(old_df))
        .extended(empty_df)
        .extended(new_df)
    )
    result_df = outputs.save("index", extended_index).search(old_df.union(new_df), 4)
    assert Counter(map(tuple, result_df.collect())) == reference_search(
        old_rows + new_rows, old_rows + new_rows, 4
    )
    assert extended_index.annuli.slots[-1] == 450


def test_bounds_prune_most_pages_and_annuli_for_clustered_vectors(
    spark, small_pages, monkeypatch
):
    rows = list(
        enumerate(clustered(np.random.default_rng(3), 3000, clusters=30).tolist())
    )
    index = PivotIndex.build(
        quantise_embeddings(spark.createDataFrame(rows, VECTOR_SCHEMA))
    )
    index_table = index.rows.toArrow().sort_by("vec_id")
    ids = index_table["vec_id"][:100]
    vectors = index_table["vector"][:100]
    unset_thresholds = [NO_SCORE] * 100
    query_table = pa.table(
        {"query_no": ids, "query_id": ids, "vector": vectors, "floor": unset_thresholds}
    )

    pair_counts = []
    original_exact_products = pivot_index.exact_products

    def exact_products_spy(left, right):
        pair_counts.append(len(left) * len(right))
        return original_exact_products(left, right)

    monkeypatch.setattr(pivot_index, "exact_products", exact_products_spy)
    thresholds = search_page(index.annuli, query_table, index_table, 5)[
        "score"
    ].to_numpy()[4::5]
    assert sum(pair_counts) < 0.05 * 100 * 3000
    page_ranges = (
        index.annuli.pages_in_reach(np.array(vectors.to_pylist()), thresholds)
        .flatten()
        .to_pylist()
    )
    assert (
        sum(page_range["last"] - page_range["first"] + 1 for page_range in page_ranges)
        < 0.1 * 100 * 3000 / 64
    )


def test_page_ranges_per_query_do_not_grow_with_page_count():
    pivots = Pivots(np.zeros((1, 2)), np.array([2.0, 4.0]))
    radii = np.array([1.0, 3.0, 5.0])
    annuli = Annuli(
        pivots, np.arange(3), radii, radii, radii, np.arange(4) * 10**12, 1_000
    )
    page_ranges = annuli.pages_in_reach(
        np.array([[1, 0]] * 3), np.array([NO_SCORE, 4, 6])
    )
    last_page = 3 * 10**9 - 1
    assert page_ranges.to_pylist() == [
        [{"first": n * 10**9, "last": last_page}] for n in (0, 2)
    ] + [[]]
