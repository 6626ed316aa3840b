"""Test exact shard sizes and the distribution of the shuffle's communication matrix."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import sharding
from creditloom.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import count_shuffled_rows, collect_values


def list_shard_slots(num_rows, num_shards):
    """Return the sorted (shard, slot) pairs for rows split evenly across shards."""
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    category_sizes = np.array([3, 0, 2, 4])
    samples = Counter(
        tuple(sample_hypergeometric(rng, category_sizes, 4)) for _ in range(20_000)
    )
    for counts, frequency in samples.items():
        probability = math.prod(map(math.comb, category_sizes, counts)) / math.comb(
            9, 4
        )
        assert sum(counts) == 4 and frequency / 20_000 == pytest.approx(
            probability, abs=0.01
        )


def test_separately_sampled_matrix_rows_match_marginals_above_one_billion():
    partition_sizes = np.array([3 * 10**10, 0, 7, 10**10, 5 * 10**9])
    matrix = CommunicationMatrix.between(partition_sizes, shards=3, seed=-2)
    rows = np.array([matrix.row(partition) for partition in range(5)])
    assert rows.min() >= 0 and rows.sum(axis=1).tolist() == partition_sizes.tolist()
    assert rows.sum(axis=0).tolist() == matrix.received.tolist()


def test_slot_assignment_is_unique_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 100)
    texts = [f"text {doc_id}" for doc_id in range(3001)]
    first_run, second_run = (
        collect_by_id(shuffle_into_shards(documents(spark, texts), 7)) for _ in range(2)
    )
    assert (
        first_run
        == second_run
        != collect_by_id(shuffle_into_shards(documents(spark, texts), 7, seed=1))
    )
    assert [first_run[doc_id].text for doc_id in range(3001)] == texts
    assignments = [
        (first_run[doc_id].shard, first_run[doc_id].slot) for doc_id in range(3001)
    ]
    assert sorted(assignments) == list_shard_slots(3001, 7)
    assert (
        np.abs(np.corrcoef(range(3001), np.transpose(assignments))[0, 1:]).max() < 0.07
    )
    adjacent_same_shard_rate = np.mean(
        [a[0] == b[0] for a, b in zip(assignments, assignments[1:])]
    )
    assert adjacent_same_shard_rate == pytest.approx(1 / 7, abs=0.025)


def test_shuffle_matches_reference_using_single_exchange(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 50)
    docs = spark.range(0, 1_000, 1, 4).selectExpr("id AS doc_id")
    sort_keys = collect_values(docs, "xxhash64(3, monotonically_increasing_id())")
    matrix = CommunicationMatrix.between(np.full(4, 250), shards=7, seed=3)
    ids_by_destination = [[] for _ in matrix.received]
    for partition in range(4):
        destinations = matrix.destinations(partition)
        assert list(np.bincount(destinations)) == list(matrix.row(partition))
        for position, destination in enumerate(destinations):
            ids_by_destination[destination].append(250 * partition + position)
    expected = [
        doc_id
        for ids in ids_by_destination
        for doc_id in sorted(ids, key=sort_keys.__getitem__)
    ]

    sharded = shuffle_into_shards(docs, 7, seed=3, is_stored=True)
    assert collect_values(sharded.orderBy("shard", "slot"), "doc_id") == expected
    assert count_shuffled_rows(sharded) == 1_000


def test_all_permutations_of_four_rows_are_equally_likely():
    matrices = (
        CommunicationMatrix.between(np.array([3, 1]), 4, seed) for seed in range(4_800)
    )
    permutation_counts = Counter(
        (*matrix.destinations(0), *matrix.destinations(1)) for matrix in matrices
    )
    assert len(permutation_counts) == 24 and all(
        150 < count < 250 for count in permutation_counts.values()
    )


def test_hot_keys_do_not_cause_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 10)
    rows = [
        {"doc_id": (n, None, 7)[n % 3], "text": "same", "n_chars": n}
        for n in range(3000)
    ]
    sharded = shuffle_into_shards(documents(spark, rows), 7)
    sharded = sharded.selectExpr("*", "spark_partition_id() AS task").collect()
    assert max(Counter(row.task for row in sharded).values()) < 1.5 * 3000 / 8
    assert sorted((row.shard, row.slot) for row in sharded) == list_shard_slots(3000, 7)
    assert sorted(row.n_chars for row in sharded) == list(range(3000))


def test_rejects_partitions_that_change_after_counting():
    matrix = CommunicationMatrix.between(np.array([2, 1]), shards=2, seed=0)
    with pytest.raises(ValueError, match="changed"):
        list(matrix.address(iter([pa.array([0, 1, 2])])))


def test_write_preserves_edge_case_rows_with_more_shards_than_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_TEXTS,
        "long " * 400_000,
        *[{"doc_id": None, "text": "same"}] * 3,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded = shuffle_into_shards(docs.selectExpr("*", "'x' AS slot"), 40)
    write_shards(sharded, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(written_df.select("shard", "slot").collect()) == list_shard_slots(
        len(rows), 40
    )
    assert Counter(written_df.drop("shard", "slot").collect()) == Counter(
        docs.collect()
    )
    assert shuffle_into_shards(documents(spark, []), 40).collect() == []
