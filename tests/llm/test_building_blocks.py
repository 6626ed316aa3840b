"""Tests for byte buffers, suffix arrays, salted groups, tiles and connected components."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm import groups
from creditloom.llm.arrays import stable_argsort
from creditloom.llm.components import connected_components
from creditloom.llm.double_array import DoubleArrayTrie
from creditloom.llm.groups import SHUFFLE_CLEANUP_KEY, join_summary, stored, summarise
from creditloom.llm.suffix_arrays import (
    adjacent_lcp,
    prefix_doubling_sort,
    two_stage_sort,
)
from creditloom.llm.texts import TextBuffer
from creditloom.llm.tiles import assign_tiles
from tests.llm.corpora import find_connected_components, split_words

LOW_CARDINALITY_BYTES = st.lists(
    st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=80
).map(bytes)
hypothesis_settings = settings(max_examples=300, deadline=None, database=None)


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.text("ab\x00é \t\n\x0b\x1c", max_size=30), min_size=1, max_size=6
    )
)
def test_word_hashes_and_codes_match_iff_words_are_equal(texts):
    words = TextBuffer.of(pa.array(texts, pa.string())).words()
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for word_ids in (words.hashes().tolist(), words.codes().tolist()):
        pairs = set(zip(expected, word_ids, strict=True))
        assert len(pairs) == len(set(expected)) == len(set(word_ids))


def test_stable_argsort_handles_keys_too_wide_to_pack():
    keys = np.array([2**63, 5, 2**63, 0, 5], np.uint64)
    assert stable_argsort(keys).tolist() == [3, 1, 4, 0, 2]


@hypothesis_settings
@given(LOW_CARDINALITY_BYTES, st.integers(1, 90))
def test_two_stage_sort_orders_suffixes_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = two_stage_sort(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert adjacent_lcp(data, suffix_array, depth).tolist() == [0, *expected_lcp]


@hypothesis_settings
@given(LOW_CARDINALITY_BYTES)
def test_prefix_doubling_sort_returns_suffix_and_lcp_arrays(text):
    suffix_array, lcp = prefix_doubling_sort(np.frombuffer(text, np.uint8))
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


@hypothesis_settings
@given(
    st.sets(LOW_CARDINALITY_BYTES.map(lambda key: key[:4])),
    st.lists(LOW_CARDINALITY_BYTES, min_size=1, max_size=3),
)
def test_trie_finds_all_matches_within_text_boundaries(keys, texts):
    values = {key: index for index, key in enumerate(keys)}
    batch = TextBuffer.of(pa.array(texts))
    expected = {
        (offset + start, offset + start + len(key), value)
        for offset, text in zip(batch.offsets, texts)
        for key, value in values.items()
        for start in range(len(text))
        if text.startswith(key, start)
    }
    assert sorted(zip(*DoubleArrayTrie.build(values).matches(batch))) == sorted(
        expected
    )


def test_join_summary_spreads_hot_key_across_partitions(spark, uncoalesced):
    df = stored(
        spark.range(0, 6000, 1, 40).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    )
    summary = summarise(df, ["key"], first="min(id)").hint("merge")
    joined = (
        join_summary(df, summary, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert {row.id: row.first for row in joined} == {n: n % 2 * n for n in range(6000)}
    assert max(Counter(row.task for row in joined if row.key == -1).values()) < 1200
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_stored_cleans_up_only_its_own_shuffle_files(spark, monkeypatch):
    def get_cleanup_mode(df):
        return df._jdf.queryExecution().shuffleCleanupMode().toString()

    monkeypatch.setattr(
        groups, "checkpointed", lambda df: (df, spark.range(1).distinct())
    )
    stored_df, other_df = stored(spark.range(1).distinct())
    assert (get_cleanup_mode(stored_df), get_cleanup_mode(other_df)) == (
        "RemoveShuffleFiles",
        "DoNotCleanup",
    )


def test_probe_is_paired_with_each_group_member_in_exactly_one_tile(spark):
    members = spark.range(60).selectExpr("id", "id % 2 AS group", "id % 5 < 2 AS probe")
    tiles = {}
    for row in assign_tiles(stored(members), "1", 4).collect():
        tiles.setdefault((row.group, row.row_block, row.column_block), []).append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for tile in tiles.values()
        for a, b in combinations(sorted(tile), 2)
        if (a.is_row and b.is_column) or (b.is_row and a.is_column)
    )
    pairs = combinations(range(60), 2)
    assert pair_counts == {
        (a, b): 1 for a, b in pairs if a % 2 == b % 2 and min(a % 5, b % 5) < 2
    }


def test_connected_components_handles_chains_stars_and_duplicate_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(100, 160)),
        (300, 300),
        (200, 100),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "id bigint, other bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        p for p in expected.items() if p[0] != p[1]
    )
