"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import minhash
from creditloom.llm.arrays import mix
from creditloom.llm.minhash import (
    CirculantHasher,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from creditloom.llm.shingles import bucket_by_rare_shingles
from creditloom.llm.texts import TextBuffer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(texts, width):
    shingle_sets = []
    for text in texts:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    roots = find_connected_components(range(len(texts)), edges)
    return {n: (n, len(shingle_sets[n]), roots[n], roots[n] == n) for n in roots}


def make_near_duplicate_corpus():
    """Build variants above and below the threshold, an edit chain, and texts sharing a passage."""
    rng = random.Random(2)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        base,
        base.upper(),
        base.replace(" ", "\n"),
    ]
    texts += ["X", "É", "é"]
    texts += [replace_random_words(rng, base, rng.randint(1, 9)) for _ in range(120)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(80)]
    texts += [generate_text(rng, 50) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, block_words, crowd", [(2, 500_000, 0), (5, 4_000, 2_000)]
)
def test_components_match_brute_force(spark, monkeypatch, width, block_words, crowd):
    monkeypatch.setattr(minhash, "CROWD_PROBES", crowd)
    monkeypatch.setattr(minhash, "BLOCK_WORDS", block_words)
    texts = make_near_duplicate_corpus()
    docs = with_conflicting_columns(documents(spark, texts))
    assert collect_by_id(
        near_duplicates(docs, SimilarityConfig(width))
    ) == brute_force_dedup(texts, width)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 30_000)
    texts = [
        "a b c d e f",
        "a b c d e",
        "p q r s t",
        "p q r s",
        long_text,
        replace_random_words(rng, long_text, 500),
    ]
    texts.append(f"{long_text} {generate_text(rng, 9_000)}")
    actual = collect_by_id(
        near_duplicates(documents(spark, texts), SimilarityConfig(2))
    )
    assert [actual[n].component_id for n in range(7)] == [0, 0, 2, 3, 4, 4, 6]


def test_distinguishes_words_with_colliding_hashes(spark):
    colliding_words = ["internationalism", "hzktaihl3sf{9c66"]
    assert len(set(TextBuffer.of(pa.array(colliding_words)).words().hashes())) == 1
    texts = [*colliding_words, " ".join(colliding_words)]
    assert collect_by_id(
        near_duplicates(documents(spark, texts), SimilarityConfig(1))
    ) == brute_force_dedup(texts, 1)


def test_rare_shingle_buckets_group_similar_sets_but_not_templated_pages(spark):
    rng = random.Random(4)
    shingle_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(150)
    ]
    template = generate_text(rng, 160)
    pages = [
        f"{template} {' '.join(f'own{n}x{k}' for k in range(40))}" for n in range(300)
    ]
    docs = documents(spark, [*map(" ".join, shingle_sets), *pages]).selectExpr(
        "doc_id AS id", "text"
    )
    buckets = defaultdict(set)
    for doc_id, bucket in bucket_by_rare_shingles(docs, width=1, percent=80).collect():
        buckets[doc_id].add(bucket)
    assert max(buckets) < len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        assert buckets[a] & buckets[b] or 100 * len(left & right) < 80 * len(
            left | right
        )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [{"doc_id": n, "text": "one two three"} for n in (None, 7, 7, 9, 9)]
    actual = near_duplicates(documents(spark, rows)).orderBy("doc_id").collect()
    assert actual == [
        (None, 1, None, True),
        *[(7, 1, 7, True)] * 2,
        *[(9, 1, 7, False)] * 2,
    ]
    assert near_duplicates(documents(spark, [])).collect() == []


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        {"doc_id": n, "text": t}
        for n, t in ((3, "a b"), (3, "a b"), (5, "A B"), (6, None))
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = docs.filter("doc_id != 5").distinct().collect()
    assert sorted(drop_near_duplicates(docs).collect()) == sorted(expected)


def test_signatures_are_circular_shift_minima_and_estimate_jaccard_similarity():
    hasher = CirculantHasher.draw(2000, seed=0)
    left, right = (
        mix(np.arange(start, start + 3000, dtype=np.uint64)) for start in (0, 1000)
    )
    signatures = hasher.signatures([left, right])
    universe_size = len(hasher.first)
    positions = hasher.first[left >> (64 - minhash.UNIVERSE_BITS)]
    for shift in (0, 1, 1999):
        assert (
            signatures[0, shift]
            == np.roll(hasher.second[:universe_size], -shift)[positions].min()
        )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.5, abs=0.04)
