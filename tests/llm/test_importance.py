"""Test importance resampling against a reference that hashes each n-gram separately."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from creditloom.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    filter_resampled,
    resample,
)
from creditloom.llm.prefix_crc import PrefixCrc
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_sample(rows, target_texts, max_ngram_size, num_buckets, percent):
    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_ngram_size + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    def compute_log_ratio(bucket):
        numerator = (target_counts[bucket] + 1) * (source_counts.total() + num_buckets)
        denominator = (source_counts[bucket] + 1) * (
            target_counts.total() + num_buckets
        )
        return math.floor(1000 * math.log(numerator / denominator))

    source_counts = Counter(
        bucket for row in rows for bucket in hash_ngrams(row["text"])
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    log_ratios = list(map(compute_log_ratio, range(num_buckets)))
    scored = []
    for row in rows:
        doc_id, features = row["doc_id"], hash_ngrams(row["text"])
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        log_weight = sum(log_ratios[bucket] for bucket in features)
        n_words = len(tokenize(row["text"]))
        scored.append(
            [
                doc_id,
                len(features),
                log_weight,
                log_weight + gumbel_noise,
                None,
                n_words,
            ]
        )
    eligible = [row for row in scored if row[5] >= 20]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0], row[5]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored))


@pytest.mark.parametrize("size", [0, 1, 95, 96, 97, 1_200_000])
def test_substring_crc_from_prefix_crcs_matches_zlib(size):
    rng = np.random.default_rng(size)
    crc = PrefixCrc.build()
    data = rng.integers(0, 256, size, np.uint8)
    starts, stops = np.sort(rng.integers(0, size + 1, (2, 200)), axis=0)
    starts[0], stops[0] = 0, size
    expected = [zlib.crc32(data[start:stop]) for start, stop in zip(starts, stops)]
    assert crc.between(crc.running(data), starts, stops).tolist() == expected


@pytest.mark.parametrize(
    "longest, buckets, percent", [(1, 10_000, 10), (3, 97, 55), (2, 1, 100)]
)
def test_resample_matches_reference_on_edge_cases(
    spark, uncoalesced, longest, buckets, percent
):
    rng = random.Random(longest)
    texts = [
        generate_text(rng, rng.randint(15, 40), "abAZÉé09_-@[`{") for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 60_000), "x" * 70_000 + " y"]
    rows = [{"doc_id": i - 5, "text": text} for i, text in enumerate(texts)]
    rows += [
        *rows[:30],
        {"doc_id": None, "text": texts[0]},
        {"doc_id": 3, "text": texts[1]},
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    target_texts = [*texts[:20], None, ""]
    model = ImportanceModel.fit(
        docs, documents(spark, target_texts), HashedNgrams(longest, buckets)
    )
    actual = Counter(map(tuple, resample(docs, model, percent).collect()))
    assert actual == reference_sample(rows, target_texts, longest, buckets, percent)


def test_selects_documents_similar_to_target_and_preserves_columns(spark, outputs):
    rng = random.Random(1)
    docs = documents(
        spark, [generate_text(rng, 50, "ab" if n < 20 else "yz") for n in range(200)]
    )
    docs = with_conflicting_columns(docs)
    target_docs = documents(spark, [generate_text(rng, 5000, "ab")])
    model = outputs.save(
        "importance", ImportanceModel.fit(docs, target_docs, HashedNgrams())
    )
    sampled_df = filter_resampled(docs, resample(docs, model, 10))
    assert sorted(sampled_df.collect()) == sorted(docs.filter("doc_id < 20").collect())


def test_handles_empty_source_or_target(spark):
    empty_df = documents(spark, [])
    rows = [{"doc_id": 1, "text": "one two " * 10}]
    docs = documents(spark, rows)
    features = HashedNgrams()
    assert (
        resample(empty_df, ImportanceModel.fit(empty_df, docs, features), 10).count()
        == 0
    )
    actual = resample(
        docs, ImportanceModel.fit(docs, empty_df, features), 100
    ).collect()
    assert Counter(map(tuple, actual)) == reference_sample(rows, [], 2, 10_000, 100)
