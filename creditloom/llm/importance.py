"""Importance resampling of documents towards a target corpus (Xie et al. 2023).

Word n-grams are hashed into buckets by CRC-32, computed from the prefix CRCs of the
separator-normalised text. The first pass counts each corpus's features per bucket. The second sums
each document's log ratios of target to corpus frequency, and the Gumbel top-k trick then samples
without replacement. The text column is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    records,
)
from creditloom.llm.groups import stored
from creditloom.llm.prefix_crc import PrefixCrc
from creditloom.llm.texts import TEXT_SETTINGS, TextBuffer, map_texts
from creditloom.operators.frames import aggregate
from creditloom.operators.membership import StoredKeySet
from creditloom.operators.ranking import with_range_partitioned_totals
from creditloom.session import apply_defaults, run_concurrently
from creditloom.sources.storage import Folder

# Log ratios are fixed-point integers (thousandths), so sums are exact in any order.
WEIGHT_SCALE = 1000

# Bounds memory use: every task holds one value per bucket.
MAX_BUCKETS = 1 << 22

_WEIGHT_SCHEMA = "n_words bigint, n_features bigint, weight bigint"


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes space-joined n-grams of 1 to `longest` words to features, as CRC-32 modulo `buckets`.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    longest: int = 2
    buckets: int = 10_000
    crc: PrefixCrc = field(default_factory=PrefixCrc.build, repr=False, compare=False)

    def __post_init__(self) -> None:
        if self.longest < 1 or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Expected n-grams of 1 word or more, in 1 to {MAX_BUCKETS:,} buckets"
            )

    def of(self, texts: TextBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1, yield the bucket ids of all n-grams in order and the count per text."""
        lowered = texts.lowered()
        data = lowered.data
        is_word_byte = (
            (data >= 0x80) | ((data - ord("a")) < 26) | ((data - ord("0")) < 10)
        )
        words = lowered.tokens(is_word_byte)
        offsets = lengths_to_offsets(words.stops - words.starts + 1)
        starts, stops = offsets[:-1], offsets[1:] - 1
        normalised = np.full(offsets[-1], ord(" "), np.uint8)
        word_mask = np.ones(offsets[-1], bool)
        word_mask[stops] = False
        normalised[word_mask] = data[is_word_byte]
        prefix_crcs = self.crc.running(normalised)
        for extra_words in range(self.longest):
            counts = np.maximum(words.counts - extra_words, 0)
            first_words = concat_ranges(words.offsets[:-1], counts)
            crcs = self.crc.between(
                prefix_crcs, starts[first_words], stops[first_words + extra_words]
            )
            yield crcs % np.uint32(self.buckets), counts

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the features per bucket over the whole `text` column."""
        apply_defaults(docs.sparkSession, TEXT_SETTINGS)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for chunk in TextBuffer.of(batch.column(0)).chunks():
                    for bucket_ids, _ in self.of(chunk):
                        np.add.at(counts, bucket_ids, 1)
            nonempty_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
            )

        texts = docs.select(F.col("text").cast("binary"))
        partial_counts = texts.mapInArrow(
            count_partition, "bucket bigint, features bigint"
        )
        totals = aggregate(
            partial_counts, ["bucket"], features="sum(features)"
        ).toArrow()
        counts = np.zeros(self.buckets, np.int64)
        np.put(counts, *columns_to_numpy(totals, "bucket", "features"))
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios (`gains`) of relative frequency in the target to that in the corpus."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams
    ) -> ImportanceModel:
        """Fit on the `text` of both tables. Counts use add-one smoothing, so either may be empty."""
        corpus_counts, target_counts = run_concurrently(
            docs.sparkSession,
            lambda: features.count(docs) + 1,
            lambda: features.count(target) + 1,
        )
        ratios = (
            target_counts
            * float(corpus_counts.sum())
            / (corpus_counts * float(target_counts.sum()))
        )
        return cls(
            features,
            np.array([math.floor(WEIGHT_SCALE * math.log(ratio)) for ratio in ratios]),
        )

    def weigh(self, texts: TextBuffer) -> pa.Array:
        """Return each text's word count, feature count and weight (the sum of its log ratios)."""
        counts, weights = [], []
        for bucket_ids, ngram_counts in self.features.of(texts):
            counts.append(ngram_counts)
            weights.append(
                np.diff(
                    lengths_to_offsets(self.gains[bucket_ids])[
                        lengths_to_offsets(ngram_counts)
                    ]
                )
            )
        return records(n_words=counts[0], n_features=sum(counts), weight=sum(weights))

    def save(self, folder: Folder) -> None:
        """Save the model so that later batches of documents are weighted consistently."""
        row = (self.features.longest, self.gains)
        folder.write_rows("importance", [row], "longest int, gains array<bigint>")

    @classmethod
    def load(cls, folder: Folder) -> ImportanceModel:
        """Load a model written by `save`."""
        (row,) = folder.read_rows("importance")
        return cls(
            HashedNgrams(row["longest"], len(row["gains"])), np.array(row["gains"])
        )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Score every document and sample by importance weight, without replacement.

    Returns `doc_id`, `n_features`, `weight`, `score`, `rank` (1-based, null unless sampled) and
    `n_words` for each input row.

    The score is the weight plus Gumbel noise that depends only on the seed and the id. Among rows
    with at least `min_words` words, the top `percent` by score are sampled, rounded down, with ties
    broken by the smaller id. Texts are never truncated; a null or empty text has no features and
    weight 0. A null id gets the same noise as an empty one and loses ties. Duplicate rows count
    separately and get consecutive ranks, shortest first. Other columns are ignored, and an empty
    input returns no rows.
    """
    digest = f"sha2(concat('{seed:d}:', coalesce(string(doc_id), '')), 256)"
    uniform = f"(double(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
    weight_col = map_texts(F.col("text"), model.weigh, _WEIGHT_SCHEMA).alias("it")
    scored = stored(
        docs.select("doc_id", weight_col).selectExpr(
            "doc_id",
            "it.*",
            f"it.weight + floor(-{WEIGHT_SCALE} * ln(-ln({uniform}))) AS score",
        )
    )
    eligible = scored.filter(f"n_words >= {min_words}")
    sample_size = eligible.count() * percent // 100
    order_by = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_words", "lane"]
    ranked = with_range_partitioned_totals(eligible, [], order_by, "1").unionByName(
        scored.filter(f"n_words < {min_words}"), allowMissingColumns=True
    )
    rank_expr = f"IF(running <= {sample_size}, running, NULL) AS rank"
    return ranked.selectExpr(
        "doc_id", "n_features", "weight", "score", rank_expr, "n_words"
    )


def filter_resampled(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` was sampled by `resample`; at most those texts are shuffled.

    Rows are unchanged. Those sharing an id are kept or dropped together, and null ids are dropped.
    """
    sampled_ids = stored(resampled.filter("rank IS NOT NULL").select("doc_id")).drop(
        "lane"
    )
    sampled_docs, _ = StoredKeySet.of(sampled_ids).split(docs)
    return sampled_docs
