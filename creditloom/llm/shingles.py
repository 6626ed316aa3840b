"""Exact word shingle sets, and filters that prune candidate pairs without a full comparison."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    changes,
    to_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)
from creditloom.llm.groups import join_summary, stored, summarise
from creditloom.llm.texts import TextBuffer, TokenSpans, map_texts
from creditloom.operators.frames import aggregate

PARITY_BITS = 2048


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text; text `i` has those in `offsets[i]:offsets[i + 1]`.

    Within a batch, `codes` are equal if and only if the shingles have the same words. `firsts`
    holds the index of each shingle's first word.
    """

    words: TokenSpans
    width: int
    firsts: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, width: int) -> Shingles:
        """Build ASCII-lowercased shingles. A non-blank text under `width` words is one shingle."""
        words = texts.lowered().words()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        text_idx = np.arange(len(texts)).repeat(counts)
        word_codes = words.codes().astype(np.int64) + 1
        ends = words.offsets[1:][text_idx]
        base = int(word_codes.max(initial=0)) + 1
        codes = np.zeros(len(starts), np.int64)
        for step in range(width):
            if (int(codes.max(initial=0)) + 1) * base >= 2**63:
                codes = _dictionary_encode(codes)
            codes = codes * base + word_codes.take(starts + step, mode="clip") * (
                starts + step < ends
            )
        order = stable_argsort(codes := _dictionary_encode(codes))
        distinct = np.sort(order[changes(codes[order], text_idx[order])])
        offsets = np.searchsorted(distinct, lengths_to_offsets(counts))
        return cls(words, width, starts[distinct], codes[distinct], offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        word_hashes = self.words.hashes()
        ends = self.words.offsets[1:].repeat(self.sizes)
        hashes = np.zeros(len(self.firsts), np.uint64)
        for positions in (self.firsts + step for step in range(self.width)):
            hashes = mix(
                hashes + word_hashes.take(positions, mode="clip") * (positions < ends)
            )
        return hashes

    def digests(self) -> list[bytes]:
        """Return a 16-byte SHA-256 prefix of each text's words; equal digests imply equal sets."""
        words = self.words
        joined = np.append(words.data, np.uint8(0))[
            concat_ranges(words.starts, words.lengths + 1)
        ]
        bounds = lengths_to_offsets(words.lengths + 1)
        joined[bounds[1:] - 1] = ord(" ")
        parts = np.split(joined, bounds[words.offsets[1:-1]])
        return [hashlib.sha256(part).digest()[:16] for part in parts]


def compute_parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a bitmap per set, marking bits hit by an odd number of hashes (Sandes et al. 2020).

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    bits = np.arange(len(sizes)).repeat(sizes) * PARITY_BITS + (
        hashes % PARITY_BITS
    ).view(np.int64)
    parity = np.bincount(bits, minlength=len(sizes) * PARITY_BITS).astype(np.uint8) & 1
    return np.packbits(parity).reshape(len(sizes), -1)


def bucket_by_rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return `id` and `bucket` rows such that texts at least `percent` similar share a bucket.

    With shingles sorted by ascending document frequency, two such sets must overlap in a short
    prefix of each, and in an even shorter prefix of the smaller set (prefix filtering, Xiao et al.
    2008). Page-specific shingles sort before template shingles, so pages that share only a
    template do not become candidates.
    """

    def hash_shingles(chunk: TextBuffer) -> pa.Array:
        shingles = Shingles.of(chunk, width)
        return to_list_array(shingles.hashes().view(np.int64), shingles.offsets)

    shingle_hashes = map_texts(F.col("text"), hash_shingles, "array<bigint>")
    hashed = stored(texts.select("id", shingle_hashes.alias("own")))
    shingles = hashed.selectExpr(
        "id", "lane", "size(own) AS size", "explode(own) AS bucket"
    )
    doc_frequencies = summarise(shingles, ["bucket"], holders="count(*)").filter(
        "holders > 1"
    )
    shared = aggregate(
        join_summary(shingles, doc_frequencies, ["bucket"]),
        ["id", "size"],
        shared="sort_array(collect_list(struct(holders, bucket))).bucket",
    )
    # The overlap of two sets is limited to their first common shingle and those sorted after it.
    ranked = shared.selectExpr(
        "id", "size", "posexplode(reverse(shared)) AS (later, bucket)"
    )
    prefixes = stored(
        ranked.filter(f"100L * (later + 1) >= {percent}L * size").selectExpr(
            "id",
            "bucket",
            f"{100 + percent}L * (later + 1) >= {2 * percent}L * size AS as_smaller",
        )
    )
    bucket_flags = summarise(
        prefixes, ["bucket"], is_useful="count(*) > 1 AND bool_or(as_smaller)"
    )
    return join_summary(prefixes, bucket_flags.filter("is_useful"), ["bucket"]).select(
        "id", "bucket"
    )


def _dictionary_encode(codes: np.ndarray) -> np.ndarray:
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
