"""Exact substring deduplication: remove long byte strings that also occur in an earlier document.

A single suffix array would be several times the size of the corpus, so the work is partitioned
into many small ones, in a way that guarantees identical windows are compared:

1. Each window is fingerprinted by its minimum n-gram hash, which about ten adjacent windows share.
   Only fingerprints are shuffled, and windows whose fingerprint is unique to a document are pruned.
2. Each remaining fingerprint is assigned one of its locations as its `anchor`. Most windows of a
   shared passage get the same anchor, so they are shuffled to it as one contiguous piece of text.
3. The pieces of several anchors form one suffix array, whose longest common prefixes identify equal
   windows. An oversized anchor is split, and the distinct windows of its parts are merged afterwards.

Hashes are used only for partitioning and pruning. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    changes,
    columns_to_numpy,
    read_uint64_windows,
    to_list_array,
    mix,
    lengths_to_offsets,
    records,
    stable_argsort,
    merge_spans,
)
from creditloom.llm.groups import join_summary, stored, summarise
from creditloom.llm.suffix_arrays import adjacent_lcp, suffix_prefixes, two_stage_sort
from creditloom.llm.texts import TEXT_SETTINGS, TextBuffer
from creditloom.operators.frames import aggregate
from creditloom.operators.membership import StoredKeySet
from creditloom.operators.ranking import with_range_partitioned_totals
from creditloom.operators.sampling import repeat_rows
from creditloom.session import apply_defaults

# Target size of a document bundle for fingerprinting. Smaller bundles are used if cores would idle.
BUNDLE_BYTES = 4 << 20
SMALL_BUNDLE_BYTES = 128 << 10
WINDOWS_PER_STEP = 1 << 14

# An anchor identifies a section of a document. All windows of a piece start in the same section.
SECTION_BYTES = 16 << 10
SUFFIX_ARRAY_BYTES = 256 << 10

# Exclusive upper bound on the byte length of a text.
MAX_TEXT_POSITIONS = 1 << 31

FINGERPRINT_SCHEMA = "bundle int, shard int, prints binary, anchors binary"
PIECE_SCHEMA = "anchor int, doc_id bigint, start bigint, data binary"
REPEAT_SCHEMA = "doc_id bigint, starts array<bigint>, length bigint, window binary"
REMOVAL_SCHEMA = "spans array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed byte `spans` and remaining bytes as `kept`.

    A byte is removed if it lies in a substring of `min_bytes` UTF-8 bytes that also occurs in a
    document with a smaller ID. Matching uses the original input and ignores repeats within a
    document. Spans are maximal, with `stop` exclusive, and may split a multi-byte character.

    Null text is treated as empty. Texts under `min_bytes` and rows with a null ID are unchanged and
    do not affect other rows. Rows that share an ID are evaluated independently and are never
    deduplicated against each other, even if their texts are equal. Long texts are not truncated.
    Other columns are ignored. Empty input returns no rows.
    """
    apply_defaults(docs.sparkSession, TEXT_SETTINGS)
    texts, max_rows_per_id = _deduplicate_texts(docs)
    spans = _find_duplicate_spans(
        texts.filter(f"doc_id IS NOT NULL AND length(data) >= {min_bytes}"), min_bytes
    ).selectExpr("*", f"start - start % {MAX_TEXT_POSITIONS} AS origin")
    relative_spans_expr = (
        "collect_list((start - origin AS start, stop - origin AS stop))"
    )
    spans_by_text = aggregate(spans, ["doc_id", "origin"], spans=relative_spans_expr)
    removal = F.arrow_udf(_remove_spans, REMOVAL_SCHEMA)("data", "spans").alias("cut")
    results = (
        texts.join(spans_by_text, ["doc_id", "origin"], "left")
        .select(
            "doc_id", F.length("data").cast("bigint").alias("n_bytes"), removal, "rows"
        )
        .select("doc_id", "n_bytes", "cut.*", "rows")
    )
    return repeat_rows(results, "rows", max_rows_per_id, "row_no").drop("row_no")


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct (`doc_id`, `data`) pairs with their `rows` count, and the maximum rows per ID.

    Texts that share an ID get different `origin` offsets, which keeps their spans distinguishable.
    """
    # Wrap the ID in a struct to make the join null-safe.
    rows = docs.selectExpr(
        "struct(bigint(doc_id) AS doc_id) AS owner",
        "coalesce(cast(text AS binary), X'') AS data",
    )
    unique_id_exprs = ["owner.doc_id", "data", "0L AS origin", "1L AS rows"]
    duplicate_ids = stored(
        aggregate(rows, ["owner"], rows="count(*)").filter("rows > 1")
    )
    if not (max_rows_per_id := duplicate_ids.selectExpr("max(rows)").first()[0]):
        return rows.selectExpr(*unique_id_exprs), 1

    duplicate_id_rows, unique_id_rows = StoredKeySet.of(
        duplicate_ids.select("owner")
    ).split(rows)
    distinct = stored(aggregate(duplicate_id_rows, ["owner", "data"], rows="count(*)"))
    numbered = with_range_partitioned_totals(
        distinct, ["owner"], [F.sha2("data", 256)], "1"
    )
    with_origins = numbered.selectExpr(
        "owner.doc_id", "data", f"running * {MAX_TEXT_POSITIONS}", "rows"
    )
    return (
        unique_id_rows.selectExpr(*unique_id_exprs).union(with_origins),
        max_rows_per_id,
    )


def _find_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    text_stats = stored(
        texts.selectExpr(
            "doc_id", "origin", "length(data) AS size", "sha2(data, 256) AS digest"
        )
    )
    id_ranges = summarise(
        text_stats, ["digest"], first="min(doc_id)", last="max(doc_id)"
    )
    duplicates = join_summary(
        text_stats, id_ranges.filter("first < last"), ["digest"]
    ).filter("doc_id > first")
    # Exact duplicates are skipped by ID, so those with a non-unique ID go through the suffix arrays.
    duplicates = stored(
        duplicates.filter("origin = 0").select("doc_id", "origin", "size")
    )

    pieces = stored(
        _find_shared_pieces(texts, duplicates, _bundle_count(text_stats), width)
    )
    grouped = _assign_suffix_arrays(pieces).groupBy("array_no")
    repeats = stored(
        grouped.applyInArrow(lambda group: _find_repeats(width, group), REPEAT_SCHEMA)
    )
    cross_array_repeats = (
        repeats.filter("window IS NOT NULL")
        .withColumn("first", F.min("doc_id").over(Window.partitionBy("window")))
        .filter("doc_id > first")
        .drop("first")
    )
    return (
        repeats.filter("window IS NULL")
        .union(cross_array_repeats)
        .selectExpr("doc_id", "explode(starts) AS start", "length")
        .selectExpr("doc_id", "start", "start + length AS stop")
        .union(duplicates.selectExpr("doc_id", "0", "size"))
    )


def _bundle_count(text_stats: DataFrame) -> int:
    total_bytes = text_stats.agg(F.sum("size")).first()[0] or 1
    cores = text_stats.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(
            total_bytes / BUNDLE_BYTES, min(4 * cores, total_bytes / SMALL_BUNDLE_BYTES)
        )
    )


def _find_shared_pieces(
    texts: DataFrame, duplicates: DataFrame, num_bundles: int, width: int
) -> DataFrame:
    """Return text pieces whose fingerprints occur in multiple documents, skipping `duplicates`."""
    bundle = (
        F.pmod(F.xxhash64("doc_id", "origin"), F.lit(num_bundles))
        .cast("int")
        .alias("bundle")
    )
    bundled = texts.select(bundle, "doc_id", "origin", "data").groupBy("bundle")
    skipped_ids = duplicates.select(bundle, F.col("doc_id").alias("copy_id"))
    fingerprints = bundled.cogroup(skipped_ids.groupBy("bundle")).applyInArrow(
        lambda key, docs, metadata: _emit_fingerprints(
            width, num_bundles, key, docs, metadata
        ),
        FINGERPRINT_SCHEMA,
    )
    shared_fingerprints = fingerprints.groupBy("shard").applyInArrow(
        _choose_anchors, FINGERPRINT_SCHEMA
    )
    bundle_metadata = shared_fingerprints.unionByName(
        skipped_ids, allowMissingColumns=True
    )
    return bundled.cogroup(bundle_metadata.groupBy("bundle")).applyInArrow(
        lambda docs, metadata: _extract_pieces(width, num_bundles, docs, metadata),
        PIECE_SCHEMA,
    )


def _assign_suffix_arrays(pieces: DataFrame) -> DataFrame:
    """Assign each piece to a bounded suffix array; `split` flags anchors divided into parts."""
    total_bytes = pieces.agg(F.sum(F.length("data"))).first()[0] or 1
    part_counts = summarise(
        pieces, ["anchor"], parts=f"ceil(sum(length(data)) / {SUFFIX_ARRAY_BYTES})"
    )
    salted_hash = "xxhash64(anchor, pmod(xxhash64(doc_id, start), parts))"
    return join_summary(
        pieces, part_counts.filter("parts > 1"), ["anchor"], "left"
    ).selectExpr(
        f"pmod({salted_hash}, {math.ceil(total_bytes / SUFFIX_ARRAY_BYTES)}) AS array_no",
        "parts IS NOT NULL AS split",
        "doc_id",
        "start",
        "data",
    )


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive windows in a bundle that share a fingerprint and start in the same section.

    Each of the `keys` packs the fingerprint's target shard above its low 32 bits.
    """

    texts: TextBuffer
    doc_ids: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    places: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls, docs: pa.Table, metadata: pa.Table, width: int, num_shards: int
    ) -> Segments:
        docs = docs.filter(
            pc.invert(pc.is_in(docs["doc_id"], metadata["copy_id"].drop_null()))
        )
        texts = TextBuffer.of(docs["data"])
        num_windows = len(texts.data) - width + 1
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        for begin, end in zip(texts.offsets[:-1], texts.offsets[1:]):
            is_boundary[begin:end:SECTION_BYTES] = is_boundary[end - width + 1] = True

        starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for offset in range(0, num_windows, WINDOWS_PER_STEP):
            min_hashes = _min_ngram_hashes(
                texts.data[offset : offset + WINDOWS_PER_STEP + width - 1], width
            )
            run_starts = np.flatnonzero(
                changes(min_hashes) | is_boundary[offset : offset + len(min_hashes)]
            )
            starts.append(run_starts + offset)
            hashes.append(min_hashes[run_starts])
        starts, hashes = np.concatenate(starts), mix(np.concatenate(hashes))
        stops = np.append(starts, num_windows)[1:]
        text_idx = texts.owners(starts)
        keys = (hashes >> 32) % num_shards << 32 | hashes & 0xFFFFFFFF
        in_bounds = starts + width <= texts.offsets[text_idx + 1]
        doc_ids, origins = (
            column[text_idx] for column in columns_to_numpy(docs, "doc_id", "origin")
        )
        positions = origins + starts - texts.offsets[text_idx]
        return cls(
            texts,
            *(
                column[in_bounds]
                for column in (doc_ids, starts, stops, positions, keys)
            ),
        )


def _min_ngram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum n-gram hash of each window, with n about two thirds of `width`."""
    ngram_size = max(width * 16 // 25, 1)
    bytes_covered = min(ngram_size, 8)
    hashes = mix(
        read_uint64_windows(data)[: len(data) - bytes_covered + 1]
        << 8 * (8 - bytes_covered)
    )
    while step := min(bytes_covered, ngram_size - bytes_covered):
        hashes = (
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * bytes_covered)
            + hashes[step:]
        )
        bytes_covered += step
    ngrams_covered = 1
    while step := min(ngrams_covered, width - ngram_size + 1 - ngrams_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        ngrams_covered += step
    return hashes


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return TextBuffer(values.astype(np.uint32).view(np.uint8), 4 * offsets).to_arrow()


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed = TextBuffer.of(column)
    return packed.data.view(np.uint32), packed.offsets // 4


def _emit_fingerprints(
    width: int, num_shards: int, key: tuple, docs: pa.Table, metadata: pa.Table
) -> pa.Table:
    """Return a bundle's distinct fingerprints, grouped by shard.

    An anchor's low bit is set if its fingerprint occurs in multiple documents of the bundle.
    """
    segments = Segments.of(docs, metadata, width, num_shards)
    order = stable_argsort(segments.keys)
    keys = segments.keys[order]
    doc_ids = segments.doc_ids[order]
    sections = (segments.places[order] // SECTION_BYTES).view(np.uint64)
    anchors = ((mix(doc_ids.view(np.uint64)) + sections) << 1).astype(np.uint32)
    group_starts = np.flatnonzero(changes(keys))
    anchors = np.minimum.reduceat(anchors, group_starts)
    anchors |= np.minimum.reduceat(doc_ids, group_starts) < np.maximum.reduceat(
        doc_ids, group_starts
    )
    keys = keys[group_starts]
    shard_ids = (keys >> 32).astype(np.int32)
    offsets = np.append(np.flatnonzero(changes(shard_ids)), len(keys))
    return pa.table(
        {
            "bundle": np.full(len(offsets) - 1, key[0].as_py(), np.int32),
            "shard": shard_ids[offsets[:-1]],
            "prints": _pack_uint32(keys, offsets),
            "anchors": _pack_uint32(anchors, offsets),
        }
    )


def _choose_anchors(offers: pa.Table) -> pa.Table:
    """Return each bundle's shared fingerprints, with the minimum candidate anchor for each."""
    (fingerprints, offsets), (anchors, _) = _unpack_uint32(
        offers["prints"]
    ), _unpack_uint32(offers["anchors"])
    order = stable_argsort(fingerprints)
    group_starts = np.flatnonzero(changes(fingerprints[order]))
    counts = np.diff(group_starts, append=len(fingerprints))
    min_anchors = np.empty_like(anchors)
    min_anchors[order] = np.repeat(
        np.minimum.reduceat(anchors[order], group_starts) | (counts > 1), counts
    )
    is_shared = (min_anchors & 1).astype(bool)
    offsets = lengths_to_offsets(is_shared)[offsets]
    assignments = offers.select(["bundle", "shard"])
    assignments = assignments.append_column(
        "prints", _pack_uint32(fingerprints[is_shared], offsets)
    )
    assignments = assignments.append_column(
        "anchors", _pack_uint32(min_anchors[is_shared] >> 1, offsets)
    )
    return assignments.filter(np.diff(offsets) > 0)


def _extract_pieces(
    width: int, num_shards: int, docs: pa.Table, metadata: pa.Table
) -> pa.Table:
    """Merge a bundle's adjacent shared segments with the same anchor into pieces of text."""
    segments = Segments.of(docs, metadata, width, num_shards)
    lookup = metadata.filter(metadata["shard"].is_valid())
    (fingerprints, offsets), (anchors, _) = _unpack_uint32(
        lookup["prints"]
    ), _unpack_uint32(lookup["anchors"])
    shard_ids = np.repeat(
        lookup["shard"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    match_idx = (
        pc.index_in(segments.keys, pa.array(shard_ids << 32 | fingerprints))
        .fill_null(-1)
        .to_numpy()
    )

    shared = np.flatnonzero(match_idx >= 0)
    anchors = anchors[match_idx[shared]]
    doc_ids = segments.doc_ids[shared]
    starts = segments.starts[shared]
    stops = segments.stops[shared]
    positions = segments.places[shared]
    is_piece_start = changes(
        anchors, doc_ids, positions // SECTION_BYTES, starts - positions
    )
    is_piece_start[1:] |= starts[1:] != stops[:-1]
    ends = stops[np.roll(is_piece_start, -1)] + width - 1
    data = segments.texts.data.tobytes()
    pieces = [
        data[start:end]
        for start, end in zip(starts[is_piece_start].tolist(), ends.tolist())
    ]
    return pa.table(
        {
            "anchor": anchors[is_piece_start].astype(np.int32),
            "doc_id": doc_ids[is_piece_start],
            "start": positions[is_piece_start],
            "data": pa.array(pieces, pa.binary()),
        }
    )


def _find_repeats(width: int, pieces: pa.Table) -> pa.Table:
    """Return one suffix array's duplicate spans, plus distinct unresolved windows of split anchors."""
    texts = TextBuffer.of(pieces["data"])
    doc_ids, positions, is_split = columns_to_numpy(pieces, "doc_id", "start", "split")
    shifts = positions - texts.offsets[:-1]
    byte_to_piece = np.repeat(np.arange(len(texts), dtype=np.int32), texts.lengths)

    order = two_stage_sort(texts.data, width)
    order = order[order + width <= texts.offsets[byte_to_piece[order] + 1]]
    is_group_start = adjacent_lcp(texts.data, order, width) < width
    window_doc_ids = doc_ids[byte_to_piece[order]]
    window_ids = np.cumsum(is_group_start) - 1
    is_duplicate = (
        window_doc_ids
        > np.minimum.reduceat(window_doc_ids, np.flatnonzero(is_group_start))[
            window_ids
        ]
    )

    starts = np.sort(order[is_duplicate])
    piece_idx, starts, stops = merge_spans(
        byte_to_piece[starts], starts, starts + width
    )
    resolved = {
        "doc_id": doc_ids[piece_idx],
        "starts": to_list_array(
            starts + shifts[piece_idx], np.arange(len(piece_idx) + 1)
        ),
        "length": stops - starts,
        "window": pa.nulls(len(piece_idx), pa.binary()),
    }

    is_unresolved = ~is_duplicate & is_split[byte_to_piece[order]]
    starts = order[is_unresolved]
    group_starts = np.flatnonzero(changes(window_ids[is_unresolved]))
    lengths = np.full(len(group_starts), width)
    windows = suffix_prefixes(texts.data, width)[starts[group_starts]].ravel()
    unresolved = {
        "doc_id": window_doc_ids[is_unresolved][group_starts],
        "starts": to_list_array(
            starts + shifts[byte_to_piece[starts]], np.append(group_starts, len(starts))
        ),
        "length": lengths,
        "window": TextBuffer(windows, lengths_to_offsets(lengths)).to_arrow(),
    }
    return pa.concat_tables([pa.table(resolved), pa.table(unresolved)])


def _remove_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's spans and remove the bytes they cover."""
    texts = TextBuffer.of(data)
    text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0)
    )
    starts, stops = (
        field.to_numpy() + texts.offsets[text_idx]
        for field in spans.flatten().flatten()
    )
    order = stable_argsort(starts)
    text_idx, starts, stops = merge_spans(text_idx[order], starts[order], stops[order])

    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    remaining = TextBuffer(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(stops - starts)[span_offsets],
    )
    bases = texts.offsets[text_idx]
    return records(
        spans=to_list_array(
            records(start=starts - bases, stop=stops - bases), span_offsets
        ),
        kept=remaining.to_arrow(),
    )
