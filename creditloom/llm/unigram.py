"""SentencePiece unigram tokenization: Viterbi encoding and decoding."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    changes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    records,
    stable_argsort,
)
from creditloom.llm.double_array import DoubleArrayTrie
from creditloom.llm.texts import TextBuffer, map_texts

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
WHITESPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
SPACE_BYTE = 0x20

# A byte-fallback character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

# Derived scores are quantized to multiples of a power of two, so sums are exact in any order.
SCORE_STEPS = 1024

# Words repeat, so each chunk's words are deduplicated, then encoded in batches of one lattice each.
CHUNK_BYTES = 2 << 20
LATTICE_BYTES = 128 << 10


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: a trie of pieces, plus log `scores` and byte `surfaces` indexed by token id.

    The whitespace marker is stored as a plain space. A literal marker character in the input
    therefore matches no piece and uses byte fallback, so it is also preserved by decoding.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: TextBuffer
    byte_ids: np.ndarray
    unknown_id: int
    spans_words: bool

    def encode(self, texts: TextBuffer) -> pa.Array:
        """Return the highest-scoring token ids of each text. Texts must already have a leading space."""
        is_word_start = texts.data == SPACE_BYTE
        is_word_start[1:] &= texts.data[:-1] != SPACE_BYTE
        is_word_start &= not self.spans_words
        is_word_start[texts.offsets[:-1][texts.lengths > 0]] = True
        word_offsets = np.append(np.flatnonzero(is_word_start), len(is_word_start))
        words = TextBuffer(texts.data, word_offsets).to_arrow().dictionary_encode()

        distinct_words = TextBuffer.of(words.dictionary)
        splits = [
            *np.flatnonzero(changes(distinct_words.offsets[:-1] // LATTICE_BYTES)),
            len(distinct_words),
        ]
        batches = [
            self._viterbi(TextBuffer.of(words.dictionary[a:b]))
            for a, b in zip(splits, splits[1:])
        ]
        tokens = (
            pa.chunked_array(batches, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return to_list_array(
            tokens.values,
            tokens.offsets.to_numpy()[np.searchsorted(word_offsets, texts.offsets)],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, including the leading space."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.scores)), flat_ids, self.unknown_id
        )
        pieces = TextBuffer.of(self.surfaces.to_arrow().take(flat_ids))
        list_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return TextBuffer(pieces.data, pieces.offsets[list_offsets]).to_arrow()

    def _lattice(self, words: TextBuffer) -> list[np.ndarray]:
        """Return the start, stop, id and score of every piece match and byte-fallback edge."""
        starts, stops, ids = self.trie.matches(words)
        needs_fallback = np.ones(len(words.data), bool)
        needs_fallback[starts[stops - starts == 1]] = False
        positions = np.flatnonzero(needs_fallback)
        is_char_start = words.data[positions] & 0xC0 != 0x80
        penalties = is_char_start * (self.scores.min() - FALLBACK_PENALTY)
        fallback_edges = (
            positions,
            positions + 1,
            self.byte_ids[words.data[positions]],
            penalties,
        )
        return list(
            map(
                np.concatenate,
                zip((starts, stops, ids, self.scores[ids]), fallback_edges),
            )
        )

    def _viterbi(self, words: TextBuffer) -> pa.Array:
        """Return each word's best path, vectorized over segments whose boundaries no piece crosses."""
        starts, stops, ids, scores = self._lattice(words)
        num_bytes = len(words.data)
        max_stop = np.zeros(num_bytes + 1, np.int64)
        np.maximum.at(max_stop, starts + 1, stops)
        is_boundary = np.maximum.accumulate(max_stop) == np.arange(num_bytes + 1)
        boundaries = np.flatnonzero(is_boundary)
        depth = concat_ranges(np.zeros_like(boundaries[1:]), np.diff(boundaries))[
            starts
        ]

        best_scores = np.full(num_bytes + 1, -np.inf)
        backpointers = np.zeros(num_bytes + 1, np.int64)
        edge_order = stable_argsort(depth)
        depth_offsets = lengths_to_offsets(np.bincount(depth)).tolist()
        for lo, hi in zip(depth_offsets, depth_offsets[1:]):
            edges = edge_order[lo:hi]
            path_scores = (
                scores[edges] + best_scores[starts[edges]] if lo else scores[edges]
            )
            ends = stops[edges]
            improved = np.flatnonzero(path_scores > best_scores[ends])
            ends = ends[improved]
            best_scores[ends], backpointers[ends] = (
                path_scores[improved],
                edges[improved],
            )

        on_path = np.zeros(num_bytes + 1, bool)
        ends = boundaries[1:]
        while len(ends):
            on_path[ends] = True
            ends = starts[backpointers[ends]]
            ends = ends[~is_boundary[ends]]
        ends = np.flatnonzero(on_path)
        return to_list_array(
            ids[backpointers[ends]], np.searchsorted(ends, words.offsets, "right")
        )


@cache
def load_pieces(model_file: str | None = None) -> PieceModel:
    """Load a SentencePiece model with byte fallback, defaulting to the one in `TOKENIZER_DIR`.

    Scores are converted with `to_log_probabilities`. The model's normalization rules are not
    applied, so decoding reproduces the original text exactly.
    """
    # Imported lazily because only this function needs the optional dependency.
    import sentencepiece

    if not model_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a model file, or set TOKENIZER_DIR to find {DEFAULT_MODEL_FILE}"
        )
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = list(range(len(processor)))
    surfaces = []
    piece_to_id = {}
    byte_ids = np.full(256, -1, np.int32)
    for token_id, piece in zip(ids, processor.id_to_piece(ids)):
        if processor.is_byte(token_id):
            surface = bytes([int(piece[1:-1], 16)])
            byte_ids[surface[0]] = token_id
        elif processor.is_unknown(token_id):
            surface = UNKNOWN_TEXT.encode()
        elif processor.is_control(token_id) or processor.is_unused(token_id):
            surface = b""
        else:
            surface = piece.replace(WHITESPACE_MARKER, " ").encode()
            piece_to_id[surface] = token_id
        surfaces.append(surface)
    if byte_ids.min() < 0:
        raise ValueError(f"Expected a piece for each of the 256 bytes in {model_file}")
    scores = np.zeros(len(ids))
    normal_ids = list(piece_to_id.values())
    scores[normal_ids] = to_log_probabilities(np.array(processor.get_score(normal_ids)))
    return PieceModel(
        DoubleArrayTrie.build(piece_to_id),
        scores,
        TextBuffer.of(pa.array(surfaces)),
        byte_ids,
        processor.unk_id(),
        spans_words=any(b" " in piece.lstrip(b" ") for piece in piece_to_id),
    )


def to_log_probabilities(raw_scores: np.ndarray) -> np.ndarray:
    """Convert the piece scores stored in a model file to log probabilities.

    Unigram models already store log probabilities. BPE models store integers that only rank the
    pieces by frequency, so those ranks are converted to probabilities using Zipf's law.
    """
    if (raw_scores % 1).any():
        return raw_scores
    weights = 1 / (1 + np.argsort(np.argsort(-raw_scores, kind="stable")))
    return np.round(np.log(weights / weights.sum()) * SCORE_STEPS) / SCORE_STEPS


def encoded(text: Column, model: PieceModel) -> Column:
    """Encode text as token ids after prepending a whitespace marker. Ties favor the longer last piece."""
    ids = map_texts(
        _add_whitespace_prefix(text), model.encode, "array<int>", CHUNK_BYTES
    )
    return F.when(text.isNotNull(), ids)


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text and strip the leading whitespace marker. Null input returns null.

    Control ids are dropped, null and unknown ids become `UNKNOWN_TEXT`, and invalid UTF-8 becomes U+FFFD.
    """
    decoded = F.arrow_udf(model.decode, "binary")(ids)
    prefix_length = F.startswith(decoded, F.lit(b" ")).cast("int")
    return F.when(
        ids.isNotNull(),
        F.make_valid_utf8(F.substr(decoded, prefix_length + 1).cast("string")),
    )


def encode_documents(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `round_trip` (whether decoding is lossless) per row.

    Null text yields null ids and empty text an empty array; both count 0 tokens. Each row is encoded
    in full and independently. Other columns are ignored, and empty input returns no rows.
    """
    encode_fn = partial(_encode_and_check, model)
    schema = "ids array<int>, round_trip boolean"
    result = map_texts(
        _add_whitespace_prefix(F.col("text")), encode_fn, schema, CHUNK_BYTES
    ).alias("result")
    encoded_df = docs_df.select(
        "doc_id", F.col("text").isNotNull().alias("present"), result
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(result.ids)) AS n_tokens",
        "IF(present, result.ids, NULL) AS token_ids",
        "result.round_trip",
    )


def encode_with_dedup(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Like `encode_documents`, but encode duplicate rows once and add a 1-based `copy_no`."""
    deduped_df = docs_df.groupBy("doc_id", "text").count()
    packed_df = deduped_df.select(F.struct("doc_id", "count").alias("doc_id"), "text")
    copy_columns = {"copy_no": F.explode(F.sequence(F.lit(1), "doc_id.count"))}
    return encode_documents(packed_df, model).withColumns(
        copy_columns | {"doc_id": F.col("doc_id.doc_id")}
    )


def _add_whitespace_prefix(text: Column) -> Column:
    return F.when(text != "", F.concat(F.lit(" "), text))


def _encode_and_check(model: PieceModel, texts: TextBuffer) -> pa.Array:
    """Encode and check the round trip in one call, avoiding a second Python worker per task."""
    ids = model.encode(texts)
    return records(ids=ids, round_trip=pc.equal(model.decode(ids), texts.to_arrow()))
