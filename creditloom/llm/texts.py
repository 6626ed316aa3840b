"""Text batches stored as flat byte buffers, and column functions that operate on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    read_uint64_windows,
    mix,
    lengths_to_offsets,
    concat_ranges,
)
from creditloom.session import apply_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's default Arrow batches (up to 64 MB) use too much off-heap memory for long texts.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

# Sized so that the arrays derived from a chunk fit in the CPU cache.
CHUNK_BYTES = 256 << 10
CHUNK_ROWS = 512


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings in one contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow string or binary column, treating nulls as empty texts."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def chunks(self, max_bytes: int = CHUNK_BYTES) -> Iterator[TextBuffer]:
        """Yield the texts in order, in chunks. A text over `max_bytes` gets its own chunk, unsplit."""
        start = 0
        max_rows = max(CHUNK_ROWS * max_bytes // CHUNK_BYTES, 1)
        while start < len(self):
            byte_start = self.offsets[start]
            stop_by_size = (
                np.searchsorted(self.offsets, byte_start + max_bytes, "right") - 1
            )
            stop = min(max(stop_by_size, start + 1), start + max_rows)
            offsets = self.offsets[start : stop + 1]
            yield TextBuffer(self.data[byte_start : offsets[-1]], offsets - byte_start)
            start = stop

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> TextBuffer:
        """Copy the given byte ranges into a new buffer, one text per range."""
        return TextBuffer(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def lowered(self) -> TextBuffer:
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.data - ord("A")) < 26
        return TextBuffer(self.data | is_upper.view(np.uint8) << 5, self.offsets)

    def tokens(self, mask: np.ndarray) -> TokenSpans:
        """Return the maximal runs of bytes selected by `mask`, split at text boundaries."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        non_empty = self.lengths > 0
        first_idx = self.offsets[:-1][non_empty]
        last_idx = self.offsets[1:][non_empty] - 1
        is_start[first_idx], is_end[last_idx] = mask[first_idx], mask[last_idx]
        starts = np.flatnonzero(is_start)
        stops = np.flatnonzero(is_end) + 1
        return TokenSpans(
            self.data, starts, stops, np.searchsorted(starts, self.offsets)
        )

    def words(self) -> TokenSpans:
        """Return the spans that match `WORD_PATTERN`."""
        return self.tokens((self.data != 0x20) & ((self.data - 0x09) > 4))


@dataclass(frozen=True)
class TokenSpans:
    """Byte ranges of the tokens in a buffer; text `i` has those in `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's full contents that is stable across batches."""
        num_blocks = (self.stops - self.starts + 7) // 8
        positions = np.repeat(self.starts, num_blocks) + 8 * concat_ranges(
            np.zeros_like(num_blocks), num_blocks
        )
        remaining = (np.repeat(self.stops, num_blocks) - positions).view(np.uint64)
        blocks = read_uint64_windows(self.data)[positions] << 8 * (
            8 - np.minimum(remaining, 8)
        )
        return np.add.reduceat(
            mix(blocks + mix(remaining)), lengths_to_offsets(num_blocks)[:-1]
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the tokens as zero-based codes, comparable only within this batch."""
        bounds = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        tokens_and_gaps = TextBuffer(self.data, bounds).to_arrow()
        tokens = tokens_and_gaps.take(np.arange(0, len(tokens_and_gaps), 2))
        return tokens.dictionary_encode().indices.to_numpy()


def map_texts(
    text: Column,
    kernel: Callable[[TextBuffer], pa.Array],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to chunks of texts in an Arrow UDF, returning a column of one value per text."""
    apply_defaults(SparkSession.active(), TEXT_SETTINGS)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in TextBuffer.of(values).chunks(chunk_bytes)]
        )

    kernel_udf = F.arrow_udf(process_batch, schema)
    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and run it twice.
    return kernel_udf.asNondeterministic()(text.cast("binary"))


def word_count(text: Column) -> Column:
    """Count the matches of `WORD_PATTERN`, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
