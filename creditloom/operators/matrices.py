"""Conversions between array columns and NumPy, for matrix algebra that Spark SQL lacks.

Data is passed to Python only in Arrow batches. In a matrix, NaN marks a missing value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of partial results summed by any one task or by the driver.
FAN_IN = 64

Statistic = Callable[[np.ndarray], np.ndarray]
_PartitionTask = Callable[[Iterator[pa.Array]], np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists, or their `to_packed` form, to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_nested(vectors.type):
        return (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
    return np.frombuffer(b"".join(vectors.to_numpy(zero_copy_only=False))).reshape(
        len(vectors), -1
    )


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row to bytes, which Spark copies far faster than it converts arrays."""
    return pa.array([row.tobytes() for row in matrix])


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into a column of lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def map_matrix(
    func: Callable[[np.ndarray], np.ndarray], vector: Column | str, return_type: str
) -> Column:
    """Apply `func` to each batch as a matrix. It must return one scalar or vector per row."""

    def map_batch(vectors: pa.Array) -> pa.Array:
        result = func(to_matrix(vectors))
        if result.ndim == 1:
            return pa.array(result)
        return to_lists(result.ravel(), np.full(len(result), result.shape[1]))

    # Mark as nondeterministic so the optimiser doesn't duplicate the UDF in filters or projections.
    batch_udf = F.arrow_udf(map_batch, return_type).asNondeterministic()
    return batch_udf(F.expr(vector) if isinstance(vector, str) else vector)


def sum_batch_statistic(df: DataFrame, vector: str, statistic: Statistic) -> np.ndarray:
    """Sum a statistic over all batches of an array expression into a flat array, in one scan."""

    def sum_partition(batches: Iterator[pa.Array]) -> np.ndarray:
        return sum(statistic(to_matrix(vectors)) for vectors in batches)

    vectors_df = df.selectExpr(f"{vector} AS vector")
    return tree_sum(vectors_df, vectors_df.rdd.getNumPartitions(), sum_partition)


@dataclass(frozen=True)
class RowBlocks:
    """A distributed matrix, cached as dense blocks of rows for algorithms that scan it repeatedly.

    The blocks keep their lineage, so they are recomputed if an executor is lost. They are
    compressed in column-major order, so a partition stays about the size of its input file split.
    """

    blocks: DataFrame
    width: int
    dtype: type
    partitions: int

    @classmethod
    @contextmanager
    def of(
        cls, df: DataFrame, vector: str, width: int, dtype: type = np.float64
    ) -> Iterator[RowBlocks]:
        """Cache the values of an array expression for the duration of the `with` block."""

        def compress_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _as_block(
                    compress_matrix(to_matrix(batch.column(0)).astype(dtype))
                )

        blocks = (
            df.selectExpr(f"{vector} AS vector")
            .mapInArrow(compress_batches, "block binary")
            .persist()
        )
        try:
            yield cls(
                blocks, width, dtype, blocks.select("block").rdd.getNumPartitions()
            )
        finally:
            blocks.unpersist()

    def sum_blocks(self, statistic: Statistic) -> np.ndarray:
        """Sum a statistic over all blocks into a flat array."""
        width, dtype = self.width, self.dtype

        def sum_partition(batches: Iterator[pa.Array]) -> np.ndarray:
            blocks = _read_blocks(batches, np.uint8)
            return sum(
                statistic(decompress_matrix(block, width, dtype)) for block in blocks
            )

        return tree_sum(self.blocks, self.partitions, sum_partition)


def compress_matrix(matrix: np.ndarray) -> np.ndarray:
    """Serialise a matrix as an 8-byte size header followed by its zstd-compressed columns."""
    compressed = pa.compress(matrix.T.tobytes(), "zstd", asbytes=True)
    return np.frombuffer(matrix.nbytes.to_bytes(8) + compressed, np.uint8)


def decompress_matrix(block: np.ndarray, width: int, dtype: type) -> np.ndarray:
    """Restore a matrix serialised by `compress_matrix`."""
    decompressed = pa.decompress(block[8:], int.from_bytes(block[:8]), "zstd")
    return np.frombuffer(decompressed, dtype).reshape(width, -1).T.copy()


def _as_block(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([values.tobytes()])], ["block"])


def _read_blocks(batches: Iterable[pa.Array], dtype: type) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(block.as_buffer(), dtype)
        for blocks in batches
        for block in blocks
    )


def tree_sum(
    df: DataFrame, num_partitions: int, partition_func: _PartitionTask
) -> np.ndarray:
    """Sum the per-partition results by tree reduction. Empty input gives the scalar 0."""

    def sum_partials(partials: Iterable[pa.Array]) -> np.ndarray:
        return sum(_read_blocks(partials, np.float64), np.zeros(()))

    partial_sums = _reduce_partitions(df, partition_func)
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partial_sums = _reduce_partitions(
            partial_sums.repartition(num_partitions), sum_partials
        )
    return sum_partials(partial_sums.toArrow()["block"].chunks)


def _reduce_partitions(df: DataFrame, partition_func: _PartitionTask) -> DataFrame:
    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch.column(0) for batch in batches)
        first = next(columns, None)
        if first is not None:
            yield _as_block(
                np.asarray(partition_func(chain([first], columns)), np.float64)
            )

    return df.mapInArrow(reduce_batches, "block binary")
