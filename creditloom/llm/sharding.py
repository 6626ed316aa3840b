"""Uniform random shuffle into exact-size shards, using a communication matrix (Gustedt, 2008).

In a uniform shuffle, the row counts sent from each source partition to each destination follow a
multivariate hypergeometric distribution. Sampling those counts first, permuting each partition,
exchanging that many rows and permuting each destination gives such a shuffle with no global sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import changes, lengths_to_offsets, records
from creditloom.session import checkpointed, get_shuffle_partitions

# Target number of rows per shard slice. Every task holds one count per slice, so once MAX_SLICES
# is reached, slices get larger instead of more numerous.
SLICE_ROWS = 512
MAX_SLICES = 1 << 20

# Bit offset of the partition ID in Spark's `monotonically_increasing_id`.
_PARTITION_SHIFT = 33


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, is_stored: bool = False
) -> DataFrame:
    """Assign each row a random zero-based `shard` and a contiguous zero-based `slot` within it.

    Shard sizes differ by at most one row, with the extra rows in the lowest-numbered shards. Rows
    are shuffled once, directly from the input partitions; large shards are split into slices.
    Partition sizes are counted first, so the input is checkpointed unless `is_stored` marks it as
    a plain file scan. Reruns and task retries are deterministic given the same partitions.

    Assignment depends only on row position, so there are no ties, and null, empty, long or duplicate
    texts and null or duplicate IDs need no special handling. Existing `shard` and `slot` columns
    are replaced and all others are preserved. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("Expected at least one shard")
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("row"))
    rows = rows if is_stored else checkpointed(rows)
    partition_sizes = _partition_sizes(rows)
    matrix = CommunicationMatrix.between(partition_sizes, shards, seed)

    assign_slice = F.arrow_udf(matrix.address, "shard int, first bigint")
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    num_partitions = max(
        len(partition_sizes), get_shuffle_partitions(docs.sparkSession)
    )
    shuffled = numbered.withColumn("slice", assign_slice("number")).repartition(
        num_partitions, "slice"
    )
    slice_window = Window.partitionBy("slice").orderBy(
        F.xxhash64(F.lit(seed), "number"), "number"
    )
    slot = F.col("slice.first") + F.row_number().over(slice_window) - 1
    return shuffled.select("row.*", "slice.shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to the new directory `path`, partitioned by shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _partition_sizes(rows: DataFrame) -> np.ndarray:
    counts = dict(rows.groupBy(F.spark_partition_id()).count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)]
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each partition to each slice, defined by the marginal totals and a seed.

    The partition range is bisected recursively, and one sample per split divides each slice's rows
    between the two halves. A task replays only the samples on the path to its own matrix row, so
    the full matrix is never materialized.
    """

    sent_before: np.ndarray
    received: np.ndarray
    slice_shard: np.ndarray
    slice_first: np.ndarray
    seed: int

    @classmethod
    def between(
        cls, partition_sizes: np.ndarray, shards: int, seed: int
    ) -> CommunicationMatrix:
        """Build the matrix from source partitions to the slices of evenly sized shards."""
        rows_per_shard, remainder = divmod(int(partition_sizes.sum()), shards)
        shard_sizes = rows_per_shard + (np.arange(shards) < remainder)
        slices_per_shard = max(
            min(math.ceil(rows_per_shard / SLICE_ROWS), MAX_SLICES // shards), 1
        )
        bounds = (
            shard_sizes[:, None] * np.arange(slices_per_shard + 1) // slices_per_shard
        )
        slice_shard = np.repeat(np.arange(shards, dtype=np.int32), slices_per_shard)
        slice_sizes = np.diff(bounds).ravel()
        slice_first = bounds[:, :-1].ravel()
        return cls(
            lengths_to_offsets(partition_sizes),
            slice_sizes,
            slice_shard,
            slice_first,
            seed,
        )

    def row(self, partition: int) -> np.ndarray:
        """Return the number of rows that `partition` sends to each slice."""
        low = 0
        high = len(self.sent_before) - 1
        counts = self.received
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            left_counts = sample_hypergeometric(
                rng, counts, self.sent_before[mid] - self.sent_before[low]
            )
            if partition < mid:
                high, counts = mid, left_counts
            else:
                low, counts = mid, counts - left_counts
        return counts

    def destinations(self, partition: int) -> np.ndarray:
        """Return each row's target slice by expanding and permuting the partition's matrix row."""
        rng = np.random.default_rng([self.seed % 2**64, partition, partition])
        return rng.permutation(
            np.repeat(np.arange(len(self.received)), self.row(partition))
        )

    def address(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Map row IDs (partition and position) to the shard and first slot of their target slice."""
        get_destinations = lru_cache(1)(self.destinations)
        partition_sizes = np.diff(self.sent_before)
        for row_ids in batches:
            partitions, positions = np.divmod(row_ids.to_numpy(), 1 << _PARTITION_SHIFT)
            run_starts = np.flatnonzero(changes(partitions))
            runs = zip(partitions[run_starts], np.split(positions, run_starts[1:]))
            if (
                partitions.max() >= len(partition_sizes)
                or (positions >= partition_sizes[partitions]).any()
            ):
                raise ValueError(
                    "The input's partitions changed after they were counted"
                )
            slices = np.concatenate(
                [get_destinations(partition)[indices] for partition, indices in runs]
            )
            yield records(
                shard=self.slice_shard[slices], first=self.slice_first[slices]
            )


def sample_hypergeometric(
    rng: np.random.Generator, category_counts: np.ndarray, size: int
) -> np.ndarray:
    """Return per-category counts of a uniform sample without replacement, exact for any total.

    NumPy's sampler is limited to a billion items. This one selects each item with equal probability,
    then corrects any surplus or shortfall the same way, so the sample stays uniform throughout.
    """
    sampled = np.zeros_like(category_counts)
    while shortfall := size - sampled.sum():
        pool = category_counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled
