"""Serialisable blocks of points for shuffles, and top-k neighbour search between two blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from creditloom.operators.matrices import to_matrix

PAIR_SCHEMA = "id bigint, neighbour_id bigint, distance double"

# Pairs per batch for prefiltering and for exact distance computation, respectively.
_SCREEN_BATCH_PAIRS = 1 << 20
_DISTANCE_BATCH_PAIRS = 1 << 14

# Number of pairs whose vectors fit in the CPU cache.
_CACHED_PAIRS = 256
_GROUPS_PER_NEIGHBOUR = 16


@dataclass(frozen=True)
class Points:
    """A block of points, each with a search `radius` beyond which candidates can be pruned."""

    ids: np.ndarray
    radius: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Points:
        """Build a block from rows of `id` and `vector`, with an infinite initial radius."""
        return cls(
            rows["id"].to_numpy(), np.full(len(rows), np.inf), to_matrix(rows["vector"])
        )

    @classmethod
    def joined(cls, blocks: Sequence[Points]) -> Points:
        """Concatenate blocks in order."""
        field_arrays = zip(
            *((block.ids, block.radius, block.vectors) for block in blocks)
        )
        return cls(*map(np.concatenate, field_arrays))

    def take(self, rows: np.ndarray) -> Points:
        """Select points by index array or boolean mask."""
        return Points(self.ids[rows], self.radius[rows], self.vectors[rows])

    def first_copies(self, max_per_vector: int) -> Points:
        """Keep the points with the `max_per_vector` lowest ids for each distinct vector."""
        order = np.lexsort([self.ids, *self.vectors.T])
        sorted_vectors = self.vectors[order]
        is_excess = np.zeros(len(order), bool)
        is_excess[max_per_vector:] = (
            sorted_vectors[max_per_vector:] == sorted_vectors[:-max_per_vector]
        ).all(axis=1)
        return self.take(order[~is_excess])

    def pack(self) -> bytes:
        """Serialise in column-major order so that runs of equal indicators compress in shuffles."""
        return np.vstack(
            [self.ids.view(np.float64), self.radius, self.vectors.T]
        ).tobytes()

    @classmethod
    def unpack(cls, block: bytes, width: int) -> Points:
        """Deserialise a block produced by `pack`."""
        columns = np.frombuffer(block).reshape(2 + width, -1)
        return cls(columns[0].view(np.int64), columns[1].copy(), columns[2:].T.copy())


class TopKNeighbours:
    """The k nearest candidates seen so far for each query point, as `rows`, `ids` and `distances`.

    Entries are sorted by row, distance and id. A point's radius shrinks as closer ones are found.
    """

    def __init__(self, points: Points, k: int):
        self.points, self.k = points, k
        self.rows = np.empty(0, int)
        self.ids = np.empty(0, int)
        self.distances = np.empty(0)

    def meet(
        self,
        candidates: Points,
        probes: Iterable[tuple[np.ndarray, range]] | None = None,
    ) -> None:
        """Update the top k from all pairs, or from each (query rows, candidate range) probe."""
        if probes is None:
            probes = [(np.arange(len(self.points.ids)), range(len(candidates.ids)))]
        prefilter = _DistancePrefilter(self.points, candidates.vectors)
        pending_pairs = []
        num_pending = 0
        for query_rows, candidate_range in probes:
            for pairs in prefilter.passing(
                query_rows, candidate_range, keep=self.k + 1
            ):
                pending_pairs.append(pairs)
                if (num_pending := num_pending + len(pairs[0])) > max(
                    _DISTANCE_BATCH_PAIRS, len(self.rows) // 4
                ):
                    self._measure(candidates, pending_pairs)
                    pending_pairs, num_pending = [], 0
        if pending_pairs:
            self._measure(candidates, pending_pairs)

    @property
    def counts(self) -> np.ndarray:
        """The number of neighbours found for each point."""
        return np.bincount(self.rows, minlength=len(self.points.ids))

    def pairs(self) -> pa.Table:
        """Return the neighbours as a table matching `PAIR_SCHEMA`."""
        columns = [self.points.ids[self.rows], self.ids, self.distances]
        return pa.table(columns, ["id", "neighbour_id", "distance"])

    def _measure(
        self, candidates: Points, pending_pairs: list[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Merge pairs into the top k by exact distance, so duplicates get 0 and ties are exact."""
        points, (rows, columns) = self.points, map(np.concatenate, zip(*pending_pairs))
        is_not_self = points.ids[rows] != candidates.ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        distances = np.empty(len(rows))
        for start in range(0, len(rows), _CACHED_PAIRS):
            chunk = slice(start, start + _CACHED_PAIRS)
            diffs = points.vectors[rows[chunk]] - candidates.vectors[columns[chunk]]
            distances[chunk] = np.sqrt(np.square(diffs).sum(axis=1))
        existing = (self.rows, self.ids, self.distances)
        new = (rows, candidates.ids[columns], distances)
        rows, ids, distances = map(np.concatenate, zip(existing, new))
        order = np.lexsort((ids, distances, rows))
        top_k = order[
            np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < self.k
        ]
        self.rows, self.ids, self.distances = rows[top_k], ids[top_k], distances[top_k]
        counts = self.counts
        is_full = counts == self.k
        kth_distances = self.distances[counts.cumsum()[is_full] - 1]
        points.radius[is_full] = np.minimum(points.radius[is_full], kth_distances)


class _DistancePrefilter:
    """Prunes pairs by float32 squared distance, with a margin that covers rounding error."""

    def __init__(self, points: Points, candidate_vectors: np.ndarray):
        centroid = candidate_vectors.mean(axis=0)
        left = points.vectors - centroid
        right = candidate_vectors - centroid
        self.radius = points.radius
        self.unit = max(np.abs(left).max(), np.abs(right).max()) or 1.0
        left, right = left / self.unit, right / self.unit
        self.norms = np.square(left).sum(axis=1)
        right_norms = np.square(right).sum(axis=1)
        self.margin = (candidate_vectors.shape[1] + 8) * 2.0**-22 * (
            self.norms + 2 * right_norms.max()
        ) + 1e-30
        # The product of these two is the squared distance minus the left vector's squared norm.
        self.left = np.column_stack([left, np.ones(len(left))]).astype(np.float32)
        self.right = np.column_stack([-2 * right, right_norms]).astype(np.float32)

    def passing(
        self, query_rows: np.ndarray, candidate_range: range, keep: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row, candidate) index batches covering each row's `keep` nearest in its radius."""
        right = self.right[candidate_range.start : candidate_range.stop].T
        batch_size = _SCREEN_BATCH_PAIRS // len(candidate_range) + 1
        for start in range(0, len(query_rows), batch_size):
            rows = query_rows[start : start + batch_size]
            margin = self.margin[rows]
            approx_distances = self.left.take(rows, axis=0) @ right
            thresholds = (
                np.square(self.radius[rows] / self.unit) - self.norms[rows] + margin
            )
            mask = (
                approx_distances
                <= np.minimum(thresholds, 1e30).astype(np.float32)[:, None]
            )
            if np.count_nonzero(mask) > 4 * keep * len(rows):
                mask &= (
                    approx_distances
                    <= (
                        _kth_smallest_upper_bound(approx_distances, keep)
                        + margin.astype(np.float32)
                    )[:, None]
                )
            row_offsets, columns = np.divmod(np.flatnonzero(mask), len(candidate_range))
            yield rows[row_offsets], candidate_range.start + columns


def _kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest value, without sorting the row.

    Columns are grouped, and the k-th smallest group minimum has at least k values at or below it.
    """
    num_groups = _GROUPS_PER_NEIGHBOUR * k
    if (group_size := values.shape[1] // num_groups) > 1:
        grouped, remainder = np.split(values, [group_size * num_groups], axis=1)
        values = np.hstack(
            [grouped.reshape(-1, group_size, num_groups).min(axis=1), remainder]
        )
    return np.partition(values, k - 1, axis=1)[:, k - 1]
