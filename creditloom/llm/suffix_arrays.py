"""Suffix arrays and longest common prefix (LCP) arrays for corpus chunks that fit in one task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from creditloom.llm.arrays import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)

SUFFIXES_PER_STEP = 1 << 14


def suffix_prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view of each suffix's first `depth` bytes, zero-padded past the end."""
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def two_stage_sort(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of non-empty `data` by their first `depth` bytes (Itoh and Tanaka, 1999).

    Only S-type suffixes (smaller than their successor) are sorted by comparison; they go at the
    end of their first byte's bucket. One scan over the buckets then induces the order of the L-type
    (larger) suffixes, since each starts one byte before a suffix that has already been scanned.
    """
    is_run_start = changes(data)
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    is_s_type_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)

    s_suffixes = np.flatnonzero(is_s_type_run[run_ids])
    keys = suffix_prefixes(data, depth)[s_suffixes].view(f"S{depth}").ravel()
    s_suffixes = s_suffixes[np.argsort(keys, kind="stable")]
    bounds = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order = np.empty(len(data), np.int64)
    order[concat_ranges(bounds[1:] - s_counts, s_counts)] = s_suffixes

    next_free = bounds[:-1].copy()
    order[next_free[data[-1]]] = len(data) - 1
    next_free[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(bounds)):
        # The suffixes induced so far are the ends of runs of this byte. A sequential scan would walk
        # back through those runs one byte at a time, which equals sorting by distance from the end.
        run_ends = order[bounds[byte] : next_free[byte]]
        remaining_lengths = run_ends - run_starts[run_ids[run_ends]]
        distances = concat_ranges(np.ones_like(remaining_lengths), remaining_lengths)
        run_suffixes = (np.repeat(run_ends, remaining_lengths) - distances)[
            stable_argsort(distances)
        ]
        order[next_free[byte] : next_free[byte] + len(run_suffixes)] = run_suffixes

        preceding = order[bounds[byte] : bounds[byte + 1]] - 1
        preceding = preceding[(preceding >= 0) & (data[preceding] > byte)]
        induced_counts = np.bincount(data[preceding], minlength=256)
        order[concat_ranges(next_free, induced_counts)] = preceding[
            np.argsort(data[preceding], kind="stable")
        ]
        next_free += induced_counts
    return order


def adjacent_lcp(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in `order` with the previous one, capped at `depth`."""
    lcp = np.zeros(len(order), np.int32)
    prefixes = suffix_prefixes(data, depth + 1)
    for start in range(1, len(order), SUFFIXES_PER_STEP):
        block = prefixes[order[start - 1 : start + SUFFIXES_PER_STEP]]
        mismatches = block[1:] != block[:-1]
        mismatches[:, depth] = True
        lcp[start : start + SUFFIXES_PER_STEP] = mismatches.argmax(axis=1)
    return np.minimum(lcp, len(data) - np.maximum(order, np.roll(order, 1)))


def prefix_doubling_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of a sequence of non-negative integers.

    Each pass doubles the sorted prefix length and processes only the suffixes that are still tied.
    """
    size = len(symbols)
    order = stable_argsort(symbols)
    slots = np.arange(size)
    is_group_start = changes(symbols[order])
    rank = np.zeros(size + 1, np.int32)
    levels = []
    while not is_group_start.all():
        rank[order[slots]] = np.maximum.accumulate(
            np.where(is_group_start, slots + 1, 0)
        )
        depth = 1 << len(levels)
        levels.append((depth, rank.copy(), slots[~is_group_start].astype(np.int32)))
        slots = slots[~(is_group_start & np.roll(is_group_start, -1))]
        tied = order[slots]
        keys = rank[tied] * np.int64(size + 1) + rank[tied + depth]
        key_order = stable_argsort(keys)
        order[slots], is_group_start = tied[key_order], changes(keys[key_order])

    lcp = np.zeros(size, np.int64)
    for depth, rank, slots in reversed(levels):
        current = order[slots] + lcp[slots]
        previous = order[slots - 1] + lcp[slots]
        lcp[slots] += depth * (rank[current] == rank[previous])
    return order, lcp
