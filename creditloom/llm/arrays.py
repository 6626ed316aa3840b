"""Small NumPy and Arrow building blocks for the work inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian integer, zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before in any of the columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The positions that sort non-negative integers, equal ones staying in order."""
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 64:
        return np.argsort(keys, kind="stable")
    # Sorting keys that carry their position is several times faster than an argsort.
    packed = keys.astype(np.uint64) << position_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return (packed & ((1 << position_bits) - 1)).view(np.int64)


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the spans of an owner that overlap or touch.

    The spans are sorted by start, and those of different owners do not overlap.
    """
    reach = np.maximum.accumulate(stops)
    opens = changes(owners)
    opens[1:] |= starts[1:] > reach[:-1]
    return owners[opens], starts[opens], reach[np.roll(opens, -1)]


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow array of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow array of the lists `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Some columns without nulls as NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]
