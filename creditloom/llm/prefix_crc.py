"""Compute the CRC-32 of any substring from the prefix CRCs at its start and end.

CRC-32 is linear over GF(2): `crc(a + b) = shift(crc(a), len(b)) ^ crc(b)`, where `shift` feeds zero
bytes to the register. XORing with the shifted CRC of the preceding bytes therefore cancels their
contribution, so a substring of any length costs only a few table lookups.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# The reflected generator polynomial of CRC-32, as in zlib.
POLYNOMIAL = 0xEDB88320

STRIPE_BYTES = 96
DIGIT_BITS = 4


@dataclass(frozen=True)
class PrefixCrc:
    """CRC lookup tables: `steps` for one byte, `shifts[i, d]` for `d * 16 ** i` zero bytes."""

    steps: np.ndarray
    shifts: np.ndarray

    @classmethod
    def build(cls) -> PrefixCrc:
        """Build the tables for substrings under 4 GB. Each shift has one table per register byte."""
        byte_table = np.arange(256, dtype=np.uint32)
        identity = byte_table << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        for _ in range(8):
            byte_table = byte_table >> 1 ^ (byte_table & 1) * np.uint32(POLYNOMIAL)
        unit_shift = identity >> 8 ^ byte_table[identity & 255]
        shift_tables = []
        for _ in range(32 // DIGIT_BITS):
            digit_shifts = [identity]
            for _ in range(1 << DIGIT_BITS):
                digit_shifts.append(_apply_linear_maps(unit_shift, 0, digit_shifts[-1]))
            unit_shift = digit_shifts.pop()
            shift_tables.append(digit_shifts)
        return cls(byte_table, np.array(shift_tables))

    def running(self, data: np.ndarray) -> np.ndarray:
        """Return the CRC of `data[:i]` for every `i` from 0 to `len(data)` inclusive.

        The computation is vectorised across stripes of bytes, each seeded with the CRC at its start.
        """
        stripes = np.zeros((len(data) // STRIPE_BYTES + 1, STRIPE_BYTES), np.uint8)
        stripes.ravel()[: len(data)] = data
        initial_crcs = accumulate(
            stripes[:-1], lambda crc, stripe: zlib.crc32(stripe, crc), initial=0
        )
        register = ~np.fromiter(initial_crcs, np.uint32, len(stripes))
        registers = np.empty((STRIPE_BYTES, len(stripes)), np.uint32)
        for offset, column in enumerate(stripes.T.copy()):
            registers[offset] = register
            register = register >> 8 ^ self.steps.take(
                register.astype(np.uint8) ^ column
            )
        return ~registers.T.ravel()[: len(data) + 1]

    def between(
        self, prefix_crcs: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the CRC of each `data[start:stop]`, given the prefix CRCs from `running`."""
        return prefix_crcs[stops] ^ self._shifted(prefix_crcs[starts], stops - starts)

    def _shifted(
        self, crcs: np.ndarray, lengths: np.ndarray, digit_idx: int = 0
    ) -> np.ndarray:
        crcs = _apply_linear_maps(
            self.shifts[digit_idx], lengths & (1 << DIGIT_BITS) - 1, crcs
        )
        if (remaining := np.flatnonzero(lengths >> DIGIT_BITS)).size:
            crcs[remaining] = self._shifted(
                crcs[remaining], lengths[remaining] >> DIGIT_BITS, digit_idx + 1
            )
        return crcs


def _apply_linear_maps(
    maps: np.ndarray, map_idx: np.ndarray | int, values: np.ndarray
) -> np.ndarray:
    """Apply the linear map at `map_idx` to each value by XORing the lookups for its four bytes."""
    table = maps.ravel()
    result = np.zeros_like(values)
    for byte in range(4):
        result ^= table.take(map_idx * 1024 + byte * 256 + (values >> 8 * byte & 255))
    return result
