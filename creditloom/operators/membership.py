"""Membership tests against a table of keys that may be too large to broadcast.

A Bloom filter of bounded size rules out most non-matching rows before the shuffle. Only the rest
reach a join or an aggregate, so the shuffle scales with the key set rather than the input table.
Spark injects such runtime filters itself, but not when the unmatched rows are needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import quoted
from creditloom.operators.frames import aggregate, select_columns
from creditloom.operators.lookup import ID_BYTES, fits_broadcast

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 12

# Caps a filter at about 56 MB. Past 22 million keys, false positives rise but no match is lost.
MAX_BLOCKS = 1 << 19

_WORD_INDICES = range(8)


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter (Putze et al. 2007) of up to `count` rows of `keys`, in pure SQL.

    A key sets one bit in each of the eight words of one block, so a probe is a single equi-join.
    """

    keys: DataFrame
    count: int

    def screen(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        hashed_keys = self.keys.selectExpr(
            f"{self._block} AS bloom_block", f"{self._bits} AS bits"
        )
        word_exprs = {
            f"bloom_{n}": f"bit_or(shiftleft(1L, {_bit_position_sql('bits', n)}))"
            for n in _WORD_INDICES
        }
        blocks = F.broadcast(aggregate(hashed_keys, ["bloom_block"], **word_exprs))
        bit_checks = (
            f"bit_get(bloom_{n}, {_bit_position_sql(self._bits, n)}) = 1"
            for n in _WORD_INDICES
        )
        might_contain = F.expr(
            " AND ".join([f"bloom_block = {self._block}", *bit_checks])
        )
        return rows.join(blocks, might_contain, "semi"), rows.join(
            blocks, might_contain, "anti"
        )

    @property
    def _bits(self) -> str:
        cast_exprs = (
            f"try_cast({quoted(name)} AS {dtype})" for name, dtype in self.keys.dtypes
        )
        return f"xxhash64({', '.join(cast_exprs)})"

    @property
    def _block(self) -> str:
        num_blocks = math.ceil(
            max(self.count, 1) * BITS_PER_KEY / (64 * len(_WORD_INDICES))
        )
        return f"pmod(xxhash64({self._bits}), {min(num_blocks, MAX_BLOCKS)})"


@dataclass(frozen=True)
class StoredKeySet:
    """A stored table of `keys` with its measured row `count` and `size` in bytes.

    Its column names must match the key columns of the rows it is applied to. Both sides may contain
    duplicate keys. A key containing a null never matches.
    """

    keys: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> StoredKeySet:
        """Build a key set from a stored table of keys, measuring its row count and size."""
        size_sql = f"coalesce(sum({ID_BYTES} + octet_length(string(struct(*)))), 0)"
        return cls(keys, *keys.selectExpr("count(1)", size_sql).first())

    def named(self, *columns: str) -> StoredKeySet:
        """Return the same key set with its key columns renamed."""
        return StoredKeySet(self.keys.toDF(*columns), self.count, self.size)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those whose key is in the set and all others."""
        if fits_broadcast(self.size):
            return self._joined(rows, F.broadcast(self.keys))
        candidates, excluded = BloomFilter(self.keys, self.count).screen(rows)
        matched, false_positives = self._joined(candidates, self.keys.distinct())
        return matched, excluded.union(false_positives)

    def unmatched(self, matched: DataFrame) -> DataFrame:
        """Return the distinct keys that are absent from the `matched` rows returned by `split`."""
        matched_keys = select_columns(matched, *self.keys.columns).distinct()
        return self.keys.distinct().join(matched_keys, self.keys.columns, "anti")

    @staticmethod
    def _joined(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        matched, unmatched = (
            rows.join(keys, keys.columns, how) for how in ("semi", "anti")
        )
        return select_columns(matched, *rows.columns), select_columns(
            unmatched, *rows.columns
        )


def _bit_position_sql(hash_sql: str, word_index: int) -> str:
    return f"int(shiftright({hash_sql}, {6 * word_index}) & 63)"
