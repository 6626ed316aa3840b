"""Distributed prefix scan over ordered groups of any length, using a tree of bounded blocks.

The up-sweep combines the row summaries of each block. The down-sweep passes each block its initial
value and propagates it through the block's rows (Blelloch 1990). A task holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.session import checkpointed

BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Scan:
    """A prefix scan whose accumulator has the SQL type `kind` and starts at `first` in each group.

    `advance(value, summary)` applies one row's summary to the accumulator.
    `combine(earlier, later)` merges two summaries into one that is equivalent to applying both.
    """

    kind: str
    first: Any
    advance: Callable[[Any, Any], Any]
    combine: Callable[[Any, Any], Any]

    def total(self, block: list[dict]) -> list[dict]:
        """Reduce a block's ordered rows to a single summary row for the next tree level."""
        summary = reduce(self.combine, (row["summary"] for row in block))
        return [
            {"key": block[0]["key"], "place": block[0]["block"], "summary": summary}
        ]

    def carry(self, block: list[dict]) -> list[dict]:
        """Return the accumulator before each ordered row, starting from the block's `entry`."""
        acc = block[0].get("entry", self.first)
        results = []
        for row in block:
            results.append({"key": row["key"], "place": row["place"], "value": acc})
            acc = self.advance(acc, row["summary"])
        return results


def scan_groups(scan: Scan, rows: DataFrame, max_position: int) -> DataFrame:
    """Compute an exclusive prefix scan of `summary` for each `key`, ordered by `place`.

    Returns `key`, `place` and `value`, the accumulator before that row. Within a key, `place` must
    be unique and between 0 and `max_position`; gaps are allowed.
    """
    blocks = rows.selectExpr(
        "key", "place", "summary", f"place DIV {BLOCK_ROWS} AS block"
    )
    if max_position >= BLOCK_ROWS:
        blocks = checkpointed(blocks)
        totals = _map_blocks(
            blocks, scan.total, f"summary {dict(rows.dtypes)['summary']}"
        )
        initial_values = scan_groups(scan, totals, max_position // BLOCK_ROWS).toDF(
            "key", "block", "entry"
        )
        blocks = blocks.join(initial_values, ["key", "block"])
    return _map_blocks(blocks, scan.carry, f"value {scan.kind}")


def _map_blocks(blocks: DataFrame, func: Callable, result_field: str) -> DataFrame:
    schema = StructType.fromDDL(
        f"key {dict(blocks.dtypes)['key']}, place bigint, {result_field}"
    )
    arrow_schema = to_arrow_schema(schema)

    def process_block(block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            func(block.sort_by("place").to_pylist()), arrow_schema
        )

    # Blocks may be joined with their own totals, so re-alias the columns to avoid self-join ambiguity.
    return (
        blocks.toDF(*blocks.columns)
        .groupBy("key", "block")
        .applyInArrow(process_block, schema)
    )
