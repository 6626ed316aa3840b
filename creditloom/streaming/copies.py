"""Streaming deduplication that handles any number of duplicates, however late they arrive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copies(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream across its entire history, keeping the first row per key.

    Unlike the batch version, streaming `dropDuplicates` shuffles every row, so all duplicates of a
    hot key would land in one task. Rows are deduplicated map-side first to limit this skew.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(keys)


def deduplicate_within_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch. Only the key columns are sent to Python."""
    is_first = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    return df.filter(is_first(F.struct(*keys)))


def _is_first_in_batch(keys: pa.Array) -> pa.Array:
    table = pa.Table.from_struct_array(keys)
    indexed = table.append_column("place", [np.arange(len(keys))])
    first_rows = indexed.group_by(table.column_names, use_threads=False).aggregate(
        [("place", "min")]
    )
    return pa.array(
        np.bincount(first_rows["place_min"].to_numpy(), minlength=len(keys)) > 0
    )
