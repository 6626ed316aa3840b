"""A many-to-one lookup join that handles large lookup tables and skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import quoted
from creditloom.session import repartition_if_needed, get_shuffle_partitions

BROADCAST_BYTES = 64 << 20
HOT_KEYS = 2_000

# Size of a numeric id in a broadcast hash table.
ID_BYTES = 32


def fits_broadcast(table_bytes: int) -> bool:
    """Return whether a table of this measured size is small enough to broadcast."""
    return table_bytes <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    table_bytes: int,
    base_df: DataFrame | None = None,
    shuffle_bytes: int = 0,
) -> DataFrame:
    """Left join `rows` to `lookup_df`, which must have one row per `key`.

    `table_bytes` is the lookup table's measured size. A small table is broadcast, so `rows` is not
    shuffled. A large one uses a shuffle join with the most frequent keys salted.
    When chaining lookups, pass the original rows as `base_df` so hot key detection reruns no joins.
    If given, `shuffle_bytes` is the size of both sides and sets the number of shuffle partitions.
    """
    if fits_broadcast(table_bytes):
        return rows.join(F.broadcast(lookup_df), key, "left")

    num_salts = get_shuffle_partitions(rows.sparkSession)
    # Any key outside the top HOT_KEYS accounts for less than 1 / HOT_KEYS of the rows.
    key_counts = (rows if base_df is None else base_df).groupBy(key).count()
    top_keys = key_counts.orderBy(F.desc("count"), key).limit(HOT_KEYS)
    hot_keys = F.broadcast(top_keys.select(key, F.lit(True).alias("is_hot")))
    # Salting by input partition also spreads duplicate rows and is deterministic on task retry.
    salt_sql = (
        f"IF(is_hot OR {quoted(key)} IS NULL, spark_partition_id() % {num_salts}, 0)"
    )
    all_salts_sql = f"explode(sequence(0, IF(is_hot, {num_salts - 1}, 0)))"
    salted_rows = (
        rows.join(hot_keys, key, "left")
        .withColumn("salt", F.expr(salt_sql))
        .drop("is_hot")
    )
    salted_lookup = (
        lookup_df.join(hot_keys, key, "left")
        .withColumn("salt", F.expr(all_salts_sql))
        .drop("is_hot")
    )
    salted_rows, salted_lookup = (
        repartition_if_needed(side, shuffle_bytes, key, "salt")
        for side in (salted_rows, salted_lookup)
    )
    # Force a sort-merge join: Spark sizes arrays as one element and would broadcast GBs of vectors.
    return salted_rows.join(salted_lookup.hint("merge"), [key, "salt"], "left").drop(
        "salt"
    )
