"""Checkpointing, aggregation and salted joins for skewed groups.

Each checkpointed row records its source partition id in `lane`, which serves as a salt. Groups are
partially aggregated within each lane before the shuffle, and the result is joined back once per
lane that contains the group. However large a group is, no task receives more of it than one source
partition held, and small groups incur no extra replication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.frames import aggregate
from creditloom.session import SHUFFLE_CLEANUP_KEY, checkpointed, switched_on


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage with a `lane` salt column and shuffle cleanup enabled."""
    # A DataFrame captures this config at creation, so it can be restored before the job runs.
    with switched_on(df.sparkSession, SHUFFLE_CLEANUP_KEY):
        salted_df = df.withColumn("lane", F.spark_partition_id())
    return checkpointed(salted_df)


def summarise(rows: DataFrame, by: Sequence[str], **aggregations: str) -> DataFrame:
    """Compute named SQL aggregates per group of `stored` rows, collecting its salts as `lanes`."""
    return aggregate(rows, by, **aggregations, lanes="collect_set(lane)")


def join_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the output of `summarise` back to its input rows on the group keys and salt."""
    salted_summary_df = summary.withColumn("lane", F.explode("lanes")).drop("lanes")
    return rows.join(salted_summary_df, [*by, "lane"], how)
