"""Incremental scoring job for merged loan deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.networks import MODEL_TABLES, input_vector, read_networks
from creditloom.plans.ingestion import refresh_merged_loans
from creditloom.sources.buckets import BucketedTable
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader

_SCORES_SCHEMA = "loan_id bigint, file_name string, score double"


def rescore_changed_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the screening scores of the merged public loans.

    The first run in `out_dir`, or the first after the model tables change, scores all loans. Later
    runs merge new deliveries and score only the loans in them. Returns each loan's `score` and the
    source file of the scored row.
    """
    tables = TableReader(spark, data_dir)
    root_store = Outputs.at(spark, out_dir)
    outputs = (
        root_store / "rescored" / root_store.based_on(tables.files(*MODEL_TABLES)).basis
    )
    loans_table = refresh_merged_loans(root_store, data_dir)
    scores_table = BucketedTable.derived(
        outputs.folder / "scores", ["loan_id"], _SCORES_SCHEMA
    )

    processed_commit_no = _get_last_processed_commit(outputs)
    latest_commit_no = loans_table.commits.latest().number
    if processed_commit_no < latest_commit_no:
        (screen_model,) = read_networks(tables, "screen")
        changed_df = loans_table.changes(processed_commit_no, latest_commit_no)
        scored_df = changed_df.withColumn(
            "score", screen_model.score(input_vector(screen_model.inputs))
        )
        tombstones_df = loans_table.removed(
            processed_commit_no, latest_commit_no
        ).selectExpr("loan_id", "NULL", "NULL")
        updates_df = scored_df.select("loan_id", "file_name", "score").union(
            tombstones_df
        )
        scores_table.merge(
            updates_df.selectExpr("*", f"{latest_commit_no} AS commit_no")
        )
        with outputs.publish("seen") as version:
            version.write_rows("seen", [(latest_commit_no,)], "commit_no int")
    return scores_table.read().filter("score IS NOT NULL").drop("commit_no")


def _get_last_processed_commit(outputs: Outputs) -> int:
    return (
        outputs.current("seen").read_rows("seen")[0]["commit_no"]
        if outputs.has("seen")
        else 0
    )
