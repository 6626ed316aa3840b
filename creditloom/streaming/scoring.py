"""Streaming jobs that score incoming loans with fixed, pretrained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.networks import input_vector, read_networks
from creditloom.operators.agreement import (
    TALLY_SCHEMA,
    agrees,
    retention_report,
    tally_agreement,
    with_disagreement,
)
from creditloom.operators.frames import select_columns
from creditloom.plans.feature_tables import load_models
from creditloom.session import checkpointed, run_concurrently
from creditloom.sources.csv_files import SUBMISSION_SCHEMA
from creditloom.sources.schemas import INTERNET, LABEL, UNLABELLED
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader
from creditloom.streaming.copies import first_copies
from creditloom.streaming.sinks import BatchTable, process_available_batches

# A loan is accepted when the absolute error between its screening score and label is below this.
MAX_PREDICTION_ERROR = 0.1


def stream_score_new_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preprocess, impute and score incoming unlabelled loans; `filled` counts imputed features."""
    reader = TableReader(spark, data_dir)
    root_store = Outputs.at(spark, out_dir)
    model, scorer = load_models(reader, root_store, "scorer")
    outputs = root_store / "streamed_scores"
    scores_table = BatchTable(outputs / "table", f"{SUBMISSION_SCHEMA}, filled int")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(model.preparation.apply(batch_df, UNLABELLED), scorer)
        null_count_expr = "size(filter(features, cell -> cell IS NULL)) AS filled"
        scores_table.append(
            scored_df.selectExpr(
                "loan_id AS id", "score AS isDefault", null_count_expr
            ),
            batch_id,
        )

    process_available_batches(reader.stream(UNLABELLED), outputs, score_batch)
    return scores_table.read()


def stream_agreement_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming internet loans and keep those with a screening score near the label."""
    reader = TableReader(spark, data_dir)
    outputs = Outputs.at(spark, out_dir) / "streamed_selection"
    (network,) = read_networks(reader, "screen")
    loans = reader.stream(INTERNET)
    is_accepted = agrees(MAX_PREDICTION_ERROR)
    scored_df = with_disagreement(
        loans.withColumn("judge", network.score(input_vector(network.inputs)))
    )
    # Rejected loans are only counted, so null out their raw columns before the shuffle.
    payload_expr = f"IF({is_accepted}, struct(*), NULL) AS row"
    screened_df = scored_df.selectExpr("loan_id", LABEL, "diff", payload_expr)
    accepted_table = BatchTable(outputs / "selected", scored_df.schema)
    counts_table = BatchTable(outputs / "tallies", TALLY_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpointed(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: accepted_table.append(
                batch_df.filter(is_accepted).select("row.*"), batch_id
            ),
            lambda: counts_table.append(
                tally_agreement(batch_df, [MAX_PREDICTION_ERROR]), batch_id
            ),
        )

    process_available_batches(
        first_copies(screened_df, ["loan_id"]), outputs, write_batch
    )
    outputs.report("selection", retention_report(counts_table.read()))
    return select_columns(accepted_table.read(), "loan_id", LABEL, "judge", "diff")
