"""Jobs that evaluate logged training runs and pretrained networks against ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.sqltext import NULL_DOUBLE, array_of
from creditloom.operators.filling import compute_imputation_error
from creditloom.operators.frames import (
    select_columns,
    union_tables,
    with_null_row,
    with_expressions,
)
from creditloom.operators.metrics import (
    approximate_auc,
    evaluate_scores,
    label_logged_scores,
    compute_threshold_metrics,
)
from creditloom.plans.feature_tables import prepare_source_loans, load_models
from creditloom.sources.schemas import IS_LABELLED, LABEL, PUBLIC, TRAINING_SOURCES
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader

EPOCH_KEYS = ["run_name", "epoch"]
PUBLIC_ONLY_FEATURES = ("known_outstanding_loan", "known_dero", "app_type")


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, recall and log loss for every logged training run and epoch."""
    return compute_threshold_metrics(
        _load_labelled_scores(TableReader(spark, data_dir)), EPOCH_KEYS
    )


def epoch_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every logged run and epoch, and mark each run's best epoch."""
    metrics = evaluate_scores(
        _load_labelled_scores(TableReader(spark, data_dir)), EPOCH_KEYS
    )
    count_exprs = ("defaults AS positives", "loans - defaults AS negatives")
    auc_rank = F.row_number().over(
        Window.partitionBy("run_name").orderBy(F.desc("auc"), "epoch")
    )
    is_best = F.col("auc").isNotNull() & (auc_rank == 1)
    return metrics.selectExpr(*EPOCH_KEYS, *count_exprs, "auc").withColumn(
        "best", is_best
    )


def epoch_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of every logged run and epoch from sketches, without ranking scores."""
    return approximate_auc(
        _load_labelled_scores(TableReader(spark, data_dir)), EPOCH_KEYS
    )


def evaluate_saved_scorer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the scorer on both labelled sources to measure how it generalizes across them."""
    reader = TableReader(spark, data_dir)
    model, scorer = load_models(reader, Outputs.at(spark, out_dir), "scorer")

    def score_source(source: str) -> DataFrame:
        prepared = prepare_source_loans(reader, model.preparation, source).filter(
            IS_LABELLED
        )
        return with_null_row(
            select_columns(model.score(prepared, scorer), "score", LABEL)
        )

    return evaluate_scores(
        union_tables({source: score_source(source) for source in TRAINING_SOURCES}),
        ["source"],
    )


def evaluate_saved_imputer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mask the public loan features that internet loans lack and measure the imputation error."""
    reader = TableReader(spark, data_dir)
    model, _ = load_models(reader, Outputs.at(spark, out_dir), "imputer")
    masked = with_expressions(
        prepare_source_loans(reader, model.preparation, PUBLIC),
        {
            "truths": array_of(PUBLIC_ONLY_FEATURES),
            **dict.fromkeys(PUBLIC_ONLY_FEATURES, NULL_DOUBLE),
        },
    )
    return compute_imputation_error(
        model.fill(masked, PUBLIC_ONLY_FEATURES), PUBLIC_ONLY_FEATURES
    )


def _load_labelled_scores(reader: TableReader) -> DataFrame:
    scores = select_columns(
        reader.raw("score_log"), *EPOCH_KEYS, "loan_id", "score"
    ).distinct()
    return label_logged_scores(scores, reader.raw(PUBLIC))
