"""Streaming jobs that incrementally update category dictionaries, scaling statistics and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.categories import (
    DICTIONARY_COLUMNS,
    count_categories,
    with_share_and_score,
)
from creditloom.operators.derivation import parse_issue_date
from creditloom.operators.frames import aggregate, aggregate_columns, select_columns
from creditloom.operators.metrics import label_logged_scores, compute_threshold_metrics
from creditloom.plans.evaluation import EPOCH_KEYS
from creditloom.sources.schemas import (
    INTERNET,
    IS_LABELLED,
    LABEL,
    PUBLIC,
    get_measure_columns,
)
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader
from creditloom.streaming.copies import first_copies
from creditloom.streaming.sinks import materialize_aggregate


def stream_category_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the relative frequency and default score of each postal area, region and title.

    Only counts are stored: a new loan changes every frequency, but only three category counts.
    """
    loans = select_columns(
        TableReader(spark, data_dir).stream(INTERNET),
        "loan_id",
        *DICTIONARY_COLUMNS,
        LABEL,
    )
    counts = materialize_aggregate(
        count_categories(first_copies(loans, ["loan_id"])),
        ["column_name", "category"],
        Outputs.at(spark, out_dir) / "streamed_dictionaries",
    )
    total_count = counts.selectExpr("coalesce(sum(loans), 0)").first()[0]
    return with_share_and_score(counts, total_count // len(DICTIONARY_COLUMNS))


def stream_scale_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the minimum, range, mean and standard deviation of each internet loan measure."""
    stats_df = aggregate_columns(
        TableReader(spark, data_dir).stream(INTERNET),
        get_measure_columns(INTERNET),
        n="count(value)",
        missing="count_if(value IS NULL)",
        min_val="min(value)",
        range_val="max(value) - min(value)",
        mean_val="avg(value)",
        std_val="stddev_samp(value)",
    )
    outputs = Outputs.at(spark, out_dir) / "streamed_scale_statistics"
    return materialize_aggregate(stats_df, ["column_name"], outputs)


def stream_epoch_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track accuracy, recall and log loss per run and epoch as scores are logged."""
    reader = TableReader(spark, data_dir)
    score_log = first_copies(
        reader.stream("score_log").drop("logged_at"), [*EPOCH_KEYS, "loan_id"]
    )
    scores = label_logged_scores(score_log, reader.raw(PUBLIC))
    metrics = compute_threshold_metrics(
        scores.filter(f"score IS NOT NULL AND {IS_LABELLED}"), EPOCH_KEYS
    )
    outputs = Outputs.at(spark, out_dir) / "streamed_epoch_metrics"
    return materialize_aggregate(metrics.drop("skipped"), EPOCH_KEYS, outputs)


def stream_monthly_default_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the internet loan default rate per issue month; late data updates earlier months."""
    parsed_df = parse_issue_date(
        TableReader(spark, data_dir).stream(INTERNET), INTERNET
    )
    month_expr = "coalesce(concat(issue_year, '-', lpad(string(month(issued)), 2, '0')), 'unknown')"
    loans = parsed_df.selectExpr("loan_id", f"{month_expr} AS issue_month", LABEL)
    monthly_stats = aggregate(
        first_copies(loans, ["loan_id"]),
        ["issue_month"],
        loans="count(1)",
        defaults=f"count_if({LABEL} = 1)",
        unlabelled=f"count_if({LABEL} IS NULL)",
        default_share=f"count_if({LABEL} = 1) / count(1)",
    )
    outputs = Outputs.at(spark, out_dir) / "streamed_monthly_default_share"
    return materialize_aggregate(monthly_stats, ["issue_month"], outputs)
