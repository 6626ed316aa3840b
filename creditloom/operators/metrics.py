"""Evaluation metrics for loan default scores.

Every operator takes rows with `score` and `is_default`. Rows without a score or a 0/1 label are
excluded from the metrics, but their group still appears in the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import log_loss, predicted_label
from creditloom.functions.sqltext import array_of, literal
from creditloom.operators import ranking
from creditloom.operators.frames import aggregate, nans_as_nulls, select_columns
from creditloom.operators.score_runs import ranked_ranges, sorted_runs, unpacked
from creditloom.session import checkpointed
from creditloom.sources.schemas import LABEL

# Number of quantiles per class for the approximate AUC, each with a relative rank error of at most
# 1 / SKETCH_ACCURACY.
AUC_QUANTILES = 500
SKETCH_ACCURACY = 4_000

# Aggregates over rows that hold a `score` and its counts of `positives` and `negatives`.
_LOAN_COUNT_SQL = "sum(positives + negatives)"
_PREDICTED_LABEL_SQL = predicted_label("score")
_LOG_LOSS_SQL = (
    f"positives * {log_loss('score', '1')} + negatives * {log_loss('score', '0')}"
)
_THRESHOLD_METRICS = {
    "loans": _LOAN_COUNT_SQL,
    "defaults": "sum(positives)",
    "accuracy": f"try_divide(sum(IF({_PREDICTED_LABEL_SQL} = 1, positives, negatives)), {_LOAN_COUNT_SQL})",
    "recall": f"try_divide(sum({_PREDICTED_LABEL_SQL} * positives), sum(positives))",
    "log_loss": f"try_divide(sum({_LOG_LOSS_SQL}), {_LOAN_COUNT_SQL})",
}

# `running` is the cumulative count of negatives, so each positive outranks `running - negatives`
# of them and ties with `negatives`. Decimals are used because pair counts can overflow 64 bits.
_CONCORDANT_HALF_PAIRS_SQL = (
    "cast(positives AS decimal(18)) * cast(2 * running - negatives AS decimal(18))"
)
_AUC_TEMPLATE = "try_divide(double(sum({})), 2D * sum(positives) * sum(negatives))"
_AUC_SQL = _AUC_TEMPLATE.format(_CONCORDANT_HALF_PAIRS_SQL)

# Treat each score range as one tied score, then add `lead` to correct for the pairs within it.
_RANGE_PARTITIONED_AUC_SQL = _AUC_TEMPLATE.format(
    f"{_CONCORDANT_HALF_PAIRS_SQL} + cast(lead AS decimal(37))"
)


def label_logged_scores(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Join each logged score to its loan's label. `scores` may be a streaming DataFrame.

    The scores must be deduplicated, so each loan has at most one row per run and epoch in the join.
    """
    return nans_as_nulls(scores).join(
        select_columns(loans, "loan_id", LABEL), "loan_id", "left"
    )


def compute_threshold_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute accuracy, recall and log loss per group, with counts of used and `skipped` rows."""
    skipped_sql = f"count(1) - {_LOAN_COUNT_SQL}"
    metrics = aggregate(
        _to_class_counts(scored_df, group_cols),
        group_cols,
        skipped=skipped_sql,
        **_THRESHOLD_METRICS,
    )
    return select_columns(
        metrics,
        *group_cols,
        "loans",
        "skipped",
        "defaults",
        "accuracy",
        "recall",
        "log_loss",
    )


def evaluate_scores(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, accuracy, recall, log loss and the exact ROC `auc` per group in one scan.

    Scores are sorted, merged and packed into arrays before any shuffle, and a large group is ranked
    across multiple tasks. `group_cols` must be top-level columns.
    """
    runs = checkpointed(
        sorted_runs(_to_class_counts(scored_df, group_cols), group_cols)
    )
    class_counts = unpacked(runs, group_cols)
    num_scores = runs.selectExpr("sum(size(score))").first()[0] or 0
    if num_scores <= max(ranking.PLAIN_WINDOW_ROWS, 0):
        score_counts = _aggregate_by_score(class_counts, group_cols)
        ranked = ranking.with_running_totals(
            score_counts, group_cols, ["score"], "negatives", num_scores
        )
        return aggregate(ranked, group_cols, **_THRESHOLD_METRICS, auc=_AUC_SQL)

    # Each group has only one row per range, so a plain window is safe.
    running_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy("range_no")
    )
    ranges = ranked_ranges(runs, group_cols, num_scores).withColumn(
        "running", running_negatives
    )
    # Wrapping the group columns in a struct makes the join key null-safe.
    join_key = F.struct(F.lit(0), *group_cols).alias("group")
    auc_df = aggregate(ranges, group_cols, auc=_RANGE_PARTITIONED_AUC_SQL).select(
        join_key, "auc"
    )
    metrics = aggregate(class_counts, group_cols, **_THRESHOLD_METRICS).select(
        "*", join_key
    )
    return metrics.join(auc_df, "group").drop("group")


def flag_best_step(step_metrics: DataFrame, step_col: str) -> DataFrame:
    """Flag the earliest step with the highest `auc` as `best`. Expects one row per step."""
    is_first_sql = f"row_number() OVER (ORDER BY auc DESC, {step_col}) = 1"
    return step_metrics.selectExpr("*", f"auc IS NOT NULL AND {is_first_sql} AS best")


def approximate_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact class counts and an `auc` within 0.003 per group, without ranking the scores.

    Each class is approximated by evenly spaced quantiles of its scores. For any distribution, the
    error in its CDF is at most 1 / (2 * AUC_QUANTILES) + 1 / SKETCH_ACCURACY, and the error in the
    AUC is at most the sum over both classes.
    """
    probabilities_sql = array_of(
        literal((i + 0.5) / AUC_QUANTILES) for i in range(AUC_QUANTILES)
    )
    quantiles_sql = f"percentile_approx(score, {probabilities_sql}, {SKETCH_ACCURACY})"
    sketches = aggregate(
        _to_class_counts(scored_df, group_cols),
        group_cols,
        counts="struct(sum(positives) AS positives, sum(negatives) AS negatives)",
        classes=f"array({quantiles_sql} FILTER (WHERE negatives = 1), "
        f"{quantiles_sql} FILTER (WHERE positives = 1))",
    )
    key_cols = [*group_cols, "counts"]
    class_quantiles = sketches.selectExpr(
        *key_cols, f"posexplode(classes) AS ({LABEL}, scores)"
    )
    quantile_scores = class_quantiles.selectExpr(
        *key_cols, LABEL, "explode_outer(scores) AS score"
    )
    # Each group now has at most 2 * AUC_QUANTILES rows, so a plain window is safe.
    score_counts = _aggregate_by_score(
        _to_class_counts(quantile_scores, key_cols), key_cols
    )
    running_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy("score")
    )
    estimates = aggregate(
        score_counts.withColumn("running", running_negatives), key_cols, auc=_AUC_SQL
    )
    return estimates.selectExpr(*group_cols, "counts.*", "auc")


def default_share(loans: DataFrame) -> DataFrame:
    """Return one row with the counts of `loans` and `defaults`, and the `default_share`."""
    defaults_sql = f"count_if({LABEL} = 1)"
    share_sql = f"try_divide({defaults_sql}, count(1))"
    return aggregate(
        loans, [], loans="count(1)", defaults=defaults_sql, default_share=share_sql
    )


def _to_class_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored_df.selectExpr(
        *group_cols,
        "score",
        f"bigint(score IS NOT NULL AND {LABEL} <=> 1) AS positives",
        f"bigint(score IS NOT NULL AND {LABEL} <=> 0) AS negatives",
    )


def _aggregate_by_score(
    class_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    sum_exprs = {"positives": "sum(positives)", "negatives": "sum(negatives)"}
    return aggregate(class_counts, [*group_cols, "score"], **sum_exprs)
