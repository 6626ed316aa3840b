"""DuckDB reference queries for the evaluation jobs."""

from creditloom.plans.feature_tables_sql import imputation_ctes
from creditloom.plans.scoring_sql import scored_rows_sql
from creditloom.sources.schemas import TRAINING_SOURCES

# `y` is the label if the score is finite and the label is 0 or 1, and null otherwise.
_LABELLED_SCORES = """(
    SELECT run_name, epoch, score,
        IF(isfinite(score) AND is_default IN (0, 1), is_default, NULL) AS y
    FROM (SELECT DISTINCT * FROM score_log) LEFT JOIN train_public USING (loan_id))"""

_CLIPPED_SCORE = "least(greatest(score, pow(2, -23)), 1 - pow(2, -24))"
_METRICS = f"""count(*) FILTER (y = 1) AS defaults,
    avg(((score > 0.5)::INT = y)::INT) AS accuracy,
    avg((score > 0.5)::INT) FILTER (y = 1) AS recall,
    avg(-y * ln({_CLIPPED_SCORE}) - (1 - y) * ln(1 - {_CLIPPED_SCORE})) AS log_loss"""

# Compute AUC with the rank-sum (Mann-Whitney U) formula, assigning ties their mean rank.
_MEAN_RANK = """(rank() OVER (PARTITION BY {0}, y IS NULL ORDER BY score)
    + count(*) OVER (PARTITION BY {0}, y IS NULL ORDER BY score)) / 2 AS place"""
_AUC = "(sum(place * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)"

EPOCH_METRICS = f"""
    SELECT run_name, epoch, count(y) AS loans, count(*) - count(y) AS skipped, {_METRICS}
    FROM {_LABELLED_SCORES} GROUP BY run_name, epoch"""

EPOCH_AUCS = f"""
    SELECT *, auc IS NOT NULL AND row_number() OVER (
        PARTITION BY run_name ORDER BY auc DESC NULLS LAST, epoch) = 1 AS best
    FROM (SELECT run_name, epoch, count(*) FILTER (y = 1) AS positives,
              count(*) FILTER (y = 0) AS negatives, {_AUC} AS auc
          FROM (SELECT *, {_MEAN_RANK.format("run_name, epoch")} FROM {_LABELLED_SCORES})
          GROUP BY run_name, epoch)"""

SCORER_METRICS = f"""
    SELECT source, count(y) AS loans, {_METRICS}, {_AUC} AS auc
    FROM (SELECT unnest({list(TRAINING_SOURCES)}) AS source)
    LEFT JOIN (SELECT source, score, is_default AS y, {_MEAN_RANK.format("source")}
               FROM {scored_rows_sql("scorer", "is_default IN (0, 1)")}) USING (source)
    GROUP BY source"""

_MASKED_FEATURES = ("known_outstanding_loan", "known_dero", "app_type")
IMPUTER_ERRORS = f"""{imputation_ctes(_MASKED_FEATURES)},
    judged AS (
        SELECT feature, estimate - truth AS e, avg(truth) OVER (PARTITION BY feature) - truth AS b
        FROM (FROM model_inputs WHERE model_name = 'imputer' AND feature IN {_MASKED_FEATURES})
        LEFT JOIN (SELECT unnest(known) AS truth, unnest(filled) AS estimate,
                       generate_subscripts(known, 1) - 1 AS slot
                   FROM imputed WHERE source = 'train_public') USING (slot))
    SELECT coalesce(feature, 'all') AS feature, count(e) AS cells, sqrt(avg(e * e)) AS rmse,
        sqrt(avg(b * b)) AS baseline_rmse
    FROM judged GROUP BY ROLLUP (feature)"""
