"""DuckDB SQL for the results of the scoring and selection jobs."""

from creditloom.plans.feature_tables_sql import (
    filled_features_sql,
    imputation_ctes,
    forward_pass_sql,
)
from creditloom.plans.ingestion_sql import MERGED_LOANS
from creditloom.plans.loans_sql import ALL_LOANS, INTERNET_LOANS, format_each
from creditloom.sources.schemas import PUBLIC, TRAINING_SOURCES, get_measure_columns

_RAW_FEATURE_VALUE = f"""CASE input.feature {format_each("WHEN '{0}' THEN {0}", get_measure_columns(PUBLIC), " ")} END"""


def screen_vectors_sql(loans_sql: str, *columns: str) -> str:
    """Build SQL selecting `columns` and the screening network's scaled inputs `x` from raw loans."""
    return f"""(SELECT {", ".join(columns)}, list_transform(
        (SELECT list(model_inputs ORDER BY slot) FROM model_inputs WHERE model_name = 'screen'),
        lambda input: (least(greatest({_RAW_FEATURE_VALUE}, input.min_val), input.min_val + input.range_val)
                       - input.min_val) / (input.range_val + 1e-6)) AS x
    FROM {loans_sql})"""


SCREEN_VECTORS = screen_vectors_sql(ALL_LOANS, "source", "loan_id", "is_default")
SCREENED_LOANS = (
    f"(SELECT *, x[1] AS score FROM {forward_pass_sql('screen', SCREEN_VECTORS)})"
)


def scored_rows_sql(model_name: str, condition: str) -> str:
    """Build SQL that adds a saved network's `score` to the imputed rows matching `condition`."""
    features_sql = f"(SELECT *, {filled_features_sql(model_name)} AS x FROM imputed WHERE {condition})"
    return f"({imputation_ctes()} SELECT *, x[1] AS score FROM {forward_pass_sql(model_name, features_sql)})"


SCREEN_SCORES = f"SELECT source, loan_id, score, (score > 0.5)::INT AS predicted FROM {SCREENED_LOANS}"

_MERGED_FEATURE_VECTORS = screen_vectors_sql(
    f"({MERGED_LOANS})", "loan_id", "file_name"
)
MERGED_LOAN_SCORES = f"""SELECT loan_id, file_name, x[1] AS score
    FROM {forward_pass_sql("screen", _MERGED_FEATURE_VECTORS)}"""

SCORED_TEST_LOANS = scored_rows_sql("scorer", "source = 'test_public'")
SUBMISSION = f"SELECT loan_id AS id, score AS isDefault FROM {SCORED_TEST_LOANS}"

LOAN_PREDICTION_ERRORS = f"""SELECT loan_id, is_default, score AS judge, abs(score - is_default) AS diff
    FROM {scored_rows_sql("judge", "source = 'train_internet'")}"""

SELECTED_LOANS = f"""SELECT * EXCLUDE (source) FROM {INTERNET_LOANS}
    WHERE loan_id IN (SELECT loan_id FROM ({LOAN_PREDICTION_ERRORS}) WHERE diff < 0.7)"""

_IS_WITHIN_ERROR_LIMIT = "abs(score - is_default) < limit_pct / 100"
RETENTION_BY_LIMIT = f"""
    SELECT source, limit_pct, count(loan_id) AS loans, count(*) FILTER ({_IS_WITHIN_ERROR_LIMIT}) AS kept,
        kept / nullif(loans, 0) AS retention,
        count(*) FILTER (is_default = 1) / nullif(loans, 0) AS default_share_before,
        count(*) FILTER (is_default = 1 AND {_IS_WITHIN_ERROR_LIMIT}) / nullif(kept, 0) AS default_share_after
    FROM (SELECT source, unnest([5, 10, 70]) AS limit_pct
          FROM (SELECT unnest({list(TRAINING_SOURCES)}) AS source))
    LEFT JOIN {SCREENED_LOANS} USING (source) GROUP BY source, limit_pct"""
