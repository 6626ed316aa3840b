"""Job tests on small synthetic loan datasets with hand-computed expected values."""

import math

import numpy as np
import pytest
from pytest import approx
from creditloom.plans import evaluation, feature_tables, measures, profiles
from creditloom.sources.schemas import INTERNET, LABEL, LOAN_SOURCES, PUBLIC, UNLABELLED
from tests.odd_tables import BASE_TIMESTAMP, write_data_folder, write_rows


def rows(**columns):
    """Build rows from per-column value lists, with sequential loan IDs starting at 0."""
    indexed_rows = enumerate(zip(*columns.values(), strict=True))
    return [
        {"loan_id": loan_id, **dict(zip(columns, row))} for loan_id, row in indexed_rows
    ]


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a function that runs a job on the given tables, leaving other loan tables empty."""

    def run_job(job, tables):
        tables = {**dict.fromkeys(LOAN_SOURCES, ()), **tables}
        return job(spark, write_data_folder(tmp_path, tables, small_dir)).collect()

    return run_job


def test_regression_imputation_counts_only_imputed_values(run):
    # Payments fit total_loan / 10, the score's predictor has no variance to fit on,
    # and recircle_b is all null.
    loans = rows(
        total_loan=[100, 300, 150, 900, None],
        monthly_payment=[10, 30, None, math.nan, None],
        scoring_low=[500, 500, 600, 500, 500],
        scoring_high=[600, 800, None, 700, 700],
    )
    assert sorted(run(measures.impute_single_regression, {INTERNET: loans})) == [
        (0, 10, 600, None, 0),
        (1, 30, 800, None, 0),
        (2, approx(15), 700, None, 2),
        (3, 30, 700, None, 1),
        (4, 20, 700, None, 1),
    ]


def test_imputation_rmse_uses_clamped_and_scaled_values(run):
    # Fill values 0, -1, mean 5 and median 4 clamp to 2, 2, 5 and 4. The true values are 2 and 6.
    tables = {
        PUBLIC: rows(f0=[1, 4, 10]),
        UNLABELLED: rows(f0=[2, 6, None], f1=[1, 2, 3]),
    }
    errors = {row[:2]: row[2:] for row in run(measures.fill_method_errors, tables)}
    for method, mse in {"zero": 8, "minus_one": 8, "mean": 5, "median": 4}.items():
        assert errors[method, "f0"] == (2, approx(math.sqrt(mse) / 4.000001, rel=1e-12))
    # f1 has no mean to impute. Its zero fill clamps to 1, giving scaled errors of 0, 0.5 and 1.
    assert (errors["mean", "f1"], errors["mean", "all"]) == (
        (0, None),
        errors["mean", "f0"],
    )
    assert errors["zero", "all"] == (5, approx(math.sqrt((0 + 1 + 0 + 0.25 + 1) / 5)))


def test_cleaning_audit_assigns_one_outcome_per_value(run):
    loans = rows(
        interest=[10, 50, 70, 0, None],
        scoring_low=[400, 500, 700, 2000, math.nan],
        app_type=[0, 1, 2, None, None],
        early_return=[0, 0, 5, None, None],
        early_return_amount=[0, 9, 9, 9, 0],
        early_return_amount_3mon=[0, 0, 0, 0, 0],
    )
    audit = {
        row[:2]: row[2:] for row in run(profiles.clean_rule_audit, {PUBLIC: loans})
    }
    # Count order: unchanged, decreased, increased, set to null, imputed, still missing
    assert audit[PUBLIC, "interest"] == (2, 1, 0, 1, 1, 0)
    assert audit[PUBLIC, "scoring_low"] == (2, 1, 1, 0, 1, 0)
    assert audit[PUBLIC, "app_type"] == (2, 0, 0, 1, 0, 2)
    assert audit[PUBLIC, "early_return"] == (1, 1, 1, 0, 1, 1)
    assert audit[INTERNET, "interest"] == (0,) * 6


def test_reports_unseen_categories(run):
    tables = {
        PUBLIC: rows(region=[1, 2]),
        INTERNET: rows(region=[1, 1, 9, 9, 7, 7, 3, None]),
    }
    report = {row[:2]: row[2:] for row in run(profiles.unseen_category_report, tables)}
    assert report[INTERNET, "region"] == (2, 5, 1, 3, 0.25, 7)
    assert report[INTERNET, "title"] == (0, 0, 8, 0, 0.0, None)
    assert report[UNLABELLED, "region"] == (0, 0, 0, 0, None, None)


def test_default_rate_and_income_by_grade(run):
    # Income is ln(1 + payment * 5 / 10): ln 2, ln 4 and ln 32. A payment of 0 is cleaned to null.
    loans = rows(
        monthly_payment=[2, 6, 62, 0, 0],
        year_of_loan=[5] * 5,
        debt_loan_ratio=[10] * 5,
        **{"class": ["A", "A", "A", "a", None], LABEL: [1, 0, None, 1, 1]},
    )
    assert sorted(run(profiles.default_share_by_grade, {PUBLIC: loans})) == [
        (
            PUBLIC,
            "A",
            3,
            1,
            approx(1 / 3),
            approx(8 / 3 * math.log(2)),
            approx(math.log(4)),
        ),
        (PUBLIC, "other", 2, 2, 1.0, None, None),
    ]


def test_accuracy_recall_and_log_loss(run):
    labels = rows(is_default=[1, 1, 1, 0, 0, None, 0])
    scores = rows(score=[0.9, 0.5, 0.0, 0.2, 0.5, 0.7, math.nan, 0.1])
    log_rows = [
        {**score, "run_name": "run", "epoch": 1, "logged_at": BASE_TIMESTAMP}
        for score in scores
    ]
    (metrics,) = run(
        evaluation.epoch_metrics, {PUBLIC: labels, "score_log": log_rows + log_rows[:1]}
    )
    expected_loss = -math.log(0.9 * 0.5 * 2**-23 * 0.8 * 0.5) / 5
    assert metrics == (
        "run",
        1,
        5,
        3,
        3,
        approx(3 / 5),
        approx(1 / 3),
        approx(expected_loss),
    )


def test_attention_inputs_are_label_encoded_and_standardized(run):
    # The dates are a Monday and a Saturday. Two distinct values have z-scores of -1 and 1.
    loans = rows(
        use=[4, 11],
        industry=["制造业", "金融业"],
        issue_date=["2016/2/29", "2016/3/5"],
        region=[30, 20],
        app_type=[1, 0],
        total_loan=[1000, 9000],
        is_default=[1, 1],
    )
    first, second = sorted(run(feature_tables.attention_model_inputs, {PUBLIC: loans}))
    categorical_columns = ("use", "industry", "issue_dayofweek", "region", "app_type")
    assert [first[name] for name in categorical_columns] == [4, 4, 0, 1, 1]
    assert [second[name] for name in categorical_columns] == [11, 0, 5, 0, 0]
    assert set(np.round(first.continuous, 6)) == {-1, 0, 1}
    np.testing.assert_allclose(
        first.continuous, np.negative(second.continuous), atol=1e-6
    )
