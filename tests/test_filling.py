"""Tests for regression imputation, imputer inputs and trained imputers."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from creditloom.operators.regression_fill import fill_by_chained_regression
from creditloom.plans import measures
from creditloom.plans.feature_tables_sql import (
    PREPARED_NEW_ROWS,
    PREPARED_TRAINING_ROWS,
)
from creditloom.plans.measures import INTERNET_MEASURES
from creditloom.sources.schemas import INTERNET
from tests.odd_tables import write_rows
from tests.support import run_sql, to_pandas


def load_internet_measures(data_dir, columns=INTERNET_MEASURES):
    loans = pd.read_parquet(f"{data_dir}/{INTERNET}.parquet")
    return loans.sort_values("loan_id")[columns].to_numpy(dtype=float)


def reference_chained_imputation(values):
    missing = np.isnan(values)
    imputed = np.where(missing, np.nanmean(values, axis=0), values)
    for _ in range(5):
        standardised = (imputed - imputed.mean(axis=0)) / imputed.std(axis=0)
        for column, is_missing in enumerate(missing.T):
            design = np.column_stack(
                [np.delete(standardised, column, axis=1), np.ones(len(values))]
            )
            observed = values[~is_missing, column]
            coefficients, *_ = np.linalg.lstsq(design[~is_missing], observed)
            imputed[is_missing, column] = (design[is_missing] @ coefficients).clip(
                observed.min(), observed.max()
            )
    return imputed


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_chained_regression_matches_per_column_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = load_internet_measures(data_dir)
    imputed = to_pandas(
        measures.impute_chained_regression(spark, data_dir)
    ).sort_values("loan_id")
    imputed = imputed[INTERNET_MEASURES].to_numpy()
    np.testing.assert_allclose(
        imputed, reference_chained_imputation(values), rtol=1e-7, atol=1e-7
    )
    assert (imputed == values)[~np.isnan(values)].all()


def test_chained_regression_with_collinear_constant_and_all_null_columns(spark):
    columns = {
        "x": [1.0, 2.0, 3.0, 4.0, 2.5],
        "twice_x": [2.0, 4.0, 6.0, 8.0, 5.0],
        "y": [11.0, 12.0, 13.0, 14.0, None],
        "constant": [0.1, 0.1, None, 0.1, None],
        "empty": pa.nulls(5, pa.float64()),
    }
    imputed_df = fill_by_chained_regression(
        spark.createDataFrame(pa.table(columns)), list(columns)
    )
    assert tuple(imputed_df.collect()[-1]) == pytest.approx((2.5, 5.0, 12.5, 0.1, None))


@pytest.mark.parametrize("data", ["degenerate_dir", "empty_dir"])
def test_chained_regression_preserves_row_count_of_degenerate_and_empty_tables(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    imputed_rows = measures.impute_chained_regression(spark, data_dir).collect()
    assert len(imputed_rows) == len(load_internet_measures(data_dir))


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_imputer_matrices(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = load_internet_measures(data_dir, sorted(INTERNET_MEASURES))
    inputs_pdf = to_pandas(
        measures.imputer_training_inputs(spark, data_dir)
    ).sort_values("loan_id")
    mask, zero_filled, noise_filled, hint = (
        np.stack(inputs_pdf[name]) for name in inputs_pdf.columns[1:]
    )
    observed = ~np.isnan(values)
    assert (mask == observed).all() and (zero_filled == np.nan_to_num(values)).all()
    assert (noise_filled == values)[observed].all() and not hint[~observed].any()
    assert 0 <= noise_filled[~observed].min() and noise_filled[~observed].max() < 0.01
    for hint_count, observed_count in zip(hint.sum(axis=0), observed.sum(axis=0)):
        assert abs(hint_count - 0.8 * observed_count) <= 1 + 2.5 * math.sqrt(
            observed_count
        )


def test_hint_rate_holds_when_most_rows_are_duplicates(spark, tmp_path):
    loans = [{"loan_id": min(i, 500), "f0": 1.0} for i in range(3_000)]
    write_rows(tmp_path / f"{INTERNET}.parquet", INTERNET, loans)
    hints = np.stack(
        to_pandas(measures.imputer_training_inputs(spark, str(tmp_path))).hint
    )
    assert abs(hints.sum() - 0.8 * 3_000) <= 1 + 2.5 * math.sqrt(3_000)


def check_imputed_rows(result_df, data_dir, outputs):
    result_pdf = to_pandas(result_df).sort_values("loan_id")
    union_query = f"({PREPARED_TRAINING_ROWS}) UNION ALL BY NAME ({PREPARED_NEW_ROWS})"
    prepared = np.stack(
        run_sql(union_query, data_dir).to_pandas().sort_values("loan_id").features
    )
    imputed = np.stack(result_pdf.features)
    missing = np.isnan(prepared)
    np.testing.assert_allclose(imputed[~missing], prepared[~missing], atol=1e-12)
    assert ((imputed[missing] >= 0) & (imputed[missing] <= 1)).all()
    assert (result_pdf.filled == missing.sum(axis=1)).all()

    feature_names = [
        row["feature"] for row in outputs.current("preparation").read_rows("layout")
    ]
    interest = prepared[:, feature_names.index("interest")]
    return np.sqrt(
        np.nanmean((result_pdf.interest_estimate - interest) ** 2)
    ) / np.nanstd(interest)
