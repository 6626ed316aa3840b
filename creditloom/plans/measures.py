"""Jobs that scale raw loan measures and impute missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.filling import (
    find_low_cardinality_columns,
    column_means,
    column_medians,
    compare_fill_methods,
    fill,
    round_columns,
    with_imputer_matrices,
)
from creditloom.operators.frames import select_columns
from creditloom.operators.regression_fill import (
    fill_by_chained_regression,
    fill_by_linear_regression,
)
from creditloom.operators.sampling import ROW_KEYS, number_duplicates
from creditloom.operators.scaling import MinMaxScalerModel, StandardScalerModel
from creditloom.plans.splitting import SEED
from creditloom.session import run_concurrently
from creditloom.sources.schemas import (
    INTERNET,
    PUBLIC,
    TRAINING_SOURCES,
    UNLABELLED,
    get_measure_columns,
    numeric_columns,
)
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader

SHARED_MEASURES = get_measure_columns(PUBLIC)
SCALED_COLUMNS = [*SHARED_MEASURES, "policy_code"]
INTERNET_MEASURES = get_measure_columns(INTERNET)
INTERNET_NUMERIC_COLUMNS = numeric_columns(INTERNET)

MISSING_SENTINEL = -1

# Maps each imputation target to a strongly correlated predictor column.
PREDICTORS = {
    "monthly_payment": "total_loan",
    "scoring_high": "scoring_low",
    "recircle_b": "total_loan",
}


def minmax_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a min-max scaler on the training sources, save it and apply it to all loans."""
    tables = TableReader(spark, data_dir)
    scaler = MinMaxScalerModel.fit(tables.stacked(TRAINING_SOURCES), SCALED_COLUMNS)
    saved_scaler = Outputs.at(spark, out_dir).save("minmax_scale", scaler)
    return select_columns(
        saved_scaler.scale(tables.stacked()), "source", "loan_id", *SCALED_COLUMNS
    )


def minmax_clamp_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale public and unlabelled loans, clamped to the public bounds, then invert the scaling."""
    tables = TableReader(spark, data_dir)
    scaler = MinMaxScalerModel.fit(tables.loans(PUBLIC), SHARED_MEASURES)
    loans_df = select_columns(
        tables.stacked([PUBLIC, UNLABELLED]), "source", "loan_id", *SHARED_MEASURES
    )
    return scaler.restore(scaler.scale_clamped(loans_df), suffix="_restored")


def standardize_with_saved_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the public loans' means and sample standard deviations, and standardise all loans with them."""
    tables = TableReader(spark, data_dir)
    scaler = StandardScalerModel.fit(tables.loans(PUBLIC), SCALED_COLUMNS)
    saved_scaler = Outputs.at(spark, out_dir).save("standard_scale", scaler)
    return select_columns(
        saved_scaler.scale(tables.stacked()), "source", "loan_id", *SCALED_COLUMNS
    )


def fill_missing_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the internet loans with -1, for models without null support."""
    loans_df = select_columns(
        TableReader(spark, data_dir).loans(INTERNET),
        "loan_id",
        *INTERNET_NUMERIC_COLUMNS,
    )
    return fill(loans_df, dict.fromkeys(INTERNET_NUMERIC_COLUMNS, MISSING_SENTINEL))


def fill_missing_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the internet loans with each column's exact median."""
    loans_df = select_columns(
        TableReader(spark, data_dir).loans(INTERNET),
        "loan_id",
        *INTERNET_NUMERIC_COLUMNS,
    )
    return fill(loans_df, column_medians(loans_df, INTERNET_NUMERIC_COLUMNS))


def fill_and_round_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute the internet measures, rounding low-cardinality columns as category codes."""
    loans_df = select_columns(
        TableReader(spark, data_dir).loans(INTERNET), "loan_id", *INTERNET_MEASURES
    )
    means, categorical_columns = run_concurrently(
        spark,
        lambda: column_means(loans_df, INTERNET_MEASURES),
        lambda: find_low_cardinality_columns(loans_df, INTERNET_MEASURES),
    )
    return round_columns(fill(loans_df, means), categorical_columns)


def imputer_training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mask, zero-filled, noise-filled and hint matrices for training an imputation network."""
    loans_df = select_columns(
        TableReader(spark, data_dir).loans(INTERNET), "loan_id", *INTERNET_MEASURES
    )
    # Sample each duplicate independently so a heavily duplicated loan cannot skew the hint rate.
    numbered_df = number_duplicates(loans_df)
    matrices_df = with_imputer_matrices(
        numbered_df, sorted(INTERNET_MEASURES), ROW_KEYS, SEED
    )
    return select_columns(
        matrices_df, "loan_id", "mask", "zero_filled", "noise_filled", "hint"
    )


def impute_single_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute three internet measures, each by linear regression on a single predictor."""
    imputed_df = fill_by_linear_regression(
        TableReader(spark, data_dir).loans(INTERNET), PREDICTORS
    )
    return select_columns(imputed_df, "loan_id", *PREDICTORS, "filled")


def impute_chained_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all internet measures by regressing each on all the others for five iterations."""
    loans_df = select_columns(
        TableReader(spark, data_dir).loans(INTERNET), "loan_id", *INTERNET_MEASURES
    )
    return fill_by_chained_regression(loans_df, INTERNET_MEASURES)


def fill_method_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit constant imputation methods on public loans and compare their errors on unlabelled loans."""
    tables = TableReader(spark, data_dir)
    return compare_fill_methods(
        tables.loans(PUBLIC), tables.loans(UNLABELLED), SHARED_MEASURES
    )
