"""Jobs that parse, encode and clean raw loans. Each row is transformed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.text import leading_digit, signature
from creditloom.operators.cleaning import (
    OPTIONAL_RULES,
    STANDARD_RULES,
    apply_rules,
    clean_loan_columns,
)
from creditloom.operators.derivation import (
    DERIVED_TYPES,
    LABEL_TEXT_COLUMNS,
    encode_labels,
    derive_loan_features,
    parse_issue_date,
    parse_numeric_fields,
)
from creditloom.operators.frames import select_columns
from creditloom.sources.schemas import INTERNET, LABEL
from creditloom.sources.tables import TableReader


def parse_issue_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse issue dates in each source's format and derive the epoch day, year and weekday."""
    parsed = TableReader(spark, data_dir).stacked(each=parse_issue_date)
    return select_columns(
        parsed,
        "source",
        "loan_id",
        "issued",
        "epoch_day",
        "issue_year",
        "issue_dayofweek",
    )


def parse_credit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the month of each borrower's first credit line to months since 1900."""
    loans = parse_numeric_fields(TableReader(spark, data_dir).stacked())
    return select_columns(loans, "source", "loan_id", "earlies_credit_mon")


def code_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode text labels and convert grades and employment length to numbers."""
    reader = TableReader(spark, data_dir)
    label_codes = reader.label_codes()
    encoded = reader.stacked(
        each=lambda loans, _: parse_numeric_fields(encode_labels(loans, label_codes))
    )
    numeric_columns = ("work_year", "work_over_10ys", "class", "sub_class")
    return select_columns(
        encoded, "source", "loan_id", *LABEL_TEXT_COLUMNS, *numeric_columns
    )


def label_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the internet loans' labels from their leading code points, without a dictionary."""
    encoding_exprs = [
        f"{encoder(column)} AS {column}_{suffix}"
        for column in LABEL_TEXT_COLUMNS
        for suffix, encoder in (("signature", signature), ("digit", leading_digit))
    ]
    return (
        TableReader(spark, data_dir)
        .raw(INTERNET)
        .selectExpr("loan_id", *encoding_exprs)
    )


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard caps, floors and valid ranges to every loan table."""
    cleaned = TableReader(spark, data_dir).stacked(
        each=lambda loans, _: clean_loan_columns(loans)
    )
    return select_columns(cleaned, "source", "loan_id", *STANDARD_RULES)


def clean_dormant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the internet loans with the optional rules that standard preprocessing skips."""
    loans = parse_numeric_fields(TableReader(spark, data_dir).loans(INTERNET))
    return select_columns(
        apply_rules(loans, OPTIONAL_RULES), "loan_id", *OPTIONAL_RULES
    )


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean all loans and derive numeric features, in one scan without a shuffle."""
    return _derive_all_sources(TableReader(spark, data_dir), strict=False)


def derive_features_keeping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features using both the standard and optional cleaning rules.

    Nulls are preserved for imputation instead of being filled with the cap.
    """
    return _derive_all_sources(TableReader(spark, data_dir), strict=True)


def _derive_all_sources(reader: TableReader, strict: bool) -> DataFrame:
    label_codes = reader.label_codes()
    features = reader.stacked(
        each=lambda loans, source: derive_loan_features(
            loans, source, label_codes, strict
        )
    )
    return select_columns(features, "source", "loan_id", *DERIVED_TYPES, LABEL)
