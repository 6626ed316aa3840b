"""Jobs that profile the raw loan tables so data quality can be reviewed before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import profiling
from creditloom.operators.categories import DICTIONARY_COLUMNS
from creditloom.operators.cleaning import audit_cleaning
from creditloom.operators.derivation import derive_loan_features
from creditloom.operators.frames import (
    aggregate,
    select_columns,
    union_tables,
    with_expressions,
)
from creditloom.operators.ranking import exact_medians
from creditloom.session import checkpointed
from creditloom.sources.schemas import (
    INTERNET,
    LABEL,
    LOAN_SOURCES,
    PUBLIC,
    TRAINING_SOURCES,
    UNLABELLED,
    numeric_columns,
)
from creditloom.sources.tables import TableReader

GRADES = tuple("ABCDEFG")
CATEGORY_COLUMNS = """
    class sub_class work_year work_type employer_type industry use post_code region title is_default
""".split()


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's numeric columns: count, mean, stddev, min, max and exact quartiles."""
    return profiling.describe_tables(_load_numeric_tables(TableReader(spark, data_dir)))


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's numeric columns in one scan, approximating quartiles with sketches."""
    numeric_dfs = _load_numeric_tables(TableReader(spark, data_dir))
    return union_tables(
        {
            source: profiling.describe_approximately(numeric_dfs[source])
            for source in numeric_dfs
        }
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of the internet loans' categorical columns by frequency."""
    return profiling.rank_values_by_frequency(
        select_columns(TableReader(spark, data_dir).raw(INTERNET), *CATEGORY_COLUMNS)
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for every column and flag low-cardinality columns."""
    counts_df = TableReader(spark, data_dir).stacked(
        each=lambda df, _: profiling.count_distinct(df)
    )
    is_low_cardinality = f"distinct_values < {profiling.LOW_CARDINALITY_THRESHOLD}"
    return with_expressions(counts_df, {"low_cardinality": is_low_cardinality})


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for every column, per table and across all tables."""
    tables = TableReader(spark, data_dir)
    return profiling.estimate_distinct(
        {source: tables.loans(source) for source in LOAN_SOURCES}
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in every column of each loan table."""
    tables = TableReader(spark, data_dir)
    return union_tables(
        {source: profiling.count_missing(tables.raw(source)) for source in LOAN_SOURCES}
    )


def clean_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that cleaning leaves unchanged, lowers, raises, nulls or fills."""
    return TableReader(spark, data_dir).stacked(each=lambda df, _: audit_cleaning(df))


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the public loans' category dictionaries cover the other tables."""
    tables = TableReader(spark, data_dir)
    comparison_dfs = {source: tables.raw(source) for source in (INTERNET, UNLABELLED)}
    return profiling.compute_category_coverage(
        tables.raw(PUBLIC), comparison_dfs, DICTIONARY_COLUMNS
    )


def default_share_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two training sources by default rate and log income within each grade."""
    grade_expr = {"grade": f"IF(class IN {GRADES}, class, 'other')"}
    loans_df = TableReader(spark, data_dir).stacked(
        TRAINING_SOURCES,
        each=lambda df, source: derive_loan_features(
            with_expressions(df, grade_expr), source
        ),
    )
    group_keys = ["source", "grade"]
    incomes_df = loans_df.selectExpr(*group_keys, LABEL, "income AS value")
    counts_df = checkpointed(
        aggregate(
            incomes_df,
            [*group_keys, "value"],
            cells="count(1)",
            defaults=f"count_if({LABEL} = 1)",
        )
    )
    totals_df = aggregate(
        counts_df,
        group_keys,
        loans="sum(cells)",
        defaults="sum(defaults)",
        default_share="sum(defaults) / sum(cells)",
        mean_income="sum(cells * value) / sum(cells) FILTER (WHERE value IS NOT NULL)",
    )
    medians_df = exact_medians(counts_df, group_keys, counts_df.count())
    return totals_df.join(
        medians_df.withColumnRenamed("median", "median_income"), group_keys, "left"
    )


def _load_numeric_tables(tables: TableReader) -> dict[str, DataFrame]:
    return {
        source: select_columns(tables.loans(source), *numeric_columns(source))
        for source in LOAN_SOURCES
    }
