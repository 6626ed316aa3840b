"""Jobs that split raw loans into subsets for training and evaluation."""

from __future__ import annotations

from fractions import Fraction
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sqltext import literal
from creditloom.operators.frames import select_columns, union_tables
from creditloom.operators.membership import StoredKeySet
from creditloom.operators.sampling import (
    ROW_KEYS,
    bernoulli_sample_condition,
    exact_sample_condition,
    number_duplicates,
)
from creditloom.plans.ingestion import merge_loan_deliveries
from creditloom.session import run_concurrently
from creditloom.sources.schemas import (
    INTERNET,
    LABEL,
    PUBLIC,
    TABLE_TYPES,
    TRAINING_SOURCES,
)
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader

# Random seeds for the standard jobs and for the simple job's split.
SEED = 3301
SIMPLE_SPLIT_SEED = 354

HOLDOUT_FRACTION = Fraction(1, 10)
SAMPLE_FRACTION = Fraction(1, 10)


def build_holdout_condition(loans_df: DataFrame) -> str:
    """Build a SQL predicate selecting 10% of the loans, rounded down. Loan ids must be unique."""
    return exact_sample_condition(
        loans_df, ["loan_id"], lambda row_count: int(row_count * HOLDOUT_FRACTION), SEED
    )


def split_raw_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out exactly 10% of the public loans and sample 10% of the internet rows.

    Publishes the three raw subsets and returns every row's `subset`.
    """
    tables = TableReader(spark, data_dir)
    public_df = tables.raw(PUBLIC)
    internet_df = number_duplicates(tables.raw(INTERNET))
    is_holdout, is_sampled = run_concurrently(
        spark,
        lambda: build_holdout_condition(public_df),
        lambda: exact_sample_condition(
            internet_df,
            ROW_KEYS,
            lambda row_count: round(row_count * SAMPLE_FRACTION),
            SEED,
        ),
    )
    Outputs.at(spark, out_dir).write_tables(
        {
            "raw/train": public_df.filter(f"NOT {is_holdout}"),
            "raw/holdout": public_df.filter(is_holdout),
            "raw/sample": internet_df.filter(is_sampled).drop("copy_no"),
        }
    )
    subsets = {
        PUBLIC: public_df.selectExpr(
            "loan_id", f"IF({is_holdout}, 'holdout', 'train') AS subset"
        ),
        INTERNET: internet_df.selectExpr(
            "loan_id", f"IF({is_sampled}, 'sample', 'unused') AS subset"
        ),
    }
    return union_tables(subsets)


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training loan to 'test' with probability 0.1, stably as the tables grow."""
    is_test = bernoulli_sample_condition(
        ["loan_id"], float(HOLDOUT_FRACTION), SIMPLE_SPLIT_SEED
    )
    loans_df = TableReader(spark, data_dir).stacked(TRAINING_SOURCES)
    return loans_df.selectExpr(
        "source", "loan_id", LABEL, f"IF({is_test}, 'test', 'train') AS subset"
    )


def split_by_saved_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_name: str = "dense_small",
) -> DataFrame:
    """Split the merged public loans by a saved id list, keeping the holdout stable across runs.

    The first run saves the ids in `score_log` for `run_name`, and later runs reuse that list.
    Publishes the 'holdout' and 'train' loans and reports saved ids with no loan as 'unmatched'.
    Returns all three with their `subset`.
    """
    tables = TableReader(spark, data_dir)
    root_store = Outputs.at(spark, out_dir)
    outputs = root_store / f"split_by_{quote(run_name, safe='')}"

    def read_logged_ids() -> DataFrame:
        run_log_df = tables.raw("score_log").filter(f"run_name = {literal(run_name)}")
        return run_log_df.select("loan_id").distinct()

    holdout_ids, merged_df = run_concurrently(
        spark,
        lambda: StoredKeySet.of(outputs.table_once("ids", read_logged_ids)),
        lambda: merge_loan_deliveries(spark, data_dir, root_store.folder.path),
    )
    holdout_df, train_df = holdout_ids.split(
        select_columns(merged_df, *TABLE_TYPES[PUBLIC])
    )
    subsets = outputs.write_tables({"holdout": holdout_df, "train": train_df})
    subsets["unmatched"] = outputs.report(
        "unmatched", holdout_ids.unmatched(subsets["holdout"])
    )
    id_column, *other_columns = TABLE_TYPES[PUBLIC]
    return select_columns(
        union_tables(subsets, tag="subset"), id_column, "subset", *other_columns
    )
