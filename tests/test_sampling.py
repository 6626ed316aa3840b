"""Exact-size sampling and random splits: sizes, uniformity and independence of row order."""

import math
from collections import Counter

import numpy as np
import pytest

from creditloom.operators.sampling import exact_sample_condition, number_duplicates
from creditloom.plans.splitting import random_train_test_split, split_raw_sources
from creditloom.sources.schemas import INTERNET, PUBLIC
from creditloom.sources.tables import TableReader
from tests.odd_tables import make_edge_case_tables, write_data_folder
from tests.support import assert_same_rows, to_pandas, collect_values


@pytest.mark.parametrize("size", [0, 1, 333, 999, 1_000])
def test_exact_sample_has_requested_size(spark, size):
    df = spark.range(1_000)
    assert (
        df.where(exact_sample_condition(df, ["id"], lambda _: size, 1)).count() == size
    )


def test_multi_pass_sampling_matches_single_pass(spark, request):
    df = spark.range(3_000)
    single_pass = exact_sample_condition(df, ["id"], lambda n: n // 10, 1)
    request.getfixturevalue("as_if_large")
    assert (
        exact_sample_condition(df.repartition(3), ["id"], lambda n: n // 10, 1)
        == single_pass
    )


def test_sample_is_uniform_across_id_ranges(spark):
    df = spark.range(50_000)
    sampled_ids = collect_values(
        df.where(exact_sample_condition(df, ["id"], lambda n: n // 10, 3301)), "id"
    )
    assert np.histogram(sampled_ids, bins=5)[0] == pytest.approx(1_000, rel=0.12)


@pytest.mark.parametrize("large", [False, True])
def test_duplicate_rows_are_numbered_sequentially(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    df = spark.range(30).selectExpr(
        "IF(id < 25, 9, id % 3) AS loan_id", "string(NULL) AS note"
    )
    key_counts = {9: 25, 0: 1, 1: 2, 2: 2}
    expected = [
        (key, None, index)
        for key, count in key_counts.items()
        for index in range(count)
    ]
    assert Counter(map(tuple, number_duplicates(df).collect())) == Counter(expected)


def test_raw_subsets_are_exact_complete_and_published(spark, odd_dir, outputs):
    subsets_df = split_raw_sources(spark, odd_dir, outputs.folder.path)
    # 10% of the 225 internet rows is 22.5, which rounds to 22 (round half to even).
    expected_sizes = {"train": 144, "holdout": 16, "sample": 22, "unused": 203}
    assert Counter(collect_values(subsets_df, "subset")) == expected_sizes
    for subset in ("train", "holdout", "sample"):
        expected_df = subsets_df.where(f"subset = '{subset}'").select("loan_id")
        assert_same_rows(
            outputs.read_table(f"raw/{subset}").select("loan_id"), expected_df
        )
    reader = TableReader(spark, odd_dir)
    combined_df = outputs.read_table("raw/train").union(
        outputs.read_table("raw/holdout")
    )
    assert reader.raw(PUBLIC).exceptAll(combined_df).isEmpty()
    assert outputs.read_table("raw/sample").exceptAll(reader.raw(INTERNET)).isEmpty()


def test_raw_subsets_ignore_row_order(spark, odd_dir, tmp_path):
    reversed_dir = write_data_folder(
        tmp_path, {t: r[::-1] for t, r in make_edge_case_tables().items()}, odd_dir
    )
    assert_same_rows(
        split_raw_sources(spark, reversed_dir), split_raw_sources(spark, odd_dir)
    )


def test_splitting_empty_tables_returns_no_rows(spark, empty_dir):
    assert split_raw_sources(spark, empty_dir).isEmpty()


def test_random_split_holds_out_about_ten_percent_per_source_and_label(
    spark, medium_dir
):
    loans = to_pandas(random_train_test_split(spark, medium_dir)).drop_duplicates()
    assert not loans.duplicated(["source", "loan_id"]).any()
    for column in ("source", "is_default"):
        for _, group in loans.groupby(column, dropna=False):
            test_count = (group.subset == "test").sum()
            assert abs(test_count - len(group) / 10) <= 1 + 1.5 * math.sqrt(len(group))


def test_random_split_is_stable_as_tables_grow(spark, odd_dir, tmp_path):
    subset_dir = write_data_folder(
        tmp_path, {t: r[::3] for t, r in make_edge_case_tables().items()}, odd_dir
    )
    subset_df, full_df = (
        random_train_test_split(spark, path) for path in (subset_dir, odd_dir)
    )
    assert subset_df.exceptAll(full_df).isEmpty()
