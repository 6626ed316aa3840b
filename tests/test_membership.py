"""Tests for filtering rows by a key set and for stable holdout splits based on saved keys."""

import pytest

from creditloom.operators import lookup
from creditloom.operators.membership import BloomFilter, StoredKeySet
from creditloom.plans.splitting import split_by_saved_ids
from creditloom.sources.schemas import PUBLIC
from tests.odd_tables import BASE_TIMESTAMP, make_file_rows, write_rows
from tests.support import get_physical_plan, count_shuffled_rows, collect_values


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 200_000, 10).selectExpr("int(id) AS id")
    candidates_df, excluded_df = BloomFilter(keys, 20_000).screen(spark.range(200_000))
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 180_000 / 150
    assert excluded_df.count() == 180_000 - false_positives


@pytest.mark.parametrize("large", [False, True])
def test_split_handles_duplicate_and_null_composite_keys(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    keys = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 9), (None, 1)], "name string, n int"
    )
    rows = [(1, 1, "a"), (2, 1, "a"), (3, 2, "a"), (4, 1, None), (5, 1, "b")]
    rows, key_set = spark.createDataFrame(
        rows, "row int, n bigint, name string"
    ), StoredKeySet.of(keys)
    matched_df, unmatched_df = key_set.split(rows)
    assert matched_df.columns == unmatched_df.columns == rows.columns
    assert [sorted(collect_values(df, "row")) for df in (matched_df, unmatched_df)] == [
        [1, 2],
        [3, 4, 5],
    ]
    assert set(key_set.unmatched(matched_df).collect()) == {("b", 9), (None, 1)}
    assert [df.count() for df in StoredKeySet.of(keys.limit(0)).split(rows)] == [0, 5]


def test_key_set_too_large_to_broadcast_shuffles_only_candidate_rows(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(1_000_000)
    key_set = StoredKeySet.of(session.range(0, 1_000_000, 100))
    assert count_shuffled_rows(key_set.split(df)[1]) == 0

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", key_set.size - 1)
    matched_df, unmatched_df = key_set.split(df)
    assert "SortMergeJoin" in get_physical_plan(unmatched_df)
    assert (matched_df.count(), unmatched_df.count()) == (10_000, 990_000)
    assert count_shuffled_rows(unmatched_df) < 30_000


def test_holdout_ids_are_stable_as_loan_table_and_score_log_grow(
    spark, outputs, tmp_path
):
    def write_score_log(file_name, run_name, loan_ids):
        rows = [
            dict(loan_id=loan_id, run_name=run_name, epoch=1, logged_at=BASE_TIMESTAMP)
            for loan_id in loan_ids
        ]
        write_rows(tmp_path / "score_log.parquet" / file_name, "score_log", rows)

    def write_and_split(file_name, lines, **kwargs):
        rows = make_file_rows(file_name, PUBLIC, ["loan_id,use", *lines])
        write_rows(
            tmp_path / "loan_csv_lines.parquet" / file_name, "loan_csv_lines", rows
        )
        split_df = split_by_saved_ids(
            spark, str(tmp_path), outputs.folder.path, **kwargs
        )
        return {row.loan_id: (row.subset, row.use) for row in split_df.collect()}

    write_rows(
        tmp_path / f"{PUBLIC}.parquet",
        PUBLIC,
        [{"loan_id": n, "use": 0} for n in (1, 2)],
    )
    write_score_log("a", "dense_small", [1, 1, 7, 8])
    write_score_log("b", "other run", [2])
    assert write_and_split("a", ["3,5"]) == {
        **{1: ("holdout", 0), 2: ("train", 0), 3: ("train", 5)},
        **dict.fromkeys((7, 8), ("unmatched", None)),
    }
    write_score_log("c", "dense_small", [3])
    assert write_and_split("b", ["1,6", "7,7", "9,9"]) == {
        **{1: ("holdout", 6), 2: ("train", 0), 3: ("train", 5)},
        **{7: ("holdout", 7), 8: ("unmatched", None), 9: ("train", 9)},
    }
    split_outputs = outputs / "split_by_dense_small"
    assert sorted(collect_values(split_outputs.read_table("holdout"), "loan_id")) == [
        1,
        7,
    ]
    assert collect_values(split_outputs.read_table("reports/unmatched"), "loan_id") == [
        8
    ]
    unknown_run_split = write_and_split("c", [], run_name="no/such*run")
    assert {subset for subset, _ in unknown_run_split.values()} == {"train"}
