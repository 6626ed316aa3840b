"""Test incremental counts against a full recount, and correction audits, on synthetic data."""

import random
from collections import Counter

import pytest

from creditloom.models.networks import MODEL_TABLES
from creditloom.operators.frames import aggregate
from creditloom.operators.group_totals import GroupTotals
from creditloom.plans import corrections, corrections_sql, ingestion, rescoring
from creditloom.session import run_for_each_key
from creditloom.sources.buckets import BucketedTable
from creditloom.sources.schemas import PUBLIC
from tests.odd_tables import make_file_rows, write_rows
from tests.support import assert_same_rows, run_sql

LINES_TABLE = "loan_csv_lines"
SCHEMA = "id bigint, area int, stamp int"


@pytest.fixture
def totals(outputs):
    def get_latest_records(df):
        return aggregate(df, ["id"], row="max_by(struct(*), stamp)").select("row.*")

    def count_loans_by_area(df):
        return aggregate(df, ["area"], loans="count(1)")

    source = BucketedTable(outputs.folder / "loans", ["id"], SCHEMA, get_latest_records)
    return GroupTotals(
        outputs.folder / "totals",
        source,
        count_loans_by_area,
        {"area": "int"},
        ["loans"],
    )


def upsert_source_rows(totals, area_by_id, stamp):
    rows = [(key, area, stamp) for key, area in area_by_id.items()]
    totals.source.merge(totals.folder.spark.createDataFrame(rows, SCHEMA))


def collect_totals(totals):
    return Counter(map(tuple, totals.read().collect()))


def recounted(area_by_id):
    return Counter(Counter(area_by_id.values()).items())


def test_totals_match_full_recount_across_compactions_and_splits(totals, as_if_large):
    totals.refresh()
    assert not collect_totals(totals)
    rng, area_by_id = random.Random(3), {}
    for stamp, batch_size in enumerate([70, 5, 40, 6]):
        changes = {
            key: rng.choice([None, *range(60)])
            for key in rng.sample(range(100), batch_size)
        }
        upsert_source_rows(totals, changes, stamp)
        area_by_id |= changes
        if stamp != 1:
            totals.refresh()
            assert collect_totals(totals) == recounted(area_by_id)
    assert len(totals.table.buckets(totals.table.snapshot())) > 1


def test_refresh_writes_only_changed_groups_and_drops_empty_groups(totals):
    area_by_id = {key: key for key in range(100)}
    upsert_source_rows(totals, area_by_id, 5)
    totals.refresh()
    upsert_source_rows(totals, {1: 2, 3: 4, 4: 3, 5: 5}, 6)
    upsert_source_rows(totals, {9: 0}, 1)
    totals.refresh()
    assert (
        collect_totals(totals) == recounted(area_by_id | {1: 2})
        and totals.table.snapshot().pending == 2
    )
    latest_commit = totals.table.commits.latest()
    totals.refresh()
    assert totals.table.commits.latest() == latest_commit


def test_failed_and_concurrent_refreshes_apply_changes_exactly_once(
    spark, totals, monkeypatch
):
    area_by_id = dict.fromkeys(range(30), 0)
    upsert_source_rows(totals, area_by_id, 0)
    for stamp, failing_method in enumerate(["_commit", "keep_up"], start=1):
        upsert_source_rows(totals, {7: stamp}, stamp)
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(BucketedTable, failing_method, lambda *_, **__: 1 / 0)
            totals.refresh()
    upsert_source_rows(totals, {7: 3}, 3)
    run_for_each_key(spark, range(3), lambda _: totals.refresh())
    assert collect_totals(totals) == recounted(area_by_id | {7: 3})


def test_correction_updates_category_counts_and_appears_in_audit(
    spark, outputs, tmp_path
):
    loans = [
        {"loan_id": 1, "region": 5, "is_default": 1, "class": "A"},
        {"loan_id": 2, "region": 6, "is_default": 0},
        {"loan_id": 3, "region": 6},
    ]
    write_rows(tmp_path / f"{PUBLIC}.parquet", PUBLIC, loans)
    folders = str(tmp_path), outputs.folder.path
    for hours, lines in enumerate([["2,7,0", "4,7,0"], ["1,6,1", "2,6,0", "3,6,0"]]):
        file_rows = make_file_rows(
            f"{hours}.csv", PUBLIC, ["loan_id,region,is_default", *lines], hours=hours
        )
        write_rows(
            tmp_path / f"{LINES_TABLE}.parquet" / f"{hours}.parquet",
            LINES_TABLE,
            file_rows,
        )
        categories_df = corrections.recount_corrected_categories(spark, *folders)

    counts = categories_df.select("category", "loans", "defaults", "share").collect()
    assert sorted(counts) == [(6, 3, 1, 0.75), (7, 1, 0, 0.25)]
    assert_same_rows(
        categories_df, run_sql(corrections_sql.MERGED_LOAN_DICTIONARIES, str(tmp_path))
    )
    assert sorted(corrections.audit_corrected_cells(spark, *folders).collect()) == [
        (1, "1.csv", "class", "emptied", None, None, "A", None),
        (1, "1.csv", "region", "changed", 5.0, 6.0, None, None),
        (3, "1.csv", "is_default", "filled", None, 0.0, None, None),
    ]
    recent_audit_df = corrections.audit_corrected_cells(
        spark, *folders, since=2
    ).filter("loan_id = 2")
    assert recent_audit_df.collect() == [
        (2, "1.csv", "region", "changed", 7.0, 6.0, None, None)
    ]
    with pytest.raises(ValueError, match="Expected a commit"):
        corrections.audit_corrected_cells(spark, *folders, since=99)


def test_delivery_rollback_propagates_to_downstream_stages(
    spark, small_dir, outputs, tmp_path
):
    loans = [
        {"loan_id": loan_id, "region": 5, "is_default": 0} for loan_id in range(1, 40)
    ]
    write_rows(tmp_path / f"{PUBLIC}.parquet", PUBLIC, loans)
    header = "loan_id,region,is_default"
    valid_file_rows = make_file_rows("sound.csv", PUBLIC, [header, "1,6,1", "50,6,0"])
    faulty_file_rows = make_file_rows(
        "faulty.csv", PUBLIC, [header, "1,7,0", "2,7,1", "51,7,1", "x,7"], hours=1
    )
    write_rows(
        tmp_path / f"{LINES_TABLE}.parquet",
        LINES_TABLE,
        valid_file_rows + faulty_file_rows,
    )
    for table_name in MODEL_TABLES:
        (tmp_path / f"{table_name}.parquet").symlink_to(
            f"{small_dir}/{table_name}.parquet"
        )
    folders = str(tmp_path), outputs.folder.path
    stages = [corrections.recount_corrected_categories, rescoring.rescore_changed_loans]
    run_for_each_key(spark, stages, lambda stage: stage(spark, *folders))

    retained_df = ingestion.withdraw_faulty_deliveries(spark, *folders)
    affected_df = retained_df.filter("loan_id NOT BETWEEN 3 AND 39").select(
        "loan_id", "region", "outcome"
    )
    assert sorted(affected_df.collect()) == [
        (1, 6, "updated"),
        (2, 5, "kept"),
        (50, 6, "inserted"),
    ]
    assert outputs.read_table("reports/faulty_deliveries").collect() == [
        ("faulty.csv", 4, 1)
    ]

    commits = ingestion.get_loan_store(outputs / "merged").commits
    latest_commit = commits.latest()
    jobs = [*stages, ingestion.withdraw_faulty_deliveries]
    categories_df, scores_df, _ = run_for_each_key(
        spark, jobs, lambda job: job(spark, *folders)
    ).values()
    assert commits.latest() == latest_commit
    counts_df = categories_df.select("category", "loans", "defaults")
    assert sorted(counts_df.collect()) == [(5, 38, 0), (6, 2, 1)]
    file_by_loan_id = dict(scores_df.select("loan_id", "file_name").collect())
    assert file_by_loan_id == dict.fromkeys(range(2, 40)) | {
        1: "sound.csv",
        50: "sound.csv",
    }
