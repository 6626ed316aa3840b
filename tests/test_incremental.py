"""Tests that upserts and streams are unaffected by arrival order, batch boundaries and restarts."""

import random
from functools import partial

import pytest

from creditloom.operators.categories import CategoryDictionaries
from creditloom.plans import (
    encoding,
    encoding_sql,
    ingestion,
    ingestion_sql,
    scoring_sql,
)
from creditloom.plans.rescoring import rescore_changed_loans
from creditloom.sources.buckets import BucketedTable
from creditloom.sources.schemas import INTERNET, PUBLIC, TABLE_TYPES, UNLABELLED, to_ddl
from creditloom.streaming import results_sql, scoring, sinks, statistics
from creditloom.streaming.copies import deduplicate_within_batches
from creditloom.streaming.ingestion import IngestionTables, stream_ingest_loan_files
from tests.odd_tables import (
    make_file_rows,
    make_edge_case_tables,
    write_data_folder,
    write_rows,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql, collect_values

LINES_TABLE = "loan_csv_lines"
STREAMS = {
    stream_ingest_loan_files: (LINES_TABLE, results_sql.LINES_PER_FILE),
    scoring.stream_score_new_loans: (
        UNLABELLED,
        results_sql.SCORES_WITH_MISSING_COUNTS,
    ),
    scoring.stream_agreement_filter: (INTERNET, results_sql.ACCEPTED_LOANS),
    statistics.stream_category_dictionaries: (
        INTERNET,
        results_sql.DISTINCT_LOAN_DICTIONARIES,
    ),
    statistics.stream_scale_statistics: (INTERNET, results_sql.SCALE_STATISTICS),
    statistics.stream_epoch_metrics: ("score_log", results_sql.USABLE_EPOCH_METRICS),
    statistics.stream_monthly_default_share: (
        INTERNET,
        results_sql.MONTHLY_DEFAULT_RATES,
    ),
}


def simulate_arrivals(folder, table_name, odd_dir, parts):
    """Write a table's shuffled rows as part files, yielding (part index, data directory) after each."""
    other_tables = make_edge_case_tables()
    rows = other_tables.pop(table_name)
    random.Random(8).shuffle(rows)
    data_dir = write_data_folder(folder, other_tables, odd_dir)
    for part in range(parts):
        write_rows(
            folder / f"{table_name}.parquet" / f"{part}.parquet",
            table_name,
            rows[part::parts],
        )
        yield part, data_dir


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, odd_dir, outputs, tmp_path, monkeypatch, job
):
    table_name, expected_sql = STREAMS[job]
    original_append = sinks.BatchTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError("stopped before the commit")

    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    for part, data_dir in simulate_arrivals(
        tmp_path / "data", table_name, odd_dir, parts=4
    ):
        if part == 2:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped before"
            ):
                patch.setattr(sinks.BatchTable, "append", append_then_fail)
                job(spark, data_dir, outputs.folder.path)
        job(spark, data_dir, outputs.folder.path)
    assert_same_rows(
        job(spark, data_dir, outputs.folder.path), run_sql(expected_sql, odd_dir)
    )


def test_hot_key_is_deduplicated_within_batches_without_shuffle(spark):
    df = spark.range(0, 4_000, 1, 4).selectExpr("IF(id % 2 = 0, -1, id) AS loan_id")
    deduplicated_df = deduplicate_within_batches(df, ["loan_id"])
    assert "Exchange" not in get_physical_plan(deduplicated_df)
    assert sorted(collect_values(deduplicated_df, "loan_id")) == [-1] * 4 + list(
        range(1, 4_000, 2)
    )


def test_streaming_ingestion_matches_batch_ingestion(spark, odd_dir, outputs, tmp_path):
    for _, data_dir in simulate_arrivals(
        tmp_path / "data", LINES_TABLE, odd_dir, parts=2
    ):
        stream_ingest_loan_files(spark, data_dir, outputs.folder.path)
    ingestion.ingest_loan_files(spark, odd_dir, outputs.folder.path)
    ingestion_tables = IngestionTables(outputs / "streamed_ingestion")
    assert_same_rows(
        ingestion_tables.quarantine(),
        ingestion.read_ingested_table(outputs, "quarantine"),
    )
    for source, table in ingestion_tables.accepted.items():
        assert_same_rows(table.read(), ingestion.read_ingested_table(outputs, source))


def test_delivery_merge_is_order_independent_and_idempotent(
    spark, odd_dir, outputs, tmp_path
):
    rows = make_edge_case_tables()
    older_lines = [
        line
        for line in rows[LINES_TABLE]
        if line["file_name"] in ("late.csv", "batch_0.csv")
    ]
    newer_lines = [line for line in rows[LINES_TABLE] if line not in older_lines]
    for index, lines in enumerate([newer_lines, older_lines, older_lines]):
        tables = {PUBLIC: rows[PUBLIC], LINES_TABLE: lines}
        data_dir = write_data_folder(tmp_path / str(index), tables, odd_dir)
        merged_df = ingestion.merge_loan_deliveries(
            spark, data_dir, outputs.folder.path
        )
    assert_same_rows(merged_df, run_sql(ingestion_sql.MERGED_LOANS, odd_dir))
    quarantine_df = ingestion.get_quarantine_store(outputs / "merged").read()
    rejected_sql = f"FROM ({ingestion_sql.VALIDATED_LINES}) WHERE source = '{PUBLIC}' AND status != 'ok'"
    expected = run_sql(f"SELECT file_name, line_no, status {rejected_sql}", odd_dir)
    assert_same_rows(quarantine_df.select(*expected.column_names), expected)


def test_rerun_merges_only_deliveries_with_new_lines(spark, odd_dir, outputs, tmp_path):
    rows = make_edge_case_tables()
    table = ingestion.get_loan_store(outputs / "merged")
    write_rows(tmp_path / f"{PUBLIC}.parquet", PUBLIC, rows[PUBLIC])

    def write_and_merge(file_name, lines):
        write_rows(tmp_path / f"{LINES_TABLE}.parquet" / file_name, LINES_TABLE, lines)
        return ingestion.merge_loan_deliveries(
            spark, str(tmp_path), outputs.folder.path
        )

    header, early_line, late_line = make_file_rows(
        "one.csv", PUBLIC, ["loan_id,use", "17,999", "18,888"], hours=99
    )
    before_df = write_and_merge("first", [*rows[LINES_TABLE], early_line])
    table.compact()
    after_df = write_and_merge("second", [header])
    assert collect_values(after_df.exceptAll(before_df), "(loan_id, use, outcome)") == [
        (17, 999, "updated")
    ]
    assert table.snapshot().pending == 1
    assert collect_values(
        write_and_merge("third", [late_line]).exceptAll(after_df), "loan_id"
    ) == [18]

    latest_commit = table.commits.latest()
    ingestion.merge_loan_deliveries(spark, str(tmp_path), outputs.folder.path)
    assert table.commits.latest() == latest_commit


def test_only_changed_loans_are_rescored(
    spark, odd_dir, outputs, tmp_path, monkeypatch
):
    _, data_dir = next(
        simulate_arrivals(tmp_path / "data", LINES_TABLE, odd_dir, parts=1)
    )
    rescore_changed_loans(spark, data_dir, outputs.folder.path)
    for file_name, line in (("a.csv", "17,33.3"), ("b.csv", "7777,1.0")):
        lines = make_file_rows(file_name, PUBLIC, ["loan_id,interest", line], hours=99)
        write_rows(
            tmp_path / "data" / f"{LINES_TABLE}.parquet" / f"{file_name}.parquet",
            LINES_TABLE,
            lines,
        )
        ingestion.merge_loan_deliveries(spark, data_dir, outputs.folder.path)
        ingestion.get_loan_store(outputs / "merged").compact()

    original_merge = BucketedTable.merge
    rescored_ids = []

    def merge_spy(table, df):
        rescored_ids.append(sorted(collect_values(df, "loan_id")))
        original_merge(table, df)

    monkeypatch.setattr(BucketedTable, "merge", merge_spy)
    for _ in range(2):
        scores = rescore_changed_loans(spark, data_dir, outputs.folder.path)
    assert rescored_ids == [[17, 7777]]
    assert_same_rows(scores, run_sql(scoring_sql.MERGED_LOAN_SCORES, data_dir))


def test_compaction_bounds_input_files_per_batch(spark, outputs):
    table = sinks.CompactedTable(sinks.BatchTable(outputs, "id bigint"))
    for batch_id in range(40):
        table.add(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        assert len(table.up_to(batch_id).inputFiles()) <= sinks.SNAPSHOT_EVERY
    assert sorted(collect_values(table.up_to(table.last_batch()), "id")) == list(
        range(40)
    )


def test_line_awaiting_header_is_written_only_once(spark, outputs):
    ingestion_tables = IngestionTables(outputs)
    schema = to_ddl(TABLE_TYPES[LINES_TABLE])
    header, line = make_file_rows("slow.csv", PUBLIC, ["loan_id", "1"])
    for batch_id, lines in enumerate(
        [[line], make_file_rows("other.csv", PUBLIC, ["use"]), [header]]
    ):
        ingestion_tables.take(spark.createDataFrame(lines, schema), batch_id)
        assert ingestion_tables.waiting().count() == (batch_id < 2)
    assert sinks.BatchTable(outputs / "waiting", schema).read().count() == 1
    assert collect_values(ingestion_tables.accepted[PUBLIC].read(), "loan_id") == [1]


def test_dictionary_refresh_applies_batch_exactly_once(
    spark, odd_dir, outputs, monkeypatch
):
    original_save = CategoryDictionaries.save

    def save_then_fail(*args):
        original_save(*args)
        raise InterruptedError

    refresh = partial(
        encoding.refresh_category_dictionaries, spark, odd_dir, outputs.folder.path
    )
    encoding.category_dictionaries(spark, odd_dir, outputs.folder.path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CategoryDictionaries, "save", save_then_fail)
        refresh()
    expected = run_sql(encoding_sql.REFRESHED_DICTIONARIES, odd_dir)
    assert_same_rows(refresh(), expected)
    assert_same_rows(refresh(), expected)
    assert_same_rows(
        refresh.func(spark, f"file://{odd_dir}/", outputs.folder.path), expected
    )
    assert len(outputs.history("dictionaries")) == 2


def test_dictionary_refresh_detects_new_and_replaced_files(
    spark, odd_dir, outputs, tmp_path
):
    def check_refresh(data_dir):
        refreshed_df = encoding.refresh_category_dictionaries(
            spark, data_dir, outputs.folder.path
        )
        assert_same_rows(
            refreshed_df, run_sql(encoding_sql.REFRESHED_DICTIONARIES, data_dir)
        )

    for _, data_dir in simulate_arrivals(tmp_path / "data", INTERNET, odd_dir, parts=2):
        check_refresh(data_dir)
    first_file = tmp_path / "data" / f"{INTERNET}.parquet" / "0.parquet"
    write_rows(first_file, INTERNET, make_edge_case_tables(seed=6)[INTERNET][:9])
    check_refresh(data_dir)
