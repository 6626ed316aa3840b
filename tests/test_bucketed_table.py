"""Test BucketedTable contents against a reference dict, and the I/O cost of table maintenance."""

import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.operators.frames import aggregate
from creditloom.session import run_for_each_key
from creditloom.sources import buckets
from creditloom.sources.buckets import BucketedTable, get_bucket_index
from tests.support import count_scanned_rows, count_shuffled_rows

SCHEMA = "id bigint, stamp bigint, payload string"


def newest(rows):
    return aggregate(rows, ["id"], row="max_by(struct(*), stamp)").select("row.*")


@pytest.fixture
def table(outputs):
    return BucketedTable(outputs.folder / "table", ["id"], SCHEMA, newest)


def with_stamp_and_payload(ids_df, stamp):
    return ids_df.selectExpr(
        "id", f"{stamp}L AS stamp", f"sha2(id || ':{stamp}', 256) AS payload"
    )


def make_rows_for_ids(spark, ids, stamp):
    return with_stamp_and_payload(
        spark.sql(f"SELECT bigint(col) id FROM explode(array{(*ids, ids[0])})"), stamp
    )


def collect_stamps(rows):
    pairs = rows.select("id", "stamp").collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def get_stored_bytes(table):
    return sum(
        file.stat().st_size
        for file in Path(table.folder.path).rglob("*")
        if file.is_file()
    )


def test_sparse_merge_has_low_write_and_read_amplification(spark, table, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 1_000_000 // 64)
    table.create(with_stamp_and_payload(spark.range(1_000_000), 0))
    base_files = set(table.read().inputFiles())
    bytes_before = get_stored_bytes(table)
    table.merge(with_stamp_and_payload(spark.range(0, 999_900, 3_333), 1))

    assert len(base_files) == 64 and bytes_before > 50e6
    assert get_stored_bytes(table) - bytes_before < 2 * 300 * bytes_before / 1_000_000
    merged_df = table.read()
    assert base_files < set(merged_df.inputFiles())
    assert merged_df.selectExpr("count(1)", "sum(stamp)").first() == (1_000_000, 300)
    assert count_shuffled_rows(merged_df) < 10_000


def test_reading_changes_prunes_buckets_and_pages(spark, table, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 250_000)
    unsorted_df = spark.range(2_000_000).selectExpr("id * 7919 % 2000000 AS id")
    table.create(unsorted_df.selectExpr("id", "0L AS stamp", "'' AS payload"))
    two_bucket_updates_df = with_stamp_and_payload(
        spark.range(0, 2_000_000, 100_003), 1
    ).filter("xxhash64(id) & 7 < 2")
    table.merge(two_bucket_updates_df)
    updated_stamps = collect_stamps(two_bucket_updates_df)

    assert (
        collect_stamps(table.changes(1, 2)) == updated_stamps
        and len(updated_stamps) > 2
    )
    assert collect_stamps(table.replaced(1, 2)) == dict.fromkeys(updated_stamps, 0)
    assert 0 < count_scanned_rows(table.changes(1, 2)) <= len(updated_stamps) * 20_100
    assert count_scanned_rows(table.read()) < 2_510_000
    monkeypatch.setattr(buckets, "PUSHED_IDS", 0)
    assert 490_000 < count_scanned_rows(table.changes(1, 2)) < 510_000


@pytest.mark.parametrize("pushed_ids", [0, 512])
def test_find_handles_type_mismatch_and_duplicate_unknown_or_null_keys(
    spark, table, as_if_large, monkeypatch, pushed_ids
):
    monkeypatch.setattr(buckets, "PUSHED_IDS", pushed_ids)
    keys_df = spark.createDataFrame(
        [(key,) for key in (None, 3, *range(-300, 700, 3))], "id int"
    )
    assert table.find(keys_df).isEmpty()
    table.create(with_stamp_and_payload(spark.range(-5, 100), 0))
    table.merge(make_rows_for_ids(spark, [3, 4, 600], 1))
    initial_stamps = dict.fromkeys(range(-3, 100, 3), 0)
    assert collect_stamps(table.find(keys_df, commit_no=1)) == initial_stamps
    assert collect_stamps(table.find(keys_df)) == initial_stamps | {3: 1, 600: 1}
    assert table.find(keys_df.limit(0)).isEmpty() and table.changes(2, 2).isEmpty()


def test_rows_match_reference_dict_across_compactions_and_splits(
    spark, table, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 100)
    rng, expected, history = random.Random(1), dict.fromkeys(range(500), 0), {}
    table.create(with_stamp_and_payload(spark.range(500), 0))
    upsert_count = 0
    for stamp in rng.sample(range(1, 99), 14):
        ids = rng.sample(range(1_500), rng.choice([5, 6, 7, 90]))
        table.merge(make_rows_for_ids(spark, ids, stamp))
        upsert_count += len(ids)
        expected = expected | {key: max(expected.get(key, 0), stamp) for key in ids}
        history[table.commits.latest().number], snapshot = expected, table.snapshot()
        assert (
            snapshot.pending <= buckets.MAX_PENDING_RATIO * snapshot.settled
            and len(snapshot.deltas) <= 6
        )

    for commit_no in sorted(history)[::-4]:
        assert collect_stamps(table.read(commit_no)) == history[commit_no]
    final_buckets = table.buckets(table.snapshot())
    assert (
        len(final_buckets) > 5 and max(bucket.rows for bucket in final_buckets) <= 200
    )
    assert len({bucket.holder for bucket in final_buckets}) > 1
    written_df = spark.read.schema(SCHEMA).parquet(
        f"{table.folder.path}/v*/{{delta,rows/*}}/part-*"
    )
    assert written_df.count() - 500 <= 8 * upsert_count


@given(st.integers(-(2**63), 2**63 - 1), st.integers(1, 300), st.integers(0, 900))
def test_split_moves_rows_only_from_parent_bucket(key_hash, num_buckets, num_added):
    old_index = get_bucket_index(key_hash, num_buckets)
    new_index = get_bucket_index(key_hash, num_buckets + num_added)
    assert 0 <= old_index < num_buckets and 0 <= new_index < num_buckets + num_added
    assert get_bucket_index(new_index, num_buckets) == old_index


def test_full_compaction_releases_deltas_and_makes_reads_shuffle_free(spark, table):
    assert table.read().isEmpty()
    table.create(with_stamp_and_payload(spark.range(100), 0))
    table.create(with_stamp_and_payload(spark.range(5), 9))
    table.merge(make_rows_for_ids(spark, [7, 200], 1))
    table.merge(make_rows_for_ids(spark, [7], 2).limit(0))
    assert table.live_versions() == {"v000001", "v000002"}
    expected = collect_stamps(table.read())
    table.compact()
    assert (
        collect_stamps(table.read())
        == expected
        == {**dict.fromkeys(range(100), 0), 7: 1, 200: 1}
    )
    assert (
        table.live_versions() == {"v000004"} and count_shuffled_rows(table.read()) == 0
    )


def test_concurrent_merges_and_compactions_preserve_all_rows(spark, table):
    table.create(with_stamp_and_payload(spark.range(40), 0))
    run_for_each_key(
        spark,
        range(1, 6),
        lambda n: table.merge(with_stamp_and_payload(spark.range(10 * n, 70), n)),
    )
    assert collect_stamps(table.read()) == {key: min(key // 10, 5) for key in range(70)}


def test_failed_compaction_leaves_table_unchanged_and_succeeds_on_retry(
    spark, table, monkeypatch
):
    table.create(with_stamp_and_payload(spark.range(10), 0))
    table.merge(with_stamp_and_payload(spark.range(5, 20), 1), upkeep=False)
    snapshot_before = table.snapshot()
    expected = {key: int(key >= 5) for key in range(20)}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BucketedTable, "_commit", lambda *_: 1 / 0)
        table.keep_up()
    assert (
        table.snapshot() == snapshot_before and collect_stamps(table.read()) == expected
    )
    table.keep_up()
    assert not table.snapshot().deltas and collect_stamps(table.read()) == expected


def test_rollback_writes_only_retained_rows_and_appears_in_change_feed(spark, table):
    table.create(with_stamp_and_payload(spark.range(5_000), 0))
    table.merge(make_rows_for_ids(spark, [1, 2, -1], 1))
    table.merge(make_rows_for_ids(spark, [2, 3, -2], 2))
    bytes_before = get_stored_bytes(table)
    table.roll_back(1, 3, keeping=make_rows_for_ids(spark, [3, -2], 2))

    assert get_stored_bytes(table) - bytes_before < bytes_before / 50
    assert collect_stamps(table.read().filter("id < 5")) == {
        -2: 2,
        0: 0,
        1: 0,
        2: 0,
        3: 2,
        4: 0,
    }
    assert collect_stamps(table.changes(3, 4)) == {-2: 2, 1: 0, 2: 0, 3: 2}
    assert collect_stamps(table.replaced(3, 4)) == {-2: 2, -1: 1, 1: 1, 2: 2, 3: 2}
    assert table.removed(3, 4).collect() == [(-1,)] and table.removed(1, 3).isEmpty()
    assert table.live_versions() == {"v000001", "v000004"}
    assert table.live_versions(since=3) == {
        f"v00000{version_no}" for version_no in range(1, 5)
    }

    table.roll_back(3, 4)
    assert collect_stamps(table.changes(4, 5)) == {-2: 2, -1: 1, 1: 1, 2: 2, 3: 2}


def test_rollback_allows_intervening_compaction_but_rejects_intervening_merge(
    spark, table
):
    table.create(with_stamp_and_payload(spark.range(20), 0))
    table.merge(make_rows_for_ids(spark, [1], 1))
    table.compact()
    table.roll_back(1, 2)
    table.merge(make_rows_for_ids(spark, [2], 2))
    with pytest.raises(RuntimeError, match="has changed since commit 4"):
        table.roll_back(1, 4)
    with pytest.raises(ValueError, match="Expected a commit"):
        table.roll_back(0, 5)
    assert collect_stamps(table.read().filter("stamp > 0")) == {2: 2}
