"""Loading real CSV files. Their lines, the corrupted ones too, are made up for the test."""

import os
from functools import partial

import pytest

from creditloom.sources.schemas import INTERNET, PUBLIC
from creditloom.streaming import sinks
from creditloom.streaming.ingestion import load_csv_folder

# Expected validation status of each line under the header "loan_id,use,interest,issue_date".
STATUS_BY_LINE = {
    "1,3,4.5,2016/3/5": "ok",
    '"2",,NaN,': "ok",
    "": "shape",
    "3,1,1": "shape",
    "4,1,1,,": "shape",
    '5,1,1,"open': "shape",
    ",1,1,": "type",
    "6,3.7,1,": "type",
    "7,1,1e999,": "type",
    "8,1\r2,1,": "type",
    "loan_id,use,interest,issue_date": "type",
    "9,x,1,2016/13/1": "type",
    "10,1,1,2016-03-05": "date",
    "11,1,1,2015/2/29": "date",
}


def write_file(path, lines, ending="\n", start=""):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes((start + "".join(line + ending for line in lines)).encode())


def test_line_status_is_independent_of_line_ending_and_file_name(spark, tmp_path):
    lines = ["loan_id,use,interest,issue_date", *STATUS_BY_LINE]
    write_file(tmp_path / PUBLIC / "a.csv", lines)
    write_file(
        tmp_path / PUBLIC / "b +%20[1].csv", lines, ending="\r\n", start="\ufeff"
    )
    write_file(tmp_path / INTERNET / "a.csv", ["use,loan_id", "5,6", "5,6"])
    loaded_df = load_csv_folder(spark, str(tmp_path)).orderBy(
        "source", "file_name", "line_no"
    )
    rows = loaded_df.collect()

    assert [(row.line_no, row.loan_id, row.use) for row in rows[:2]] == [
        (2, 6, 5),
        (3, 6, 5),
    ]
    assert [row[:5] for row in rows[2:]] == [
        (file_name, line_no, PUBLIC, status, None if status == "ok" else text)
        for file_name in ("a.csv", "b +%20[1].csv")
        for line_no, (text, status) in enumerate(STATUS_BY_LINE.items(), start=2)
    ]
    assert [(row.loan_id, row.interest) for row in rows[2:4]] == [(1, 4.5), (2, None)]
    assert str(rows[2].issue_date) == "2016-03-05"


def test_lines_are_loaded_exactly_once_across_splits_reruns_and_failures(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    load = partial(
        load_csv_folder, session, str(tmp_path / "in"), str(tmp_path / "out")
    )
    original_append = sinks.BatchTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError("stopped before the commit")

    assert load().isEmpty()
    write_file(
        tmp_path / "in" / PUBLIC / "long.csv", ["loan_id", *map(str, range(2, 2000))]
    )
    assert load().filter("loan_id = line_no").count() == 1998

    write_file(tmp_path / "in" / PUBLIC / "late.csv", ["loan_id", "2", "bad"])
    os.utime(tmp_path / "in" / PUBLIC / "late.csv", (10**9, 10**9))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(sinks.BatchTable, "append", append_then_fail)
        load()
    assert sorted(load().groupBy("file_name", "status").count().collect()) == [
        ("late.csv", "ok", 1),
        ("late.csv", "type", 1),
        ("long.csv", "ok", 1998),
    ]
