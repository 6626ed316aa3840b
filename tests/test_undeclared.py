"""CSV loading with schema inference. All records, including the corrupt ones, are synthetic."""

import csv
import random
from itertools import batched

import pytest

from creditloom.plans.undeclared import (
    OUTPUT_PREFIX,
    load_csv_with_inferred_schema,
    read_loaded_source,
    report_schema_drift,
)
from creditloom.sources import csv_records
from creditloom.sources.csv_records import read_numbered_records, split_fields_strict
from creditloom.sources.schemas import PUBLIC, TABLE_TYPES
from tests.odd_tables import make_file_rows, write_rows
from tests.support import collect_values
from tests.test_csv_folder import write_file

# Maps each column's two values to the expected inferred type.
TYPE_INFERENCE_CASES = {
    ("+3", "-007"): "bigint",
    ("9223372036854775807", "NaN"): "bigint",
    ("9223372036854775808", "1"): "double",
    ("1.", "-.5E+3"): "double",
    ("1", "1e999"): "string",
    ("1", "1.5d"): "string",
    ("1", " 2"): "string",
    ("1", "３"): "string",
    ("nan", ""): "string",
    ("", "NaN"): None,
}


def test_load_preserves_unknown_columns_and_multiline_fields(spark, outputs, tmp_path):
    header = "loan_id,remark,use,remark"
    records = [
        '1,"two\r\n\nlines, ""so""",3,x',
        "",
        "2,short",
        header,
        '3,5" disk,1,x',
        "4,NaN,,x",
    ]
    write_file(
        tmp_path / "in" / PUBLIC / "a.csv", [header, *records], "\r\n", start="\ufeff"
    )
    write_file(
        tmp_path / "in" / PUBLIC / "b.csv", ["use,Use,,a`.${b}", "2.5,7,,z", "2.5,7,,z"]
    )
    write_file(tmp_path / "in" / "new source" / "a.csv", ["only", "", "8"])
    loaded_df = load_csv_with_inferred_schema(
        spark, str(tmp_path / "in"), outputs.folder.path
    )

    assert sorted(map(tuple, loaded_df.collect()), key=repr) == [
        ("new source", "a.csv", [8], [], []),
        ("new source", "a.csv", [None], [], []),
        (PUBLIC, "a.csv", [None, 1], [None, 3.0], [None, 'two\r\n\nlines, "so"']),
        (PUBLIC, "a.csv", [None, 4], [None, None], [None, None]),
        *[(PUBLIC, "b.csv", [7, None], [None, 2.5], ["z", None])] * 2,
    ]
    df, columns = read_loaded_source(outputs, PUBLIC)
    assert [column.name for column in columns] == [
        "",
        "Use",
        "a`.${b}",
        "loan_id",
        "remark",
        "use",
    ]
    assert df.columns[2:] == ["_", "Use", "a`.${b}", "loan_id", "remark", "use_"]
    quarantine_df = outputs.current(OUTPUT_PREFIX).read_frame("quarantine")
    assert sorted(
        quarantine_df.select("file_name", "line_no", "status", "line_text").collect()
    ) == [
        ("a.csv", 5, "shape", ""),
        ("a.csv", 6, "shape", "2,short"),
        ("a.csv", 7, "header", header),
        ("a.csv", 8, "quotes", '3,5" disk,1,x'),
    ]

    write_file(tmp_path / "later" / PUBLIC / "a.csv", ["loan_id", "x"])
    load_csv_with_inferred_schema(spark, str(tmp_path / "later"), outputs.folder.path)
    assert read_loaded_source(outputs, PUBLIC)[0].collect() == [("a.csv", 2, "x")]


@pytest.mark.parametrize("large", [False, True])
def test_records_round_trip_across_input_splits(spark, request, tmp_path, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)
    path = tmp_path / "random.csv"
    fields = ["".join(rng.choices('a,"\n\r', k=rng.randrange(5))) for _ in range(2_700)]
    expected = list(map(list, batched(fields, 3)))
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(expected)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    records_df = read_numbered_records(session, [str(path)]).orderBy("line_no")
    assert collect_values(records_df, split_fields_strict("line_text")) == expected


def test_unclosed_quote_does_not_affect_other_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 3)
    expected = [
        '1,"open',
        "2,x",
        '3,"a\n\nb"',
        '4,"far',
        "5,x",
        "6,x",
        'apart"',
        '7,"open',
    ]
    write_file(tmp_path / "a.csv", expected)
    records_df = read_numbered_records(spark, [str(tmp_path / "a.csv")]).orderBy(
        "line_no"
    )
    assert collect_values(records_df, "line_text") == expected


def test_infers_types_and_reports_schema_drift(spark, tmp_path):
    column_names = [f"c{index}" for index in range(len(TYPE_INFERENCE_CASES))]
    typed = [",".join(fields) for fields in (column_names, *zip(*TYPE_INFERENCE_CASES))]
    header = "loan_id,use,interest,class,loan_id"
    drifted = [
        header,
        "1,1.5,,A,x",
        header,
        "x,x",
        'x,x,x,x"x"x,x',
        'x,x,x,x,"x',
        "2,3,NaN,,x",
    ]
    lines = (
        make_file_rows("typed", PUBLIC, typed)
        + make_file_rows("drifted", PUBLIC, drifted) * 2
    )
    lines += make_file_rows("headless", PUBLIC, [None, "1"])
    write_rows(tmp_path / "loan_csv_lines.parquet", "loan_csv_lines", lines)
    report = {
        row[:2]: row[3:] for row in report_schema_drift(spark, str(tmp_path)).collect()
    }

    assert len(report) == len(column_names) + 2 * len(TABLE_TYPES[PUBLIC])
    assert [report["typed", name][1:] for name in column_names] == [
        (data_type, None, "added") for data_type in TYPE_INFERENCE_CASES.values()
    ]
    assert [
        report["drifted", name]
        for name in ("loan_id", "use", "interest", "class", "f0")
    ] == [
        (2, "bigint", "bigint", "same"),
        (2, "double", "bigint", "retyped"),
        (0, None, "double", "empty"),
        (1, "string", "string", "same"),
        (0, None, "double", "missing"),
    ]
