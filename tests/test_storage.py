"""Output publishing, shared storage, and CSV input and output."""

import struct
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest

from creditloom.cli import find_jobs, main
from creditloom.session import apply_defaults, get_shared_dir
from creditloom.sources.csv_files import read_csv_table, write_csv_table
from creditloom.sources.schemas import PUBLIC
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader
from tests.support import assert_same_rows, collect_values


def test_rerun_overwrites_table(spark, outputs):
    outputs.write_table("numbers", spark.range(5))
    outputs.write_table("numbers", spark.range(2))
    assert sorted(collect_values(outputs.read_table("numbers"), "id")) == [0, 1]


def test_failed_write_preserves_previous_version(spark, outputs):
    outputs.write_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        outputs.write_table(
            "numbers", spark.range(9).where("id < 8 OR raise_error('stopped')")
        )
    assert outputs.read_table("numbers").count() == 3
    assert outputs.write_table("numbers", spark.range(4)).count() == 4


def test_completed_stage_is_not_rebuilt(spark, outputs):
    outputs.table_once("stage", lambda: spark.range(3))
    assert outputs.table_once("stage", pytest.fail).count() == 3


def test_stage_is_rebuilt_when_inputs_change(spark, outputs):
    def run_stage(inputs, count):
        return (
            outputs.based_on(inputs)
            .table_once("stage", lambda: spark.range(count))
            .count()
        )

    assert [
        run_stage("old", 1),
        run_stage("old", 2),
        run_stage("new", 3),
        run_stage("old", 4),
    ] == [1, 1, 3, 4]
    assert outputs.read_table("stage").count() == 4


def test_missing_output_or_table_error_includes_name(spark, outputs, tmp_path):
    with pytest.raises(FileNotFoundError, match="preparation"):
        outputs.current("preparation")
    with pytest.raises(FileNotFoundError, match=PUBLIC):
        TableReader(spark, str(tmp_path)).loans(PUBLIC)


def test_default_output_dirs_are_unique_and_on_shared_storage(spark):
    first, second = (Outputs.at(spark, None).folder.path for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_explicit_config(spark):
    apply_defaults(spark, {"spark.sql.shuffle.partitions": "999"})
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_csv_round_trip_is_lossless(spark, outputs):
    # Synthetic strings that are known to break CSV parsers.
    texts = [
        " a ",
        "a,b",
        '"',
        '""',
        'x"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "\t",
        "#c",
    ]
    texts += ["n/a", "null", "NaN", "\x00", "﻿𠮷", "text", "长" * 70_000, None]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, 1 / 3, 2e23, 1e-5] * 3
    table = pa.table({"text": texts, "id": range(2**62, 2**62 + 21), "number": numbers})
    write_csv_table(outputs, "cache", spark.createDataFrame(table))
    actual = read_csv_table(outputs, "cache").toArrow().sort_by("id")
    assert actual.to_pydict() == table.to_pydict()
    assert actual["number"].to_numpy().tobytes() == struct.pack("21d", *numbers)


def test_reads_loan_tables_from_csv_exports(spark, small_dir, tmp_path):
    loans = pd.read_parquet(f"{small_dir}/{PUBLIC}.parquet")
    loans[sorted(loans.columns)].to_csv(tmp_path / f"{PUBLIC}.csv", index=False)
    expected_df = TableReader(spark, small_dir).loans(PUBLIC).replace("", None)
    assert_same_rows(TableReader(spark, str(tmp_path)).loans(PUBLIC), expected_df)


@pytest.mark.parametrize("value", ["3.7", "three"])
def test_rejects_csv_with_malformed_integer(spark, tmp_path, value):
    (tmp_path / "label_codes.csv").write_text(
        f"label_text,column_name,code\na,b,{value}\n"
    )
    with pytest.raises(Exception, match=f"{value} is no int for code"):
        TableReader(spark, str(tmp_path)).label_codes()


def test_falls_back_to_built_in_label_codes_when_table_is_missing(
    spark, small_dir, tmp_path
):
    assert (
        TableReader(spark, str(tmp_path)).label_codes()
        == TableReader(spark, small_dir).label_codes()
    )


def test_cli_lists_and_runs_jobs(spark, small_dir, outputs, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(find_jobs())
    for job in ("one_hot_vocabulary", "epoch_metrics"):
        main(["run", job, small_dir, outputs.folder.path])
        assert outputs.read_table(f"results/{job}").count() > 0
    assert outputs.has("vocabulary")
