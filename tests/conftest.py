"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from creditloom.operators import (
    cells,
    code_index,
    lookup,
    matrices,
    membership,
    ranking,
    sampling,
)
from creditloom.session import build_session
from creditloom.sources import buckets
from creditloom.sources.storage import Outputs
from tests.odd_tables import (
    make_degenerate_tables,
    make_edge_case_tables,
    write_data_folder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), small_dir
    )


@pytest.fixture(scope="session")
def degenerate_dir(tmp_path_factory, small_dir):
    return write_data_folder(
        tmp_path_factory.mktemp("degenerate"), make_degenerate_tables(), small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    empty_tables = {table: [] for table in make_edge_case_tables()}
    return write_data_folder(tmp_path_factory.mktemp("empty"), empty_tables, small_dir)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs.at(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-scale query plans."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    monkeypatch.setattr(ranking, "PLAIN_WINDOW_ROWS", -1)
    monkeypatch.setattr(matrices, "FAN_IN", 2)
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 2)
    monkeypatch.setattr(sampling, "REPEATS_PER_TASK", 2)
    monkeypatch.setattr(cells, "CELL_ROWS", 16)
    monkeypatch.setattr(cells, "SAMPLE_PER_CELL", 4)
    monkeypatch.setattr(cells, "CELLS_PER_LEVEL", 8)
    monkeypatch.setattr(cells, "LANE_ROWS", 50)
    monkeypatch.setattr(cells, "PARTY_CELLS", 3)
    monkeypatch.setattr(code_index, "LEAF_ROWS", 2)
    monkeypatch.setattr(membership, "MAX_BLOCKS", 1)
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 25)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
