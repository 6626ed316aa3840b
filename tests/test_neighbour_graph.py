"""Tests for incremental neighbour graph updates against brute force. Deliveries are synthetic."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from creditloom.operators import neighbour_graph
from creditloom.operators.neighbour_graph import NeighbourGraph
from creditloom.operators.point_blocks import Points
from creditloom.plans import ingestion, rebalancing, rebalancing_sql
from creditloom.plans.ingestion_sql import MERGED_LOANS
from creditloom.sources.buckets import BucketedTable
from creditloom.sources.schemas import PUBLIC
from tests.odd_tables import make_file_rows, write_rows
from tests.support import assert_same_rows, brute_force_neighbours, run_sql, to_pandas
from tests.test_neighbours import POINT_CLOUDS, check_synthetic_distance_ratios

LINES_TABLE = "loan_csv_lines"
VECTOR_SCHEMA = pa.schema(
    {"id": pa.int64(), "vector": pa.list_(pa.float64()), "commit_no": pa.int32()}
)


@pytest.fixture
def graph(outputs):
    source_table = BucketedTable.derived(
        outputs.folder / "rows", ["id"], "id bigint, vector array<double>"
    )
    return NeighbourGraph(
        outputs.folder / "graph",
        source_table,
        lambda df: df.where("vector IS NOT NULL"),
    )


def upsert_vectors(graph, vectors, commit_no):
    columns = [list(vectors), list(vectors.values()), [commit_no] * len(vectors)]
    graph.source.merge(
        graph.folder.spark.createDataFrame(pa.table(columns, schema=VECTOR_SCHEMA))
    )


def recompute_neighbours(vectors, k=5):
    non_null_vectors = {
        key: vector for key, vector in vectors.items() if vector is not None
    }
    return brute_force_neighbours(list(non_null_vectors), non_null_vectors.values(), k)


@pytest.mark.parametrize(
    ("cloud", "scanned_seekers"),
    [
        ("lattice of ties", 1_000),
        ("a third are copies", 1_000),
        ("a third are copies", 0),
    ],
)
def test_refresh_matches_full_recompute_after_inserts_updates_and_deletes(
    graph, monkeypatch, cloud, scanned_seekers
):
    monkeypatch.setattr(neighbour_graph, "SCANNED_SEEKERS", scanned_seekers)
    pool = np.random.default_rng(2).permutation(POINT_CLOUDS[cloud]).tolist()
    vectors = dict(enumerate(pool[:360]))
    upsert_vectors(graph, vectors, 0)
    graph.refresh()
    inserts = dict(zip([*range(-10, 0), *range(500, 510)], pool[360:]))
    updates_and_deletes = dict(zip(range(0, 40, 2), pool[380:])) | dict.fromkeys(
        [-3, 1, 3, 5, 7]
    )
    for commit_no, changes in enumerate([inserts, updates_and_deletes], start=1):
        upsert_vectors(graph, changes, commit_no)
    graph.refresh()
    assert_same_rows(
        graph.read(), recompute_neighbours(vectors | inserts | updates_and_deletes)
    )


def test_refresh_writes_only_changed_neighbour_lists(graph, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = dict(enumerate(rng.normal(size=(2_000, 4)).tolist()))
    upsert_vectors(graph, vectors, 0)
    graph.refresh()
    monkeypatch.setattr(neighbour_graph, "nearest_neighbours", pytest.fail)
    changes = dict(zip([5, 6, 9_000], rng.normal(size=(3, 4)).tolist())) | {
        7: None,
        8: vectors[8],
    }
    upsert_vectors(graph, changes, 1)
    graph.refresh()

    before = recompute_neighbours(vectors)
    after = recompute_neighbours(vectors | changes)
    assert_same_rows(graph.read(), after)
    old_edges, new_edges = (
        set(zip(*table.to_pydict().values())) for table in (before, after)
    )
    assert (
        graph.table.snapshot().pending
        == len({edge[0] for edge in old_edges ^ new_edges})
        < 60
    )
    latest_commit = graph.table.commits.latest()
    graph.refresh()
    assert graph.table.commits.latest() == latest_commit


def test_refresh_handles_fewer_than_k_neighbours(graph):
    graph = replace(graph, k=2)
    graph.refresh()
    steps = [
        ({1: [0.0]}, []),
        ({2: [3.0]}, [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]),
        ({1: None, 2: None}, []),
    ]
    for commit_no, (changes, expected) in enumerate(steps):
        upsert_vectors(graph, changes, commit_no)
        graph.refresh()
        assert sorted(graph.read().collect()) == expected


def test_first_copies_keeps_lowest_ids_of_duplicate_vectors():
    vectors = np.array([[1.0, 2.0], [1.0, 3.0], [1.0, 2.0], [1.0, 2.0], [0.0, 2.0]])
    points = Points(np.array([9, 8, 7, 6, 5]), np.zeros(5), vectors)
    assert sorted(points.first_copies(2).ids) == [5, 6, 7, 8]
    assert len(points.first_copies(6).ids) == 5


def test_rebalancing_jobs_reflect_new_and_withdrawn_deliveries(
    spark, small_dir, outputs, tmp_path
):
    data_dir = tmp_path / "data"
    (lines_dir := data_dir / f"{LINES_TABLE}.parquet").mkdir(parents=True)
    for path in Path(small_dir).glob("*.parquet"):
        (
            lines_dir / "0.parquet"
            if path.stem == LINES_TABLE
            else data_dir / path.name
        ).symlink_to(path)
    job_dirs = str(data_dir), outputs.folder.path
    initial_pdf = to_pandas(rebalancing.rebalance_merged_loans(spark, *job_dirs))
    rebalancing.refresh_minority_neighbours(spark, *job_dirs)

    relabelled_id, updated_id = (
        initial_pdf.query("synthetic").neighbour_id.astype(int).unique()[:2]
    )
    new_lines = [
        "loan_id,interest,is_default",
        f"{relabelled_id},9,0",
        f"{updated_id},21,1",
        "-1,7,1",
        "-2,8,",
    ]
    write_rows(
        lines_dir / "1.parquet",
        LINES_TABLE,
        make_file_rows("later.csv", PUBLIC, new_lines, hours=10**6),
    )
    balanced_pdf = to_pandas(rebalancing.rebalance_merged_loans(spark, *job_dirs))
    assert check_synthetic_distance_ratios(balanced_pdf).max() <= 1 + 1e-12
    labels = (
        balanced_pdf.query("not synthetic").set_index("loan_id").is_default.to_dict()
    )
    labels_sql = (
        f"SELECT loan_id, is_default FROM ({MERGED_LOANS}) WHERE is_default IN (0, 1)"
    )
    assert labels == dict(zip(*run_sql(labels_sql, str(data_dir)).to_pydict().values()))
    assert (labels[relabelled_id], labels[-1]) == (0, 1)
    ((*path_parts, _),) = outputs.folder.matches("rebalanced/*/filled/_log")
    imputed_table = BucketedTable.derived(
        outputs.folder / "/".join(path_parts), ["loan_id"], "loan_id bigint"
    )
    assert imputed_table.snapshot().delivered == 4

    neighbours = rebalancing.refresh_minority_neighbours(spark, *job_dirs)
    assert_same_rows(
        neighbours, run_sql(rebalancing_sql.NEAREST_MERGED_DEFAULTS, str(data_dir))
    )

    remaining_df = ingestion.withdraw_faulty_deliveries(spark, *job_dirs).where(
        "is_default IN (0, 1)"
    )
    balanced_pdf = to_pandas(rebalancing.rebalance_merged_loans(spark, *job_dirs))
    assert check_synthetic_distance_ratios(balanced_pdf).max() <= 1 + 1e-12
    assert (
        set(balanced_pdf.loan_id) == set(to_pandas(remaining_df).loan_id) < set(labels)
    )
