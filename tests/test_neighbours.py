"""Tests for nearest neighbour search and oversampling against a brute-force reference."""

import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from creditloom import session
from creditloom.functions.sqltext import array_of
from creditloom.operators import cells, forest_search, lookup, point_blocks
from creditloom.operators.cells import CellTree
from creditloom.operators.frames import aggregate
from creditloom.operators.neighbours import APPROXIMATE_RECALL, nearest_neighbours
from creditloom.plans.feature_tables_sql import FILLED_TRAINING_ROWS
from creditloom.plans.scoring_sql import SCREEN_VECTORS
from tests.support import (
    assert_same_rows,
    brute_force_neighbours,
    get_physical_plan,
    run_sql,
    to_pandas,
    collect_values,
)

RNG = np.random.default_rng(3)
POINT_CLOUDS = {
    "smooth": RNG.normal(size=(400, 4)),
    "lattice of ties": RNG.integers(0, 3, (400, 5)).astype(float),
    "a third are copies": np.vstack([np.ones((130, 3)), RNG.normal(size=(270, 3))]),
    "tight beside an outlier": np.vstack(
        [1e6 + RNG.random((150, 3)) * 1e-6, [[-1e9, 0, 0]]]
    ),
    "categories with gaps": np.hstack(
        [np.eye(n + 1, n)[RNG.integers(n + 1, size=400)] for n in (2, 5, 9)]
        + [RNG.random((400, 2))]
    ),
    "categories alone": np.hstack(
        [np.eye(n)[RNG.integers(n, size=400)] for n in (3, 4, 9)]
    ),
    "all equal": np.zeros((40, 2)),
    "fewer than six": RNG.normal(size=(3, 2)),
}


def make_points_df(spark, vectors):
    ids = np.random.default_rng(0).permutation(len(vectors)) - 7
    return ids, spark.createDataFrame(pa.table({"id": ids, "vector": list(vectors)}))


def load_defaulted_loans(source, data_dir):
    predicate = f"source = '{source}' AND is_default = 1"
    loans = run_sql(
        f"SELECT DISTINCT loan_id, x FROM {SCREEN_VECTORS} WHERE {predicate}", data_dir
    )
    return loans["loan_id"].to_pylist(), loans["x"].to_pylist()


def compute_fifth_neighbour_distances(ids, vectors):
    return brute_force_neighbours(ids, vectors).to_pandas().groupby("id").distance.max()


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
@pytest.mark.parametrize("many_cells", [False, True])
def test_exact_search_matches_brute_force(spark, request, cloud, many_cells):
    if many_cells:
        request.getfixturevalue("as_if_large")
    ids, points = make_points_df(spark, POINT_CLOUDS[cloud])
    assert_same_rows(
        nearest_neighbours(points), brute_force_neighbours(ids, POINT_CLOUDS[cloud])
    )


def get_partition_counts(partition_key, df):
    counts = re.findall(
        rf"partitioning\({partition_key}#[^)]*, (\d+)\)", get_physical_plan(df)
    )
    return list(map(int, counts))


def test_partition_count_scales_with_shuffled_block_volume(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 128)
    monkeypatch.setattr(session, "PARTITION_BYTES", 1_000)
    ids, points = make_points_df(spark, POINT_CLOUDS["smooth"])
    neighbours = nearest_neighbours(points)
    assert (
        min(get_partition_counts("meeting", neighbours))
        >= POINT_CLOUDS["smooth"].nbytes / 1_000
    )
    assert_same_rows(neighbours, brute_force_neighbours(ids, POINT_CLOUDS["smooth"]))


def test_cell_size_is_bounded_and_search_radius_prunes_most_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 100)
    monkeypatch.setattr(cells, "CELLS_PER_LEVEL", 16)
    tree = CellTree(20_000)
    assigned_df = tree.locate(
        make_points_df(spark, RNG.random((tree.rows, 3)))[1]
    ).checkpoint()
    low, high = (
        array_of(f"{agg_func}(vector[{i}])" for i in range(3))
        for agg_func in ("min", "max")
    )
    bounding_boxes = aggregate(
        assigned_df, ["cell"], low=low, high=high, points="count(1)"
    )
    assert tree.depth == 2 and max(collect_values(bounding_boxes, "points")) <= 200
    candidate_cells = tree.in_reach(
        assigned_df.selectExpr("id", "vector", "0.05D AS reach"), bounding_boxes
    )
    assert candidate_cells.count() / tree.rows < bounding_boxes.count() / 30


def test_deep_tree_assigns_cells_without_checkpoint_or_shuffle(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 100)
    monkeypatch.setattr(cells, "CELLS_PER_LEVEL", 4)
    tree = CellTree(3_000, seed=1)
    _, points = make_points_df(spark, np.random.default_rng(5).random((tree.rows, 3)))
    with monkeypatch.context() as patch:
        patch.setattr(
            cells, "checkpointed", lambda _: pytest.fail("The points were copied")
        )
        assigned_df = tree.locate(points)
    assert tree.depth == 3 and "Exchange" not in get_physical_plan(assigned_df)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    assert_same_rows(assigned_df.drop("vector"), tree.locate(points).drop("vector"))


@pytest.fixture(scope="module")
def filled_vectors(medium_dir):
    """Return 60,000 vectors of 95 features, resampling each feature block from defaulted loans."""
    defaults_sql = (
        f"SELECT features FROM ({FILLED_TRAINING_ROWS}) WHERE is_default = 1 ORDER BY 1"
    )
    imputed = np.array(run_sql(defaults_sql, medium_dir)["features"].to_pylist())
    blocks = np.hsplit(imputed, [30, 36, 50, 53, 67, 74, 82, 89])
    rng = np.random.default_rng(1)
    return np.hstack(
        [block[rng.integers(len(imputed), size=60_000)] for block in blocks]
    )


def sample_neighbour_distances(spark, vectors, **search_options):
    """Return the computed and true distances to the five nearest neighbours of 200 sampled points."""
    ids, points = make_points_df(spark, vectors)
    neighbours = (
        nearest_neighbours(points, **search_options)
        .toArrow()
        .sort_by("neighbour_rank")
        .to_pandas()
    )
    assert neighbours.groupby("id").neighbour_id.nunique().to_dict() == dict.fromkeys(
        ids, 5
    )
    sample_indices = range(0, len(vectors), len(vectors) // 200)
    expected = [
        np.sort(np.linalg.norm(vectors - vectors[i], axis=1))[1:6]
        for i in sample_indices
    ]
    return np.array(
        [neighbours.distance[neighbours.id == ids[i]] for i in sample_indices]
    ), np.array(expected)


def test_exact_search_prunes_most_pairs_of_imputed_loans(
    spark, filled_vectors, monkeypatch
):
    original_passing = point_blocks._DistancePrefilter.passing
    pair_count = spark.sparkContext.accumulator(0)

    def passing_spy(prefilter, queries, candidates, keep):
        pair_count.add(len(queries) * len(candidates))
        return original_passing(prefilter, queries, candidates, keep)

    monkeypatch.setattr(point_blocks._DistancePrefilter, "passing", passing_spy)
    np.testing.assert_allclose(
        *sample_neighbour_distances(spark, filled_vectors), rtol=1e-12
    )
    assert 0 < pair_count.value < len(filled_vectors) ** 2 / 5


def test_forest_search_adds_trees_until_target_recall(
    spark, filled_vectors, monkeypatch
):
    original_locate, calls = CellTree.locate, []
    monkeypatch.setattr(cells, "CELL_ROWS", 1_024)
    monkeypatch.setattr(forest_search, "TREES_PER_PASS", 2)
    monkeypatch.setattr(forest_search, "exact_candidates", pytest.fail)
    monkeypatch.setattr(
        CellTree,
        "locate",
        lambda tree, df: calls.append(1) or original_locate(tree, df),
    )
    actual, expected = sample_neighbour_distances(
        spark, filled_vectors[:30_000], recall=APPROXIMATE_RECALL
    )
    assert (actual >= expected - 1e-12).all()
    assert (actual <= expected[:, -1:] + 1e-12).mean() >= 0.9 and 2 < len(calls) <= 8


@pytest.mark.parametrize("cloud", ["a third are copies", "all equal", "fewer than six"])
def test_forest_search_finds_neighbours_for_all_points_in_degenerate_clouds(
    spark, monkeypatch, cloud
):
    monkeypatch.setattr(cells, "CELL_ROWS", 128)
    ids, points = make_points_df(spark, POINT_CLOUDS[cloud])
    actual = to_pandas(nearest_neighbours(points, recall=APPROXIMATE_RECALL))
    assert len(actual) == len(ids) * min(len(ids) - 1, 5)
    assert (
        actual.distance
        <= actual.id.map(compute_fifth_neighbour_distances(ids, POINT_CLOUDS[cloud]))
    ).mean() >= 0.9


def test_forest_search_scales_partition_count_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "CELL_ROWS", 256)
    monkeypatch.setattr(forest_search, "TREES_PER_PASS", 1)
    _, points = make_points_df(spark, np.tile(POINT_CLOUDS["smooth"], 20))
    expected = nearest_neighbours(points, recall=0.5)
    pass_dfs = []
    monkeypatch.setattr(session, "PARTITION_BYTES", 25_600)
    monkeypatch.setattr(
        forest_search, "settled", lambda df: pass_dfs.append(df) or df.checkpoint()
    )
    assert_same_rows(nearest_neighbours(points, recall=0.5), expected)
    assert (
        set(get_partition_counts("cell", pass_dfs[0]))
        == set(get_partition_counts("id", pass_dfs[0]))
        == {10}
    )


def test_forest_search_falls_back_to_exact_search_on_low_recall(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(forest_search, "MAX_TREES", 1)
    ids, points = make_points_df(spark, POINT_CLOUDS["smooth"])
    neighbours = nearest_neighbours(points, recall=APPROXIMATE_RECALL)
    assert_same_rows(neighbours, brute_force_neighbours(ids, POINT_CLOUDS["smooth"]))


def test_outliers_do_not_create_singleton_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 64)
    assigned_df = CellTree(5_000).locate(
        make_points_df(spark, RNG.standard_cauchy((5_000, 2)) ** 3)[1]
    )
    assert to_pandas(assigned_df).cell.value_counts().between(8, 64).all()


def check_synthetic_distance_ratios(balanced_pdf):
    """Validate an oversampled table and return a distance ratio for each synthetic row.

    The ratio is the distance from the parent to its chosen neighbour, divided by the
    distance from the parent to its true fifth nearest neighbour.
    """
    real = balanced_pdf[~balanced_pdf.synthetic]
    synthetic = balanced_pdf[balanced_pdf.synthetic]
    assert (balanced_pdf.is_default == 1).sum() == (balanced_pdf.is_default == 0).sum()
    assert real.loan_id.is_unique and real[["neighbour_id", "step"]].isna().all(
        axis=None
    )
    assert synthetic.step.between(0, 1, inclusive="left").all()
    assert (synthetic.loan_id != synthetic.neighbour_id).all()

    minority = real[real.is_default == 1].set_index("loan_id").features
    assert (
        np.ptp(synthetic.loan_id.value_counts().reindex(minority.index, fill_value=0))
        <= 1
    )
    parents, neighbours = (
        np.stack(minority[synthetic[id_col]]) for id_col in ("loan_id", "neighbour_id")
    )
    interpolated = parents + synthetic.step.to_numpy()[:, None] * (neighbours - parents)
    np.testing.assert_allclose(np.stack(synthetic.features), interpolated, atol=1e-12)
    fifth_distances = synthetic.loan_id.map(
        compute_fifth_neighbour_distances(minority.index, minority)
    )
    return np.linalg.norm(neighbours - parents, axis=1) / fifth_distances


def test_forest_search_cleans_up_vector_shuffle_files(spark, monkeypatch):
    def list_shuffle_files():
        block_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return {
            path
            for local_dir in block_manager.localDirsString()
            for path in Path(local_dir).glob("*/*.data")
        }

    def get_new_shuffle_bytes():
        try:
            return sum(
                path.stat().st_size for path in list_shuffle_files() - existing_files
            )
        except FileNotFoundError:
            return get_new_shuffle_bytes()

    monkeypatch.setattr(cells, "CELL_ROWS", 1_024)
    monkeypatch.setattr(forest_search, "PROBES", 50)
    existing_files = list_shuffle_files()
    vectors = RNG.random((2_000, 2)) @ RNG.random((2, 200))
    neighbours = nearest_neighbours(
        make_points_df(spark, vectors)[1], recall=APPROXIMATE_RECALL
    )
    deadline = time.monotonic() + 5
    while get_new_shuffle_bytes() >= vectors.nbytes and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_new_shuffle_bytes() < vectors.nbytes and neighbours.count() == 5 * len(
        vectors
    )


def make_imbalanced_df(spark, minority_count, minority_label=1):
    label_expr = f"IF(id < {minority_count}, {minority_label}, {1 - minority_label}) AS is_default"
    return spark.range(3_000).selectExpr(
        "id AS loan_id", "array(sqrt(id)) AS features", label_expr
    )


@pytest.mark.parametrize(
    "cloud", [RNG.random((3_000, 6)), RNG.integers(0, 4, (3_000, 6)) / 3]
)
def test_top_k_in_full_cell_is_exact_without_sorting_all_distances(cloud, monkeypatch):
    def partition_spy(values, *args, **kwargs):
        widths.append(values.shape[1])
        return original_partition(values, *args, **kwargs)

    original_partition = np.partition
    widths = []
    ids = np.arange(len(cloud))
    monkeypatch.setattr(np, "partition", partition_spy)
    top_k = point_blocks.TopKNeighbours(
        point_blocks.Points(ids, np.full(len(ids), np.inf), cloud), 5
    )
    top_k.meet(top_k.points)
    assert max(widths) < len(cloud) / 10
    for row in ids[::30]:
        order = np.argsort(
            np.sqrt(np.square(cloud[row] - cloud).sum(axis=1)), kind="stable"
        )
        assert list(top_k.ids[top_k.rows == row]) == list(order[order != row][:5])
