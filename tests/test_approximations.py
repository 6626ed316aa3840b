"""Test that sketch-based jobs stay within their stated error bounds."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.operators import sketches
from creditloom.operators.binning import BIN_COUNTS, Bins
from creditloom.operators.metrics import approximate_auc, evaluate_scores
from creditloom.plans import encoding, evaluation, profiles
from creditloom.plans.conversion_sql import DERIVED_FEATURES
from creditloom.plans.evaluation_sql import EPOCH_AUCS
from creditloom.sources.schemas import (
    INTERNET,
    LOAN_SOURCES,
    LOAN_TYPES,
    numeric_columns,
)
from tests.support import pairwise_auc, run_sql, to_pandas


@pytest.fixture(params=["medium_dir", "odd_dir", "degenerate_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def loan_tables(data_dir):
    tables = {
        source: pq.read_table(f"{data_dir}/{source}.parquet") for source in LOAN_SOURCES
    }
    return {
        source: table.to_pandas(integer_object_nulls=True)
        for source, table in tables.items()
    }


def assert_near_quantile(values, estimate, probability):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_partition_sketches_merge_in_two_levels(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 4)
    sketch_df = sketches.sketch_columns(spark.range(0, 1_000_000, 1, 16), ["id"])
    quantile_exprs = [
        sketches.sketch_quantile_sql(probability) for probability in (0.0, 0.3, 1.0)
    ]
    n, min_val, q30, max_val = sketch_df.selectExpr("n", *quantile_exprs).first()
    assert (n, min_val, max_val) == (1_000_000, 0, 999_999)
    assert q30 == pytest.approx(300_000, abs=1_000)


def test_approx_quartiles_within_tolerance(spark, data_dir):
    tables = loan_tables(data_dir)
    rows = profiles.describe_columns_approx(spark, data_dir).collect()
    assert len(rows) == sum(len(numeric_columns(source)) for source in LOAN_SOURCES)
    for row in rows:
        values = tables[row.source][row.column_name].dropna()
        if values.empty:
            assert row[2:] == (0, None, None, None, None, None)
            continue
        assert (row.n, row.min_val, row.max_val) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert_near_quantile(values, estimate, probability)


def test_approx_distinct_counts_within_tolerance(spark, data_dir):
    tables = loan_tables(data_dir)
    rows = profiles.distinct_counts_approx(spark, data_dir).collect()
    assert len(rows) == sum(table.shape[1] for table in tables.values()) + len(
        LOAN_TYPES
    )
    for row in rows:
        source_tables = [tables[name] for name in tables if row.source in (name, "all")]
        values = [
            v
            for t in source_tables
            if row.column_name in t
            for v in t[row.column_name].dropna()
        ]
        exact = len(set(values))
        assert row.n == len(values)
        assert abs(row.distinct_estimate - exact) <= (
            max(0.05 * exact, 2) if exact else 0
        )


def test_approx_bin_edges_within_tolerance(spark, data_dir, outputs):
    features_pdf = (
        run_sql(DERIVED_FEATURES, data_dir).to_pandas().query(f"source == '{INTERNET}'")
    )
    edges_pdf = to_pandas(
        encoding.quantile_bin_edges_approx(spark, data_dir, outputs.folder.path)
    )
    saved_bins = Bins.load(outputs.current("internet_bins"))
    for column, num_bins in BIN_COUNTS.items():
        values = features_pdf[column].dropna()
        rows = edges_pdf[edges_pdf.column_name == column].sort_values("k")
        assert saved_bins.edges.get(column, []) == sorted(set(rows.edge))
        assert list(rows.k) == ([] if values.empty else list(range(num_bins + 1)))
        assert rows.edge.is_monotonic_increasing and (rows.n == len(values)).all()
        for k, edge in zip(rows.k, rows.edge):
            assert_near_quantile(values, edge, k / num_bins)
            assert edge == {0: values.min(), num_bins: values.max()}.get(k, edge)


def test_approx_epoch_auc_within_tolerance(spark, data_dir):
    keys = ["run_name", "epoch"]
    exact_pdf = run_sql(EPOCH_AUCS, data_dir).to_pandas().set_index(keys).sort_index()
    approx_pdf = (
        to_pandas(evaluation.epoch_auc_approx(spark, data_dir))
        .set_index(keys)
        .sort_index()
    )
    assert list(approx_pdf.index) == list(exact_pdf.index)
    np.testing.assert_allclose(
        approx_pdf, exact_pdf[approx_pdf.columns], rtol=0, atol=0.003
    )


@pytest.mark.parametrize(
    "squeeze", [lambda s: 1 - s * 1e-13, lambda s: s * 1e-200, np.rint]
)
def test_auc_handles_clustered_and_tied_scores(spark, squeeze):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 6_000)
    scores = squeeze(rng.random(6_000) * 0.8 + 0.2 * labels)
    scored_df = spark.createDataFrame(pa.table({"score": scores, "is_default": labels}))
    scored_df = scored_df.selectExpr("*", "1 AS run")
    expected = pairwise_auc(labels, scores)
    assert evaluate_scores(scored_df, ["run"]).first().auc == pytest.approx(
        expected, abs=1e-12
    )
    assert approximate_auc(scored_df, ["run"]).first().auc == pytest.approx(
        expected, abs=0.003
    )
