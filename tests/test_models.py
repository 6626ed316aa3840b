"""Finite-difference gradient checks and tests for the distributed trainer's guarantees."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from creditloom.models.dense import DenseClassifier, DenseNet
from creditloom.models.networks import read_networks
from creditloom.sources.tables import TableReader
from tests.support import to_pandas

CLASSIFIER = DenseClassifier(DenseNet((2, 16, 8, 1)))


def finite_differences(objective, params):
    deltas = np.eye(len(params)) * 1e-6
    return (
        np.array(
            [objective(params + delta) - objective(params - delta) for delta in deltas]
        )
        / 2e-6
    )


def make_perturbed_parameters(model):
    rng = np.random.default_rng(0)
    params = model.initial(rng)
    return params + rng.normal(0, 0.1, len(params))


def test_dense_gradient_matches_finite_differences():
    model = DenseClassifier(DenseNet((3, 5, 4, 1)), loss_weight=5, l1=0.01, l2=0.02)
    batch = np.column_stack([np.random.default_rng(1).random((8, 3)), [0, 1] * 4])

    def objective(params):
        return (
            5 * model.gradient(params, batch, None)[0]
            + 0.01 * np.abs(params).sum()
            + 0.02 * params @ params
        )

    params = make_perturbed_parameters(model)
    expected = finite_differences(objective, params)
    np.testing.assert_allclose(
        model.gradient(params, batch, None)[1], expected, atol=1e-7
    )


def test_network_save_and_load_round_trip(spark, small_dir, outputs):
    (network,) = read_networks(TableReader(spark, small_dir), "screen")
    loaded = outputs.save("screen", network)
    assert (loaded.inputs, loaded.net) == (network.inputs, DenseNet((17, 50, 50, 1)))
    assert (loaded.parameters == network.parameters).all()
    with pytest.raises(LookupError, match="nameless"):
        read_networks(TableReader(spark, small_dir), "nameless")


@pytest.fixture
def crossed(spark):
    """Return rows that are not linearly separable, sorted by label so training must shuffle them."""
    points = spark.range(4_000).selectExpr("sin(id) AS a", "cos(id * 7.1D) AS b")
    return (
        points.selectExpr("*", "int(a * b > 0) AS is_default")
        .orderBy("is_default")
        .checkpoint()
    )
