"""Persistence and inference for dense networks stored in `model_inputs` and `model_weights`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import clamp
from creditloom.functions.sqltext import array_of, literal, quoted
from creditloom.models.dense import DenseNet
from creditloom.operators.filling import MAX_NOISE
from creditloom.operators.frames import collect_bounded
from creditloom.operators.matrices import map_matrix
from creditloom.operators.scaling import RANGE_PADDING
from creditloom.session import run_concurrently
from creditloom.sources.schemas import TABLE_TYPES, to_ddl
from creditloom.sources.storage import Folder
from creditloom.sources.tables import TableReader

MODEL_TABLES = ("model_inputs", "model_weights")

# Weights are shipped to every task, so networks with more inputs or units than this are rejected.
MAX_UNITS = 4_000


@dataclass(frozen=True)
class InputFeature:
    """A network input feature and its min-max scaling bounds."""

    feature: str
    min_val: float = 0.0
    range_val: float = 1.0

    def scaled(self) -> str:
        """Return SQL that clamps the raw column and scales it to [0, 1). Missing values become 0."""
        clamped = clamp(
            quoted(self.feature), self.min_val, self.min_val + self.range_val
        )
        padded_range = literal(self.range_val + RANGE_PADDING)
        return f"coalesce(({clamped} - {literal(self.min_val)}) / {padded_range}, 0D)"


def input_vector(inputs: Sequence[InputFeature]) -> str:
    """Return SQL for the scaled feature vector of a raw loan."""
    return array_of(item.scaled() for item in inputs)


@dataclass(frozen=True)
class Network:
    """A dense network with its parameters and named inputs."""

    name: str
    inputs: tuple[InputFeature, ...]
    net: DenseNet
    parameters: np.ndarray

    @property
    def features(self) -> list[str]:
        """The feature names, in input order."""
        return [item.feature for item in self.inputs]

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Return the output layer's activations for a matrix of inputs."""
        return self.net.forward(self.parameters, inputs)[-1]

    def fill(self, values: np.ndarray) -> np.ndarray:
        """Impute each missing value from its corresponding output unit, keeping observed values.

        The network receives the values, with NaNs set to the mean training noise, followed by the mask.
        """
        observed_mask = ~np.isnan(values)
        prefilled = np.where(observed_mask, values, MAX_NOISE / 2)
        return np.where(
            observed_mask, values, self.outputs(np.hstack([prefilled, observed_mask]))
        )

    def score(self, vector: Column | str) -> Column:
        """Predict the probability of default from an array column of inputs."""
        return map_matrix(lambda inputs: self.outputs(inputs)[:, 0], vector, "double")

    def with_score(self, imputed_df: DataFrame) -> DataFrame:
        """Add the probability of default as `score`. Requires a fully populated column per feature."""
        return imputed_df.withColumn(
            "score", self.score(array_of(map(quoted, self.features)))
        )

    def save(self, folder: Folder) -> None:
        """Write both model tables, using the same schema as externally supplied networks."""
        input_rows = [
            (self.name, index, item.feature, item.min_val, item.range_val)
            for index, item in enumerate(self.inputs)
        ]
        weight_rows = [
            (self.name, layer_no, unit, values[-1], values[:-1])
            for layer_no, layer in enumerate(self.net.layers(self.parameters), start=1)
            for unit, values in enumerate(layer.T.tolist())
        ]
        for table, rows in zip(MODEL_TABLES, (input_rows, weight_rows)):
            folder.write_rows(table, rows, to_ddl(TABLE_TYPES[table]))

    @classmethod
    def load(cls, folder: Folder) -> Network:
        """Load a network written by `save`."""
        return cls.from_rows(*map(folder.read_rows, MODEL_TABLES))

    @classmethod
    def from_rows(cls, input_rows: Sequence, weight_rows: Sequence) -> Network:
        """Build a network from its rows in the two model tables."""
        sorted_rows = sorted(weight_rows, key=lambda row: (row["layer"], row["unit"]))
        layers = [
            np.array([[*row["weights"], row["bias"]] for row in rows]).T
            for _, rows in groupby(sorted_rows, key=lambda row: row["layer"])
        ]
        net = DenseNet((len(layers[0]) - 1, *(layer.shape[1] for layer in layers)))
        return cls(
            weight_rows[0]["model_name"],
            _parse_inputs(input_rows),
            net,
            np.concatenate(layers, axis=None),
        )


def read_inputs(tables: TableReader, name: str) -> tuple[InputFeature, ...]:
    """Load the input features of a saved network."""
    return _parse_inputs(_read_model_rows(tables, "model_inputs", [name])[name])


def read_networks(tables: TableReader, *names: str) -> list[Network]:
    """Load networks from the model tables of a data folder."""
    input_rows, weight_rows = run_concurrently(
        tables.spark,
        lambda: _read_model_rows(tables, "model_inputs", names),
        lambda: _read_model_rows(tables, "model_weights", names),
    )
    return [Network.from_rows(input_rows[name], weight_rows[name]) for name in names]


def _read_model_rows(
    tables: TableReader, table: str, names: Sequence[str]
) -> dict[str, list]:
    filtered_df = tables.raw(table).filter(F.col("model_name").isin(*names))
    rows = collect_bounded(filtered_df, MAX_UNITS, f"rows of {table}")
    rows_by_model = {
        name: [row for row in rows if row.model_name == name] for name in names
    }
    if missing := [name for name in names if not rows_by_model[name]]:
        raise LookupError(f"{table} has no rows for {', '.join(missing)}")
    return rows_by_model


def _parse_inputs(rows: Sequence) -> tuple[InputFeature, ...]:
    sorted_rows = sorted(rows, key=lambda row: row["slot"])
    return tuple(
        InputFeature(row["feature"], row["min_val"], row["range_val"])
        for row in sorted_rows
    )
