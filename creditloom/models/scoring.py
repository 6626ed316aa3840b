"""Imputation and scoring of preprocessed loans with saved models. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from creditloom.models.networks import Network
from creditloom.operators.frames import unpack_features
from creditloom.operators.matrices import map_matrix
from creditloom.operators.preparation import Preparation


class Imputer(Protocol):
    """A model that imputes the NaN values in a matrix whose columns are its `features`."""

    features: list[str]

    def fill(self, values: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class FeatureModel:
    """Preprocessing plus imputation, turning any raw loan into features with no missing values."""

    preparation: Preparation
    imputer: Imputer

    def fill(self, prepared_df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace the preprocessed columns with a `features` array of the requested features, imputed."""
        imputer = self.imputer
        indices = self._slots(features)
        imputed = map_matrix(
            lambda rows: imputer.fill(rows)[:, indices], "features", "array<double>"
        )
        return self._vectorize(prepared_df).withColumn("features", imputed)

    def complete(
        self,
        loans: DataFrame,
        source: str,
        features: Sequence[str],
        passthrough_columns: Sequence[str],
    ) -> DataFrame:
        """Transform raw loans into `passthrough_columns`, imputed features and the label, if present."""
        prepared_df = self.preparation.apply(loans, source, passthrough_columns)
        return unpack_features(self.fill(prepared_df, features), features)

    def score(
        self, prepared_df: DataFrame, network: Network, output_column: str = "score"
    ) -> DataFrame:
        """Add the network's probability of default. The `features` column holds the imputer's input.

        Imputation and scoring run in one UDF call, so imputed values are never serialized to the JVM.
        """
        imputer = self.imputer
        indices = self._slots(network.features)

        def impute_and_score(rows: np.ndarray) -> np.ndarray:
            return network.outputs(imputer.fill(rows)[:, indices])[:, 0]

        score = map_matrix(impute_and_score, "features", "double")
        return self._vectorize(prepared_df).withColumn(output_column, score)

    def _vectorize(self, prepared_df: DataFrame) -> DataFrame:
        return self.preparation.vectorize(prepared_df, self.imputer.features)

    def _slots(self, features: Sequence[str]) -> list[int]:
        index_by_name = {
            name: index for index, name in enumerate(self.imputer.features)
        }
        if unknown := [name for name in features if name not in index_by_name]:
            raise LookupError(f"The imputer does not supply {', '.join(unknown)}")
        return [index_by_name[name] for name in features]
