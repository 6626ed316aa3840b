"""One-hot encoding with a saved vocabulary, and its inverse."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import array_of, literal, quoted
from creditloom.operators.frames import (
    aggregate_columns,
    collect_bounded,
    select_columns,
    with_expressions,
)
from creditloom.sources.storage import Folder

ONE_HOT_COLUMNS = (
    "work_type",
    "employer_type",
    "industry",
    "censor_status",
    "use",
    "marriage",
    "issue_dayofweek",
)

# Each value adds a feature to every row, so larger vocabularies are rejected.
MAX_VOCABULARY = 30_000

VOCABULARY_SCHEMA = (
    "column_name string, code {}, slot int, feature string, loans bigint"
)


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of each categorical column, in ascending order, with their row counts."""

    counts: dict[str, dict[int | str, int]]
    code_type: str = "int"

    @classmethod
    def fit(
        cls,
        loans: DataFrame,
        columns: Sequence[str] = ONE_HOT_COLUMNS,
        code_type: str = "int",
    ) -> Vocabulary:
        """Build the vocabulary from the non-null values of all `columns` in one scan."""
        value_counts = aggregate_columns(
            loans, columns, ["value"], code_type, loans="count(1)"
        )
        rows = collect_bounded(
            value_counts.filter("value IS NOT NULL"), MAX_VOCABULARY, "one-hot values"
        )
        counts: dict[str, dict] = {column: {} for column in columns}
        for row in sorted(rows):
            counts[row.column_name][row.value] = row.loans
        return cls(counts, code_type)

    def indicators(self, column: str) -> dict[str, str]:
        """Map a column's feature names to 0/1 SQL expressions, all 0 for null or unseen values."""
        return {
            f"{column}_{code}": f"int({quoted(column)} <=> {literal(code)})"
            for code in self.counts[column]
        }

    def encode(self, loans: DataFrame) -> DataFrame:
        """Replace each categorical column present in `loans` with an array of its indicators."""
        columns = [name for name in loans.columns if name in self.counts]
        return with_expressions(
            loans,
            {name: array_of(self.indicators(name).values(), "int") for name in columns},
        )

    def save(self, folder: Folder) -> None:
        """Write the values and the column list, which may include columns with no values."""
        rows = [
            (column, code, index, f"{column}_{code}", loan_count)
            for column, code_counts in self.counts.items()
            for index, (code, loan_count) in enumerate(code_counts.items())
        ]
        folder.write_rows("vocabulary", rows, VOCABULARY_SCHEMA.format(self.code_type))
        columns = [(column, self.code_type) for column in self.counts]
        folder.write_rows(
            "vocabulary_columns", columns, "column_name string, code_type string"
        )

    @classmethod
    def load(cls, folder: Folder) -> Vocabulary:
        """Load a vocabulary written by `save`."""
        columns = folder.read_rows("vocabulary_columns")
        counts: dict[str, dict] = {column["column_name"]: {} for column in columns}
        for row in folder.read_rows("vocabulary"):
            counts[row["column_name"]][row["code"]] = row["loans"]
        return cls(counts, columns[0]["code_type"])


def get_one_hot_codes(features: Sequence[str], column: str) -> dict[str, int]:
    """Map each feature named `<column>_<integer>` to its integer code, preserving order."""
    matches = (
        re.fullmatch(rf"{re.escape(column)}_(-?[0-9]+)", name) for name in features
    )
    return {match[0]: int(match[1]) for match in matches if match}


def get_non_one_hot_features(
    features: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Return the features that are not one-hot indicators of any of `columns`."""
    one_hot_features = {
        name for column in columns for name in get_one_hot_codes(features, column)
    }
    return [name for name in features if name not in one_hot_features]


def decode_one_hot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse one-hot encoding by replacing each column's indicators with their argmax code.

    This also works on imputed and synthetic rows, whose indicators are fractional. Ties go to the
    first indicator, and a column with no indicators decodes to 0.
    """
    decode_exprs = {}
    for column in columns:
        feature_codes = get_one_hot_codes(df.columns, column)
        values_sql = array_of(map(quoted, feature_codes))
        codes_sql = array_of(map(literal, feature_codes.values()))
        argmax_sql = f"array_position({values_sql}, array_max({values_sql}))"
        decode_exprs[column] = (
            f"element_at({codes_sql}, int({argmax_sql}))" if feature_codes else "0"
        )
    return select_columns(
        with_expressions(df, decode_exprs),
        *get_non_one_hot_features(df.columns, columns),
        *columns,
    )
