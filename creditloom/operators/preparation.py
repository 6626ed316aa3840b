"""Standard preprocessing from raw loans to scaled features, with fitted state for later jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row

from creditloom.functions.sqltext import NULL_DOUBLE, array_of, quoted
from creditloom.operators.binning import BIN_COUNTS, ONE_HOT_BINS, Bins
from creditloom.operators.categories import DICTIONARY_COLUMNS, CategoryDictionaries
from creditloom.operators.derivation import DERIVED_TYPES, derive_loan_features
from creditloom.operators.frames import aggregate, union_tables
from creditloom.operators.one_hot import ONE_HOT_COLUMNS, Vocabulary
from creditloom.operators.scaling import Bounds, MinMaxScalerModel
from creditloom.session import checkpointed, run_concurrently, run_for_each_key
from creditloom.sources.schemas import INTERNET, LABEL, PUBLIC, TABLE_TYPES, to_ddl
from creditloom.sources.storage import Folder
from creditloom.sources.tables import LabelCodes, build_label_codes

PLAIN_COLUMNS = [
    name for name in DERIVED_TYPES if name not in ONE_HOT_COLUMNS + DICTIONARY_COLUMNS
]

# Narrow scans of a columnar table read no extra data overall, run concurrently and compile faster.
COLUMNS_PER_SCAN = 12

LAYOUT_SCHEMA = (
    "feature string, slot int, min_val double, max_val double, range_val double, "
    "in_public boolean, in_internet boolean"
)


@dataclass(frozen=True)
class Feature:
    """A feature's bounds before scaling and the training sources that provide it."""

    bounds: Bounds
    in_public: bool
    in_internet: bool


@dataclass(frozen=True)
class Preparation:
    """Preprocessing state fitted on the training loans and used to transform other loans.

    `strict` is passed to `derive_loan_features` and also caps high outliers at 1. It is intended
    for newly trained models; the submitted networks expect the default, non-strict mode.
    With `bins`, binned columns are replaced by their bins, all one-hot encoded except for grade.
    """

    label_codes: LabelCodes
    vocabulary: Vocabulary
    dictionaries: CategoryDictionaries
    layout: dict[str, Feature]
    strict: bool = False
    bins: Bins | None = None

    @classmethod
    def fit(
        cls,
        public_df: DataFrame,
        internet_df: DataFrame,
        label_codes: LabelCodes,
        strict: bool = False,
        bins: Bins | None = None,
    ) -> Preparation:
        """Fit the dictionaries on the public loans, and the vocabulary and bounds on both sources.

        The fits read different columns and run concurrently. Bounds for encoded features are
        derived from their counts, which avoids encoding the training data.
        """
        derived_dfs = {
            PUBLIC: _derive_numeric_features(
                public_df, PUBLIC, label_codes, strict, bins
            ),
            INTERNET: _derive_numeric_features(
                internet_df, INTERNET, label_codes, strict, bins
            ),
        }
        combined_df = union_tables(derived_dfs)
        names = [
            f"{name}_bin" if bins and name in BIN_COUNTS else name
            for name in DERIVED_TYPES
        ]
        one_hot_columns = ONE_HOT_COLUMNS + ONE_HOT_BINS if bins else ONE_HOT_COLUMNS
        plain_columns = [
            name for name in names if name not in one_hot_columns + DICTIONARY_COLUMNS
        ]
        (dictionaries, max_scores), vocabulary, plain_bounds, training_stats = (
            run_concurrently(
                public_df.sparkSession,
                lambda: _fit_dictionaries(public_df),
                lambda: Vocabulary.fit(combined_df, one_hot_columns),
                lambda: _fit_plain_bounds(combined_df, plain_columns),
                lambda: _collect_training_stats(combined_df),
            )
        )

        columns_by_source = {
            source: set(df.columns) for source, df in derived_dfs.items()
        }
        layout = {}
        for column in names:
            sources = [
                source for source in derived_dfs if column in columns_by_source[source]
            ]
            row_count = sum(training_stats[source] for source in sources)
            if column in one_hot_columns:
                bounds = _indicator_bounds(vocabulary, column, row_count)
            elif column in DICTIONARY_COLUMNS:
                bounds = _group_bounds(
                    dictionaries, column, max_scores, training_stats[column]
                )
            else:
                bounds = {column: plain_bounds[column]}
            for name in bounds:
                layout[name] = Feature(
                    bounds[name], PUBLIC in sources, INTERNET in sources
                )
        layout = dict(sorted(layout.items()))
        return cls(label_codes, vocabulary, dictionaries, layout, strict, bins)

    @property
    def features(self) -> list[str]:
        """The feature names across both sources, in ascending order."""
        return list(self.layout)

    def features_of(self, source: str) -> list[str]:
        """Return the features available in a source. Unlabelled loans use the public features."""
        return [
            name
            for name, feature in self.layout.items()
            if (feature.in_internet if source == INTERNET else feature.in_public)
        ]

    def apply(
        self, df: DataFrame, source: str, keep: Sequence[str] = ("loan_id",)
    ) -> DataFrame:
        """Transform raw loans into the `keep` columns, the source's features, then any label."""
        derived_df = _derive_numeric_features(
            df, source, self.label_codes, self.strict, self.bins
        )
        encoded_exprs: dict[str, str] = {}
        for column in self.vocabulary.counts:
            encoded_exprs |= self.vocabulary.indicators(column)
        for column in DICTIONARY_COLUMNS:
            encoded_exprs |= self.dictionaries.group_features(column)

        def scale_feature(name: str) -> str:
            bounds = self.layout[name].bounds
            if name in encoded_exprs:
                return bounds.scale_inside(encoded_exprs[name])
            return bounds.scale(quoted(name), cap_outliers=self.strict)

        return self.dictionaries.attach(derived_df, "group_no", "score").selectExpr(
            *map(quoted, keep),
            *(
                f"{scale_feature(name)} AS {quoted(name)}"
                for name in self.features_of(source)
            ),
            *([LABEL] if LABEL in df.columns else []),
        )

    def vectorize(
        self, df: DataFrame, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Assemble preprocessed columns into a `features` array, using all features by default.

        A feature missing from the input is null, or 0 if it was constant in training.
        """
        present = set(df.columns) & set(self.layout)
        constant = {
            name for name, feature in self.layout.items() if feature.bounds.range == 0
        }
        vector_expr = array_of(
            (
                quoted(name)
                if name in present
                else "0D" if name in constant else NULL_DOUBLE
            )
            for name in features or self.features
        )
        return df.selectExpr(
            *(
                quoted(name)
                for name in df.columns
                if name not in present and name != LABEL
            ),
            f"{vector_expr} AS features",
            *([LABEL] if LABEL in df.columns else []),
        )

    def save(self, folder: Folder) -> None:
        """Write the label codes, vocabulary, dictionaries, feature layout, options and bins."""
        label_rows = [
            (label, column, code)
            for column, codes in self.label_codes.items()
            for label, code in codes.items()
        ]
        layout_rows = [
            (
                name,
                slot,
                f.bounds.low,
                f.bounds.high,
                f.bounds.range,
                f.in_public,
                f.in_internet,
            )
            for slot, (name, f) in enumerate(self.layout.items())
        ]
        folder.write_rows("label_codes", label_rows, to_ddl(TABLE_TYPES["label_codes"]))
        folder.write_rows("layout", layout_rows, LAYOUT_SCHEMA)
        folder.write_rows("options", [(self.strict,)], "strict boolean")
        self.vocabulary.save(folder)
        self.dictionaries.save(folder)
        if self.bins:
            self.bins.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> Preparation:
        """Load the preprocessing state written by `save`."""
        layout = {
            row["feature"]: Feature(
                Bounds(row["min_val"], row["max_val"]),
                row["in_public"],
                row["in_internet"],
            )
            for row in folder.read_rows("layout")
        }
        label_codes = build_label_codes(folder.read_rows("label_codes"))
        vocabulary = Vocabulary.load(folder)
        dictionaries = CategoryDictionaries.load(folder)
        strict = folder.read_rows("options")[0]["strict"]
        bins = Bins.load(folder) if folder.has("edges.parquet") else None
        return cls(label_codes, vocabulary, dictionaries, layout, strict, bins)


def _derive_numeric_features(
    loans_df: DataFrame,
    source: str,
    label_codes: LabelCodes,
    strict: bool,
    bins: Bins | None,
) -> DataFrame:
    derived_df = derive_loan_features(loans_df, source, label_codes, strict)
    return (
        bins.assign(derived_df, include_lowest=source == PUBLIC) if bins else derived_df
    )


def _fit_dictionaries(
    public_df: DataFrame,
) -> tuple[CategoryDictionaries, dict[str, float]]:
    """Fit the dictionaries and get the max score of each group feature (up to nine per column)."""
    fitted = CategoryDictionaries.fit(public_df)
    entries_df = checkpointed(fitted.entries)
    score_rows = aggregate(
        entries_df, ["column_name", "group_no"], score="max(score)"
    ).collect()
    max_scores = {f"{row.column_name}_{row.group_no}": row.score for row in score_rows}
    return CategoryDictionaries(entries_df, fitted.columns), max_scores


def _fit_plain_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, Bounds]:
    batches = list(batched(columns, COLUMNS_PER_SCAN))
    scalers = run_for_each_key(
        df.sparkSession, batches, lambda batch: MinMaxScalerModel.fit(df, batch)
    )
    return {
        name: bounds
        for scaler in scalers.values()
        for name, bounds in scaler.bounds.items()
    }


def _collect_training_stats(combined_df: DataFrame) -> Row:
    """Collect the row count per source and whether each dictionary column is constant."""
    count_exprs = {
        source: f"count_if(source = '{source}')" for source in (PUBLIC, INTERNET)
    }
    is_constant_exprs = {
        name: f"count({name}) = count(1) AND min({name}) = max({name})"
        for name in DICTIONARY_COLUMNS
    }
    return aggregate(combined_df, [], **count_exprs, **is_constant_exprs).first()


def _indicator_bounds(
    vocabulary: Vocabulary, column: str, row_count: int
) -> dict[str, Bounds]:
    """Return each one-hot indicator's bounds: [0, 1], or [1, 1] if every row has its value."""
    counts = zip(vocabulary.indicators(column), vocabulary.counts[column].values())
    return {name: Bounds(float(count == row_count), 1.0) for name, count in counts}


def _group_bounds(
    dictionaries: CategoryDictionaries,
    column: str,
    max_scores: dict[str, float],
    is_constant: bool,
) -> dict[str, Bounds]:
    """Return each group feature's bounds. The minimum is 0 unless all rows share one category."""
    maxima = {
        name: max_scores.get(name, 0.0) for name in dictionaries.group_features(column)
    }
    return {
        name: Bounds(high if is_constant else 0.0, high)
        for name, high in maxima.items()
    }
