"""Hierarchical language identification: predict the family, then the language within the family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM
for two related languages can therefore focus entirely on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import keyed_uniform
from creditloom.functions.sqltext import case_by_value, literal
from creditloom.llm.arrays import read_uint64_windows, records
from creditloom.llm.texts import TextBuffer, map_texts
from creditloom.operators.frames import collect_bounded

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

FEATURE_BITS = 12
MAX_NGRAM_LENGTH = 4

# Exceeding these limits raises an error. They cap the model, which is sent to every task, at 64 MB.
MAX_LANGUAGES = 1000
MAX_CLASSIFIERS = 4096

MAX_NEWTON_STEPS = 50

# Sigmoid slope: a text exactly on an SVM's margin gets a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of classes, in the order of `combinations(range(classes), 2)`."""

    classes: int
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the largest minimum pairwise margin, and its confidence."""
        margins = np.full((len(features), self.classes, self.classes), np.inf)
        first, second = np.triu_indices(self.classes, 1)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        return min_margins.argmax(axis=1), 1 / (
            1 + np.exp(-CONFIDENCE_SLOPE * min_margins.max(axis=1))
        )


@dataclass(frozen=True)
class LanguageModel:
    """The `languages` of each family, a classifier `between` families, and one `within` each."""

    languages: list[list[str]]
    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and a `score` from 0 to 1, based on the full text.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has
        no languages. Ties between classes are broken by label in code-point order.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = map_texts(
            _pad_text(text), self._classify, "lang_pred string, score double"
        )
        return F.when(has_letter(text), prediction).otherwise(undetermined)

    def _classify(self, texts: TextBuffer) -> pa.Array:
        features = extract_ngram_features(texts)
        family_ids, scores = self.between.decide(features)
        labels = np.empty(len(texts), object)
        for family_id in np.unique(family_ids):
            rows = np.flatnonzero(family_ids == family_id)
            language_ids, confidence = self.within[family_id].decide(features[rows])
            labels[rows] = np.array(self.languages[family_id], object)[language_ids]
            scores[rows] *= confidence
        return records(lang_pred=pa.array(labels, pa.string()), score=scores)


def fit_language_model(
    labelled_df: DataFrame,
    samples_per_class: int = 500,
    families: Mapping[str, Collection[str]] = LANGUAGE_FAMILIES,
    penalty: float = 10.0,
) -> LanguageModel:
    """Train on the rows that have a `lang` label and at least one letter in `text`.

    Each SVM uses at most `samples_per_class` full texts per class, sampled by a hash of the row, so
    the model does not depend on the partitioning. The SVMs are fitted in parallel, one per task.
    `penalty` (the SVM's C parameter) trades off margin violations against the norm of the weights.
    """
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = dict(
        collect_bounded(valid_df.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    sample_df = _sample_per_language(valid_df, counts, samples_per_class)

    family_by_code = {
        code: (family, "") for family, codes in families.items() for code in codes
    }
    labels_by_family: dict[tuple, list[str]] = {}
    for label in sorted(counts):
        labels_by_family.setdefault(family_by_code.get(label, ("", label)), []).append(
            label
        )
    languages = list(labels_by_family.values())
    class_sets = [languages, *([[label] for label in family] for family in languages)]
    between, *within = _fit_one_vs_one_classifiers(
        sample_df, class_sets, samples_per_class, penalty
    )
    return LanguageModel(languages, between, within)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row; see `LanguageModel.predict`.

    Predictions depend only on the text, so identical texts get identical results. Null ids are
    preserved, other columns are ignored, and an empty input returns no rows.
    """
    predictions = docs.select("doc_id", model.predict(F.col("text")).alias("predicted"))
    return predictions.select("doc_id", "predicted.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any known) with score >= `min_score`."""
    allowed_labels = [label for family in model.languages for label in family]
    allowed_labels = allowed_labels if languages is None else list(languages)
    prediction = model.predict(F.col("text")).alias("predicted")
    scored_df = docs.select(F.struct("*").alias("row"), prediction)
    is_accepted = F.col("predicted.lang_pred").isin(allowed_labels) & (
        F.col("predicted.score") >= min_score
    )
    return scored_df.filter(is_accepted).select("row.*")


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


def extract_ngram_features(texts: TextBuffer) -> np.ndarray:
    """Return the L2-normalised square roots of the hashed n-gram counts of each padded text.

    Text is lowercased, and digits and ASCII punctuation are treated as spaces.
    """
    texts = TextBuffer.of(pc.utf8_lower(texts.to_arrow().view(pa.string())))
    is_letter = (texts.data >= 0x80) | (texts.data - ord("a") < 26)
    starts = np.flatnonzero(is_letter[:-1] | is_letter[1:])
    ngrams = read_uint64_windows(
        np.where(is_letter, texts.data, np.uint8(0x20))
    ).astype(np.uint32)[starts]
    row_offsets = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets))
    )
    row_offsets <<= FEATURE_BITS
    counts = np.zeros(len(texts) << FEATURE_BITS)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        buckets = (ngrams & (1 << 8 * length) - 1) * np.uint32(
            0x9E3779B1
        ) >> 32 - FEATURE_BITS
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _pad_text(text: Column) -> Column:
    """Pad the text with spaces so that its n-grams do not cross into adjacent texts in the buffer."""
    return F.concat(
        F.lit(" "), F.make_valid_utf8(text), F.lit(" " * (MAX_NGRAM_LENGTH - 1))
    )


def _sample_per_language(
    df: DataFrame, counts: Mapping[str, int], size: int
) -> DataFrame:
    """Return `features` for the `size` lowest-hash rows per language, with their rank as `draw`."""
    # Pre-filter so that only about twice the required rows are shuffled, however common a language is.
    rates = {label: literal((2 * size + 50) / count) for label, count in counts.items()}
    hashed_df = df.selectExpr(
        "lang", "text", f"{keyed_uniform(0, 'doc_id', 'text')} AS ticket"
    )
    candidates_df = hashed_df.filter(f"ticket < {case_by_value('lang', rates)}")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    features = map_texts(_pad_text(F.col("text")), _pack_features, "binary").alias(
        "features"
    )
    return (
        candidates_df.withColumn("draw", rank)
        .filter(f"draw <= {size}")
        .select("lang", "draw", features)
    )


def _pack_features(texts: TextBuffer) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in extract_ngram_features(texts).astype(np.float16)]
    )


def _fit_one_vs_one_classifiers(
    sample_df: DataFrame,
    class_sets: list[list[list[str]]],
    samples_per_class: int,
    penalty: float,
) -> list[OneVsOneClassifier]:
    """Fit a one-vs-one classifier for each set of classes, where a class is a list of labels."""
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"Expected at most {MAX_CLASSIFIERS:,} machines; group labels into families"
        )
    weights = np.zeros((len(class_pairs), 1 << FEATURE_BITS), np.float32)
    if class_pairs:
        assignments = [
            {
                "duel": pair_id,
                "side": sign,
                "lang": label,
                "quota": samples_per_class // len(labels),
            }
            for pair_id, pair in enumerate(class_pairs)
            for sign, labels in zip((1.0, -1.0), pair)
            for label in labels
        ]
        assignments = sample_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(assignments)
        )
        examples = (
            sample_df.join(assignments, "lang")
            .filter("draw <= greatest(quota, 1)")
            .groupBy("duel")
        )
        weights_df = examples.applyInArrow(
            lambda group: _fit_binary_classifier(penalty, group),
            "duel bigint, weights binary",
        )
        for pair_id, weight_bytes in weights_df.collect():
            weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
    end_offsets = np.cumsum(
        [len(classes) * (len(classes) - 1) // 2 for classes in class_sets]
    )
    return list(
        map(OneVsOneClassifier, map(len, class_sets), np.split(weights, end_offsets))
    )


def _fit_binary_classifier(penalty: float, examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("lang", "ascending"), ("draw", "ascending")])
    features = (
        TextBuffer.of(examples["features"])
        .data.view(np.float16)
        .reshape(len(examples), -1)
    )
    weights = fit_linear_svm(
        features.astype(np.float32), examples["side"].to_numpy(), penalty
    )
    return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights minimising `|w|^2 / 2 + penalty * squared hinge loss`, class-balanced.

    Each Newton step solves for the support vectors (the examples inside the margin), until that set
    stops changing (Chapelle, 2007).
    """
    gram = (features @ features.T).astype(np.float64)
    class_fraction = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    support = np.ones(len(labels), bool)
    for _ in range(MAX_NEWTON_STEPS):
        system = gram[np.ix_(support, support)] + np.diag(
            class_fraction[support] / penalty
        )
        dual = np.zeros(len(labels))
        dual[support] = np.linalg.solve(system, labels[support])
        inside_margin = labels * (gram @ dual) < 1
        if np.array_equal(inside_margin, support):
            break
        support = inside_margin
    return dual.astype(features.dtype) @ features
