"""Corpus pipeline: language filtering, near-deduplication, pseudonymisation, mixing, tokenisation.

Each stage writes Parquet that the next stage reads, so losing an executor recomputes at most part
of one stage, and every intermediate corpus can be inspected. Every stage handles texts of any
length without truncation, drops columns outside `DOCUMENT_COLUMNS`, and returns no rows for empty
input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.jobs import SOURCE_WEIGHTS, get_pseudonym_key, read_table
from creditloom.llm.language_id import (
    fit_language_model,
    has_letter,
    filter_by_language,
)
from creditloom.llm.minhash import SimilarityConfig, drop_near_duplicates
from creditloom.llm.mixing import round_robin_weights, mix_sources
from creditloom.llm.pseudonyms import pseudonymise
from creditloom.llm.unigram import encode_with_dedup, load_pieces
from creditloom.operators.frames import select_columns, with_expressions
from creditloom.sources.storage import Folder, Outputs

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no language learnt from `lang`.

    If there is no labelled text to train on, every text containing a letter is kept. The score
    threshold is inclusive, and duplicate rows are either all kept or all dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return _select_document_columns(docs).filter(has_letter(F.col("text")))
    return filter_by_language(_select_document_columns(docs), model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the first document.

    The threshold is inclusive. Null texts and texts without words are kept, and duplicate rows are
    reduced to one.
    """
    return drop_near_duplicates(
        _select_document_columns(docs), SimilarityConfig(shingle_words=5, percent=80)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and update `n_chars` to match.

    No rows are dropped, null and empty texts are unchanged, and duplicate rows get the same
    pseudonyms.
    """
    pseudonymised_df = pseudonymise(docs, get_pseudonym_key(spark))
    n_chars_expr = "IF(size(findings) > 0, length(text), n_chars)"
    return _select_document_columns(
        with_expressions(pseudonymised_df, {"n_chars": n_chars_expr})
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to round-robin source weights of 1, 2, 3.

    Null is treated as its own source. Null texts and texts without words are dropped. Duplicate
    rows count as one document, and ties are broken by a hash of the id.
    """
    return mix_sources(
        _select_document_columns(docs), round_robin_weights(SOURCE_WEIGHTS)
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids: null for a null text, no tokens for an empty text.

    Duplicate rows, such as those created by upsampling, are distinguished by a 1-based `copy_no`.
    """
    return encode_with_dedup(docs, load_pieces())


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each),
    ("pii_pseudonyms", replace_personal_data),
    ("source_mix", mix_to_weights),
    ("sentencepiece_tokens", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to `out_dir`.

    A rerun with the same documents, key and `out_dir` resumes after the last completed stage.
    Columns outside `DOCUMENT_COLUMNS` are dropped, and empty input returns no rows. If `out_dir` is
    set, the session must be configured with its own pseudonym key.
    """
    input_stamps = Folder(spark, str(sf_dir)).stamps("documents.parquet")
    store = Outputs.at(spark, out_dir).based_on(
        input_stamps, get_pseudonym_key(spark, out_dir)
    )
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.table_once(name, partial(stage, spark, docs, sf_dir))
        store = store.after(name)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return select_columns(docs, *DOCUMENT_COLUMNS)
