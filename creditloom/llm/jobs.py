"""Jobs that run each corpus operator on a full table in a data folder, with production settings."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.conversations import repair_conversations, explode_repaired_turns
from creditloom.llm.embedding_dedup import similar_vectors
from creditloom.llm.importance import HashedNgrams, ImportanceModel, resample
from creditloom.llm.language_id import fit_language_model, identify_languages
from creditloom.llm.license_scan import read_templates, scan_licenses
from creditloom.llm.license_texts import TEMPLATES
from creditloom.llm.minhash import SimilarityConfig, near_duplicates
from creditloom.llm.mixing import round_robin_weights, plan_mix
from creditloom.llm.pivot_index import PivotIndex, quantise_embeddings
from creditloom.llm.pseudonyms import pseudonymise
from creditloom.llm.quality import evaluate_quality
from creditloom.llm.sharding import shuffle_into_shards
from creditloom.llm.substring_dedup import remove_duplicate_substrings
from creditloom.llm.unigram import encode_documents, load_pieces
from creditloom.sources.storage import Folder
from creditloom.sources.tables import (
    REPARTITION_THRESHOLD_BYTES_PER_CORE,
    TARGET_PARTITION_BYTES,
)

HELD_OUT_FILTER = "crc32(cast(doc_id AS string)) % 4 <=> 2"
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 40

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.creditloom.pseudonyms.secret"
DRY_RUN_KEY = "a public key for trial runs"

log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to give each core a file split."""
    folder = Folder(spark, str(data_dir))
    df = spark.read.parquet((folder / f"{name}.parquet").path)
    size_bytes = folder.size_of(f"{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if (
        not TARGET_PARTITION_BYTES
        < size_bytes
        < cores * REPARTITION_THRESHOLD_BYTES_PER_CORE
    ):
        return df
    return df.repartition(min(cores, math.ceil(size_bytes / TARGET_PARTITION_BYTES)))


def get_pseudonym_key(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return the session's pseudonym key. Only a dry run (no `out_dir`) may use the public default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key and out_dir is not None:
        raise ValueError(
            f"Set {PSEUDONYM_KEY_SETTING} before publishing pseudonyms in {out_dir}"
        )
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or DRY_RUN_KEY


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT ({HELD_OUT_FILTER})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT_FILTER} AS held_out", "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str, texts_dir: str = "") -> DataFrame:
    """Detect common licence notices in every document, with their coverage and spans.

    `texts_dir` is an optional folder of full licence texts, named `<licence>.txt`, to match as well.
    """
    extra_templates = read_templates(Folder(spark, texts_dir)) if texts_dir else []
    return scan_licenses(read_table(spark, data_dir), [*TEMPLATES, *extra_templates])


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.95 and keep the first of each cluster."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def pii_pseudonyms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the PII in every document with format-preserving pseudonyms.

    If `out_dir` is given, as on the command line, the session must configure its own key.
    """
    pseudonymised = pseudonymise(
        read_table(spark, data_dir), get_pseudonym_key(spark, out_dir)
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(findings)) AS n_replaced", "findings"
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as piece ids and check that they decode to the original text."""
    return encode_documents(read_table(spark, data_dir), load_pieces())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, symbol and repetition metrics for every document and flag those to keep."""
    return evaluate_quality(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with round-robin source weights 1, 2, 3."""
    plan = plan_mix(read_table(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards of equal row count and return each one's shard and slot."""
    text_bytes = "coalesce(cast(text AS binary), X'')"
    docs = Folder(spark, str(data_dir)).read_frame("documents").select("doc_id", "text")
    return shuffle_into_shards(docs, NUM_SHARDS, is_stored=True).selectExpr(
        "doc_id",
        f"length({text_bytes}) + 16L AS size",
        f"crc32({text_bytes}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in an earlier document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word-bigram Jaccard similarity >= 80% and keep the first per cluster."""
    return near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make every conversation alternate between user and assistant, using minimum-cost edits."""
    return explode_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantised inner product."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"), steps=256)
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by how well their words match the benchmark's distribution and sample 10%."""
    docs = read_table(spark, data_dir)
    target = read_table(spark, data_dir, "benchmark")
    model = ImportanceModel.fit(docs, target, HashedNgrams(longest=1, buckets=10_000))
    return resample(docs, model, percent=10, min_words=20, seed=2024)
