"""Jobs that fit and apply the encodings: one-hot, category dictionaries and quantile bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.binning import (
    BIN_COUNTS,
    EDGES_SCHEMA,
    ONE_HOT_BINS,
    Bins,
    compute_approximate_edges,
    compute_exact_edges,
)
from creditloom.operators.categories import DICTIONARY_COLUMNS, CategoryDictionaries
from creditloom.operators.derivation import (
    encode_labels,
    derive_loan_features,
    parse_issue_date,
)
from creditloom.operators.frames import select_columns, union_tables
from creditloom.operators.one_hot import ONE_HOT_COLUMNS, VOCABULARY_SCHEMA, Vocabulary
from creditloom.operators.sparse_one_hot import WideVocabulary
from creditloom.session import checkpointed
from creditloom.sources.schemas import INTERNET, LOAN_SOURCES, PUBLIC, TRAINING_SOURCES
from creditloom.sources.storage import (
    FINGERPRINT_SCHEMA,
    FileFingerprint,
    Folder,
    Outputs,
)
from creditloom.sources.tables import TableReader

_CATEGORY_STATS_COLUMNS = (
    "column_name",
    "category",
    "loans",
    "defaults",
    "share",
    "score",
)


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the one-hot vocabulary, with each value's index and feature name."""
    store = Outputs.at(spark, out_dir)
    store.save(
        "vocabulary", _fit_vocabulary(_load_encoded_loans(TableReader(spark, data_dir)))
    )
    return store.current("vocabulary").read_frame(
        "vocabulary", VOCABULARY_SCHEMA.format("int")
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all loans with a vocabulary fitted on the two training sources."""
    loans_by_source = _load_encoded_loans(TableReader(spark, data_dir))
    vocabulary = _fit_vocabulary(loans_by_source)
    encoded = union_tables(
        {source: vocabulary.encode(loans) for source, loans in loans_by_source.items()}
    )
    return select_columns(encoded, "source", "loan_id", *ONE_HOT_COLUMNS)


def one_hot_encode_sparse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode postal code, region and title as sparse indices, then decode them.

    The vocabulary is fitted on the two training sources and saved as a table, so it supports any
    cardinality.
    """
    loans = _select_dictionary_columns(TableReader(spark, data_dir))
    store = Outputs.at(spark, out_dir)
    fitted = WideVocabulary.fit(
        loans.filter(f"source IN {TRAINING_SOURCES}"), DICTIONARY_COLUMNS
    )
    vocabulary = store.save("wide_vocabulary", fitted)
    encoded = store.write_table("sparse_one_hot", vocabulary.encode(loans))
    return vocabulary.decode(encoded).selectExpr(
        "source",
        "loan_id",
        f"{vocabulary.width}L AS width",
        "positions",
        *DICTIONARY_COLUMNS,
    )


def category_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the share and default score of every postal code, region and title."""
    dictionaries = _publish_dictionaries(
        TableReader(spark, data_dir), Outputs.at(spark, out_dir)
    )
    return select_columns(dictionaries.entries, *_CATEGORY_STATS_COLUMNS, "share_rank")


def category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each dictionary column's categories into groups of about an eighth of the loans."""
    entries = CategoryDictionaries.fit(TableReader(spark, data_dir).raw(PUBLIC)).entries
    return select_columns(
        entries, "column_name", "category", "loans", "group_no", "group_count"
    )


def category_group_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Target-encode postal code, region and title as score vectors indexed by frequency group."""
    reader = TableReader(spark, data_dir)
    dictionaries = _publish_dictionaries(reader, Outputs.at(spark, out_dir))
    return dictionaries.encode_group_scores(_select_dictionary_columns(reader))


def category_rank_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode postal code, region and title by frequency rank; rare values share a code."""
    reader = TableReader(spark, data_dir)
    dictionaries = _publish_dictionaries(reader, Outputs.at(spark, out_dir))
    return dictionaries.encode_rank_codes(_select_dictionary_columns(reader))


def refresh_category_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the internet loans into the saved dictionaries and compare with the public baseline.

    The list of merged files is published with the dictionaries, so a rerun reads only new files.
    If a merged file was modified or removed, the counts are rebuilt from the public baseline.
    """
    reader = TableReader(spark, data_dir)
    store = _with_public_lineage(reader, Outputs.at(spark, out_dir))
    if not store.has("dictionaries"):
        store.save("dictionaries", CategoryDictionaries.fit(reader.raw(PUBLIC)))
    versions = store.history("dictionaries")
    baseline = next(
        version
        for version in reversed(versions)
        if not _read_merged_file_stamps(version)
    )

    start_version, merged_files, table_path = (
        versions[-1],
        _read_merged_file_stamps(versions[-1]),
        reader.location(INTERNET),
    )
    target_files = {
        *reader.files(INTERNET),
        *(file for file in merged_files if not file.path.startswith(table_path)),
    }
    if target_files != merged_files:
        if not merged_files <= target_files:
            start_version, merged_files = baseline, set()
        dictionaries = CategoryDictionaries.load(start_version)
        if new_files := sorted(target_files - merged_files):
            dictionaries = dictionaries.merged_with(reader.raw(INTERNET, new_files))
        with store.publish("dictionaries") as version:
            dictionaries.save(version)
            version.write_rows("merged_files", target_files, FINGERPRINT_SCHEMA)

    before = CategoryDictionaries.load(baseline).entries
    after = CategoryDictionaries.load(store.current("dictionaries")).entries
    baseline_stats = before.selectExpr(
        "column_name", "category", "loans AS old_loans", "score AS old_score"
    )
    outcome = """CASE WHEN old_loans IS NULL THEN 'inserted'
                      WHEN loans > old_loans THEN 'updated' ELSE 'kept' END"""
    joined = after.join(baseline_stats, ["column_name", "category"], "left")
    return joined.selectExpr(
        *_CATEGORY_STATS_COLUMNS, "old_score", f"{outcome} AS outcome"
    )


def quantile_bin_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save exact equal-frequency edges for grade, year, housing and first credit month."""
    store = Outputs.at(spark, out_dir)
    store.save("bins", _fit_bins(TableReader(spark, data_dir)))
    return store.current("bins").read_frame("edges", EDGES_SCHEMA)


def quantile_bin_edges_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save approximate equal-frequency edges for the internet loans using sketches."""
    edges = checkpointed(
        compute_approximate_edges(
            derive_loan_features(TableReader(spark, data_dir).raw(INTERNET), INTERNET)
        )
    )
    Outputs.at(spark, out_dir).save("internet_bins", Bins.from_edges(edges))
    return edges


def assign_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all loans to equal-frequency bins fitted on the public loans."""
    reader = TableReader(spark, data_dir)
    bins = _fit_bins(reader)
    binned = reader.stacked(
        each=lambda loans, source: bins.assign(
            derive_loan_features(loans, source), source == PUBLIC
        )
    )
    return select_columns(
        binned, "source", "loan_id", *(f"{column}_bin" for column in BIN_COUNTS)
    )


def one_hot_encode_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all loans and one-hot encode the bins, except the grade bin, which is ordinal."""
    binned = assign_quantile_bins(spark, data_dir)
    training = binned.filter(f"source IN {TRAINING_SOURCES}")
    return Vocabulary.fit(training, ONE_HOT_BINS).encode(binned)


def _load_encoded_loans(reader: TableReader) -> dict[str, DataFrame]:
    label_codes = reader.label_codes()
    return {
        source: encode_labels(parse_issue_date(reader.raw(source), source), label_codes)
        for source in LOAN_SOURCES
    }


def _fit_vocabulary(loans_by_source: dict[str, DataFrame]) -> Vocabulary:
    return Vocabulary.fit(
        union_tables({source: loans_by_source[source] for source in TRAINING_SOURCES})
    )


def _with_public_lineage(reader: TableReader, store: Outputs) -> Outputs:
    return store.based_on(reader.files(PUBLIC)) if reader.has(PUBLIC) else store


def _publish_dictionaries(reader: TableReader, store: Outputs) -> CategoryDictionaries:
    dictionaries = CategoryDictionaries.fit(reader.raw(PUBLIC))
    return _with_public_lineage(reader, store).save("dictionaries", dictionaries)


def _select_dictionary_columns(reader: TableReader) -> DataFrame:
    return reader.stacked(
        each=lambda loans, _: select_columns(loans, "loan_id", *DICTIONARY_COLUMNS)
    )


def _read_merged_file_stamps(version: Folder) -> set[FileFingerprint]:
    rows = (
        version.read_rows("merged_files") if version.has("merged_files.parquet") else []
    )
    return {FileFingerprint(**row) for row in rows}


def _fit_bins(reader: TableReader) -> Bins:
    return Bins.from_edges(
        compute_exact_edges(derive_loan_features(reader.raw(PUBLIC), PUBLIC))
    )
