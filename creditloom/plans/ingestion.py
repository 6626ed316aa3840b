"""Jobs that ingest loans from CSV deliveries and export them as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.frames import aggregate, select_columns, union_tables
from creditloom.operators.membership import StoredKeySet
from creditloom.operators.upsert import (
    VERSION_TYPES,
    to_delivered_rows,
    to_stored_rows,
    newest_loans,
)
from creditloom.session import checkpointed, run_concurrently
from creditloom.sources.buckets import BucketedTable
from creditloom.sources.csv_files import read_csv_table, write_csv_table
from creditloom.sources.csv_lines import (
    LINE_KEYS,
    QUARANTINE,
    REJECTED_SCHEMA,
    REJECTED_TYPES,
    ROUTED_TYPES,
    get_accepted_types,
    select_rejected_lines,
    route_lines,
    validate_lines,
)
from creditloom.sources.schemas import (
    LOAN_SOURCES,
    LOAN_TYPES,
    PUBLIC,
    TABLE_TYPES,
    to_ddl,
)
from creditloom.sources.storage import FINGERPRINT_SCHEMA, FileFingerprint, Outputs
from creditloom.sources.tables import TableReader

CSV_LINES_TABLE = "loan_csv_lines"

# The initial load of the public table, before any deliveries are merged.
FIRST_COMMIT = 1

_MERGED_FILES = "merged_files"


def ingest_loan_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming CSV lines and route them to a typed table per source or to quarantine.

    All four tables are written in one pass as partitions of `ingested`, so they update atomically.
    Returns one row per data line, with its status and, if valid, its typed values.
    """
    routed_df = route_lines(
        validate_lines(TableReader(spark, data_dir).raw(CSV_LINES_TABLE))
    )
    outputs = Outputs.at(spark, out_dir)
    with outputs.publish("ingested") as version:
        routed_df.write.parquet(version.path, partitionBy="destination")
    return select_columns(
        _read_ingested_lines(outputs), *LINE_KEYS, "source", "status", *LOAN_TYPES
    )


def read_ingested_table(outputs: Outputs, destination: str) -> DataFrame:
    """Read a source's accepted loans or the 'quarantine' table, scanning only that partition."""
    columns = (
        REJECTED_TYPES if destination == QUARANTINE else get_accepted_types(destination)
    )
    return select_columns(
        _read_ingested_lines(outputs).filter(f"destination = '{destination}'"), *columns
    )


def merge_loan_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid incoming public loans into a stored copy of the public table.

    Rejected lines are quarantined. A rerun validates only deliveries with new lines and writes them
    to both tables as deltas, so its cost is roughly proportional to the lines processed. Returns
    the stored loans, each with its `outcome` and source file name.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs.at(spark, out_dir) / "merged"
    loan_store = get_loan_store(outputs)
    files = tables.files(CSV_LINES_TABLE)

    def create_table_if_missing() -> None:
        if loan_store.snapshot().manifest is None:
            loan_store.create(to_stored_rows(tables.loans(PUBLIC)))

    _, validated_df = run_concurrently(
        spark,
        create_table_if_missing,
        lambda: _validate_unmerged_lines(tables, outputs, files),
    )
    if validated_df is not None:
        run_concurrently(
            spark,
            lambda: loan_store.merge(_select_valid_loans(validated_df)),
            lambda: get_quarantine_store(outputs).merge(
                select_rejected_lines(validated_df)
            ),
        )
        # The merges are idempotent, so if a run fails before this point the next one retries safely.
        with outputs.publish(_MERGED_FILES) as version:
            version.write_rows("files", files, FINGERPRINT_SCHEMA)
    return select_columns(
        loan_store.read(), *TABLE_TYPES[PUBLIC], "outcome", "file_name"
    )


def withdraw_faulty_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rejected_pct: float = 3,
) -> DataFrame:
    """Roll back all merged rows from deliveries whose rejection rate exceeds `max_rejected_pct`.

    Even the valid lines of such a file cannot be trusted. Each affected loan reverts to its latest
    remaining version, or is deleted if it has none. The rollback is a single commit that downstream
    stages consume like any delivery. Unlike a merge, this job validates all delivered lines.

    The files are reported as `faulty_deliveries`. A file that receives new lines is merged again, so
    rerun this job after such merges. Returns the stored loans as `merge_loan_deliveries` does.
    """
    outputs = Outputs.at(spark, out_dir)
    loan_store = refresh_merged_loans(outputs, data_dir)
    latest_commit = loan_store.commits.latest().number
    lines_df = (
        TableReader(spark, data_dir).raw(CSV_LINES_TABLE).filter(f"source = '{PUBLIC}'")
    )
    validated_df = checkpointed(validate_lines(lines_df))
    file_stats_df = aggregate(
        validated_df,
        ["file_name"],
        lines="count(1)",
        rejected="count_if(status != 'ok')",
    )
    exceeds_threshold = f"100 * rejected > {max_rejected_pct} * lines"
    faulty_files_df = outputs.report(
        "faulty_deliveries", file_stats_df.filter(exceeds_threshold)
    )
    faulty_file_names = StoredKeySet.of(faulty_files_df.select("file_name"))

    affected_loans_df, _ = faulty_file_names.split(loan_store.read(latest_commit))
    if not affected_loans_df.isEmpty():
        _, trusted_lines_df = faulty_file_names.split(validated_df)
        loan_store.roll_back(
            FIRST_COMMIT, latest_commit, keeping=_select_valid_loans(trusted_lines_df)
        )
    return select_columns(
        loan_store.read(), *TABLE_TYPES[PUBLIC], "outcome", "file_name"
    )


def refresh_merged_loans(outputs: Outputs, data_dir: str) -> BucketedTable:
    """Merge pending deliveries with `merge_loan_deliveries` and return the loan store."""
    merge_loan_deliveries(outputs.folder.spark, data_dir, outputs.folder.path)
    return get_loan_store(outputs / "merged")


def get_loan_store(outputs: Outputs) -> BucketedTable:
    """Return the public loan table that deliveries are merged into."""
    schema = to_ddl({**TABLE_TYPES[PUBLIC], **VERSION_TYPES, "outcome": "string"})
    return BucketedTable(outputs.folder / PUBLIC, ["loan_id"], schema, newest_loans)


def get_quarantine_store(outputs: Outputs) -> BucketedTable:
    """Return the table of rejected lines from all merged deliveries."""

    def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
        # A line received before its header is revalidated once the header arrives; prefer that status.
        deduplicated_df = aggregate(
            lines_df, LINE_KEYS, line="max_by(struct(*), status != 'shape')"
        )
        return deduplicated_df.select("line.*")

    return BucketedTable(
        outputs.folder / QUARANTINE, LINE_KEYS, REJECTED_SCHEMA, deduplicate_lines
    )


def cache_stacked_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the union of all loan tables as CSV, and read it back as a consumer would."""
    tables = TableReader(spark, data_dir)
    outputs = Outputs.at(spark, out_dir)
    all_loans_df = union_tables(
        {source: tables.spread_loans(source) for source in LOAN_SOURCES}
    )
    write_csv_table(
        outputs, "stacked_loans", select_columns(all_loans_df, "source", *LOAN_TYPES)
    )
    return read_csv_table(outputs, "stacked_loans")


def _select_valid_loans(validated_df: DataFrame) -> DataFrame:
    return to_delivered_rows(
        select_columns(
            validated_df.filter("status = 'ok'"), *TABLE_TYPES[PUBLIC], *VERSION_TYPES
        )
    )


def _validate_unmerged_lines(
    tables: TableReader, outputs: Outputs, files: list[FileFingerprint]
) -> DataFrame | None:
    """Validate the public loan lines in new data files, or return None if no files are new."""
    fingerprint_rows = (
        outputs.current(_MERGED_FILES).read_rows("files")
        if outputs.has(_MERGED_FILES)
        else []
    )
    processed_files = {FileFingerprint(**row) for row in fingerprint_rows}.intersection(
        files
    )
    if len(processed_files) == len(files):
        return None
    lines_df = tables.raw(CSV_LINES_TABLE, set(files) - processed_files).filter(
        f"source = '{PUBLIC}'"
    )
    if processed_files:
        # A delivery's header may arrive before or after its data lines. Checking for earlier lines
        # only needs the delivery names from the processed files.
        delivery_names = StoredKeySet.of(
            checkpointed(lines_df.select("file_name").distinct())
        )
        earlier_lines_df, _ = delivery_names.split(
            tables.raw(CSV_LINES_TABLE, processed_files).filter(f"source = '{PUBLIC}'")
        )
        if not earlier_lines_df.isEmpty():
            lines_df = lines_df.union(earlier_lines_df)
    return checkpointed(validate_lines(lines_df))


def _read_ingested_lines(outputs: Outputs) -> DataFrame:
    reader = outputs.folder.spark.read.schema(to_ddl(ROUTED_TYPES))
    return reader.parquet(outputs.current("ingested").path)
