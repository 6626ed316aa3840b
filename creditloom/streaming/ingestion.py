"""Streaming jobs that ingest and validate CSV data, as out-of-order lines or as whole files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.frames import aggregate, select_columns
from creditloom.session import checkpointed, run_concurrently
from creditloom.sources.csv_lines import (
    HEADER_SCHEMA,
    LINE_COLUMNS,
    LINE_KEYS,
    REJECTED_SCHEMA,
    select_accepted_loans,
    get_accepted_types,
    union_accepted_and_rejected,
    join_headers,
    parse_lines,
    read_headers,
    select_rejected_lines,
)
from creditloom.sources.schemas import LOAN_SOURCES, TABLE_TYPES, to_ddl
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader
from creditloom.sources.text_files import read_numbered_lines
from creditloom.streaming.copies import first_copies
from creditloom.streaming.sinks import (
    BatchTable,
    CompactedTable,
    process_available_batches,
)

_LINE_SCHEMA = to_ddl(TABLE_TYPES["loan_csv_lines"])
_COUNTS_SCHEMA = "file_name string, source string, status string, lines bigint"


class LineSinks:
    """Sinks for validated lines: one typed table per source and a quarantine table."""

    def __init__(self, outputs: Outputs):
        self.accepted = {
            source: BatchTable(
                outputs / "accepted" / source, to_ddl(get_accepted_types(source))
            )
            for source in LOAN_SOURCES
        }
        self.rejected = BatchTable(outputs / "quarantine", REJECTED_SCHEMA)

    def appends(
        self, parsed_df: DataFrame, batch_id: int
    ) -> list[Callable[[], object]]:
        """Return independent callables that append a batch's parsed lines to their sinks."""
        accepted_writes = [
            (table, select_accepted_loans(parsed_df, source))
            for source, table in self.accepted.items()
        ]
        writes = [*accepted_writes, (self.rejected, select_rejected_lines(parsed_df))]
        return [partial(table.append, df, batch_id) for table, df in writes]


class IngestionTables(LineSinks):
    """Output and state tables for the CSV line stream.

    A line cannot be parsed before its file's header arrives. It is buffered until the batch that
    contains the header, and is reported as a 'shape' error while pending.
    """

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self._waiting = CompactedTable(BatchTable(outputs / "waiting", _LINE_SCHEMA))
        self._headers = CompactedTable(BatchTable(outputs / "headers", HEADER_SCHEMA))
        self._counts = BatchTable(outputs / "counts", _COUNTS_SCHEMA)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of new, deduplicated lines. Replaying a batch is idempotent."""
        batch_df = checkpointed(batch_df)
        self._headers.add(read_headers(batch_df), batch_id)
        headers = self._headers.up_to(batch_id)
        new_headers = batch_df.filter("line_no = 1")
        unblocked_df = self._waiting.up_to(batch_id - 1).join(
            new_headers, "file_name", "semi"
        )
        unparsed_df = batch_df.filter("line_no > 1")
        # This check scans only file names, so buffered text is read only when a new header matches.
        if not unblocked_df.isEmpty():
            unparsed_df = unparsed_df.unionByName(unblocked_df)
        lines = join_headers(unparsed_df, headers)
        parsed_df = checkpointed(parse_lines(lines.filter("field_count IS NOT NULL")))
        header_counts = _count_lines(new_headers.selectExpr("*", "'header' AS status"))
        run_concurrently(
            batch_df.sparkSession,
            *self.appends(parsed_df, batch_id),
            lambda: self._counts.append(
                _count_lines(parsed_df).union(header_counts), batch_id
            ),
            lambda: self._waiting.add(
                _select_lines_without_header(lines),
                batch_id,
                lambda df: _select_lines_without_header(join_headers(df, headers)),
            ),
        )

    def waiting(self) -> DataFrame:
        """Return the pending lines whose header has not arrived yet."""
        last_batch_id = self._waiting.last_batch()
        lines = join_headers(
            self._waiting.up_to(last_batch_id), self._headers.up_to(last_batch_id)
        )
        return _select_lines_without_header(lines).selectExpr("*", "'shape' AS status")

    def quarantine(self) -> DataFrame:
        """Return all rejected and pending lines with their text and status."""
        return self.rejected.read().union(self.waiting())

    def file_counts(self) -> DataFrame:
        """Return each file's cumulative data line counts by status."""
        counts = self._counts.read().union(_count_lines(self.waiting()))
        return aggregate(
            counts,
            ["file_name", "source"],
            data_lines="sum(IF(status != 'header', lines, 0))",
            ok_lines="sum(IF(status = 'ok', lines, 0))",
            shape_errors="sum(IF(status = 'shape', lines, 0))",
            type_errors="sum(IF(status = 'type', lines, 0))",
            date_errors="sum(IF(status = 'date', lines, 0))",
        )


def stream_ingest_loan_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append incoming CSV lines to typed tables or the quarantine, and return per-file counts."""
    outputs = Outputs.at(spark, out_dir) / "streamed_ingestion"
    sinks = IngestionTables(outputs)
    lines = TableReader(spark, data_dir).stream("loan_csv_lines")
    process_available_batches(first_copies(lines, LINE_KEYS), outputs, sinks.take)
    return sinks.file_counts()


def load_csv_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load CSV files into typed tables and a quarantine, exactly once per file.

    Files must be in a subdirectory named after their source and be complete when they appear. A
    rerun with the same `out_dir` loads only new files. Returns every data line loaded so far, with
    its status and either its typed values or its `rejected_text`.
    """
    outputs = Outputs.at(spark, out_dir) / "loaded_files"
    sinks = LineSinks(outputs)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = {path for (path,) in files_df.collect()}
        if not paths:
            return
        lines = read_numbered_lines(spark, paths).selectExpr(
            "split_part(path, '/', -1) AS file_name",
            "line_no",
            "split_part(path, '/', -2) AS source",
            "modified AS sent_at",
            "line_text",
        )
        headers = checkpointed(read_headers(lines))
        parsed_df = checkpointed(
            parse_lines(join_headers(lines.filter("line_no > 1"), headers))
        )
        run_concurrently(spark, *sinks.appends(parsed_df, batch_id))

    process_available_batches(
        TableReader(spark, data_dir).stream_source_files(), outputs, process_batch
    )
    accepted_by_source = {
        source: table.read() for source, table in sinks.accepted.items()
    }
    return union_accepted_and_rejected(accepted_by_source, sinks.rejected.read())


def _select_lines_without_header(lines: DataFrame) -> DataFrame:
    return select_columns(lines.filter("field_count IS NULL"), *LINE_COLUMNS)


def _count_lines(lines: DataFrame) -> DataFrame:
    return aggregate(lines, ["file_name", "source", "status"], lines="count(1)")
