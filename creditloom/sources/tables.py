"""Readers for the input tables in a data directory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from creditloom.functions.sqltext import literal, quoted
from creditloom.operators.frames import collect_bounded, nans_as_nulls, union_tables
from creditloom.session import WIDE_TABLE_SETTINGS, apply_defaults
from creditloom.sources.schemas import KNOWN_LABELS, LOAN_SOURCES, TABLE_TYPES, to_ddl
from creditloom.sources.storage import FileFingerprint, Folder, as_literal_path

LabelCodes = dict[str, dict[str, int]]

MAX_LABEL_CODES = 2_000
REPARTITION_THRESHOLD_BYTES_PER_CORE = 4 << 20
TARGET_PARTITION_BYTES = 256 << 10
STREAM_BATCH_BYTES_PER_CORE = 256 << 20


class TableReader:
    """Reader for tables stored as `<name>.parquet` or `<name>.csv`, each a file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_defaults(spark, WIDE_TABLE_SETTINGS)
        self.spark = spark
        self.folder = Folder(spark, str(data_dir))

    def _find(self, name: str) -> str | None:
        return next(filter(self.folder.has, (f"{name}.parquet", f"{name}.csv")), None)

    def _stored_name(self, name: str) -> str:
        if (file_name := self._find(name)) is None:
            raise FileNotFoundError(
                f"Neither {name}.parquet nor {name}.csv in {self.folder.path}"
            )
        return file_name

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return self._find(name) is not None

    def location(self, name: str) -> str:
        """Return the fully qualified path of a table's file or directory."""
        return self.folder.qualified(self._stored_name(name))

    def files(self, *names: str) -> list[FileFingerprint]:
        """Fingerprint the files of the given tables to detect changes, skipping missing tables."""
        return self.folder.stamps(*filter(None, map(self._find, names)))

    def raw(
        self, name: str, files: Iterable[FileFingerprint] | None = None
    ) -> DataFrame:
        """Read a raw table, or specific `files` in its format, using its declared schema."""
        types = TABLE_TYPES[name]
        file_name = self._stored_name(name)
        paths = [(self.folder / file_name).path]
        if files is not None:
            paths = [as_literal_path(fingerprint.path) for fingerprint in files]
        if file_name.endswith(".parquet"):
            return self.spark.read.schema(to_ddl(types)).parquet(*paths)
        raw_df = self.spark.read.csv(paths, header=True, escape='"')
        return raw_df.selectExpr(
            *(_cast_csv_field(*column) for column in types.items())
        )

    def loans(self, source: str) -> DataFrame:
        """Read a loan table, replacing NaN values with null."""
        return nans_as_nulls(self.raw(source))

    def spread_loans(self, source: str) -> DataFrame:
        """Return `loans`, repartitioned if needed for expensive per-row processing.

        A table too small to give each core a file split is repartitioned across the cores. Larger
        tables keep their partitioning, so this never shuffles more than a few megabytes per core.
        """
        loans_df = self.loans(source)
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = self.folder.size_of(self._find(source))
        if (
            not TARGET_PARTITION_BYTES
            < size_bytes
            < num_cores * REPARTITION_THRESHOLD_BYTES_PER_CORE
        ):
            return loans_df
        # Hash partition by key to avoid the sort Spark runs before round-robin partitioning.
        return loans_df.repartition(
            min(num_cores, math.ceil(size_bytes / TARGET_PARTITION_BYTES)), "loan_id"
        )

    def stacked(
        self,
        sources: Iterable[str] = LOAN_SOURCES,
        each: Callable[[DataFrame, str], DataFrame] = lambda loans_df, source: loans_df,
    ) -> DataFrame:
        """Apply `each(loans_df, source)` to each loan table, then union with a `source` column."""
        return union_tables(
            {source: each(self.loans(source), source) for source in sources}
        )

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a file stream, with micro-batches sized to the cluster."""
        # A plain path would have to be a directory; a glob can also match a single file.
        pattern = (self.folder / f"{name}.{{parquet}}").path
        return nans_as_nulls(
            self._stream_reader().schema(to_ddl(TABLE_TYPES[name])).parquet(pattern)
        )

    def stream_source_files(self) -> DataFrame:
        """Stream the `path` of each file arriving in a subdirectory named after a loan source."""
        pattern = (self.folder / f"{{{','.join(LOAN_SOURCES)}}}" / "*").path
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self._stream_reader().load(pattern, "binaryFile", schema).select("path")

    def _stream_reader(self) -> DataStreamReader:
        batch_bytes = (
            self.spark.sparkContext.defaultParallelism * STREAM_BATCH_BYTES_PER_CORE
        )
        # The default maxFileAge would skip late-arriving files over a week older than the newest.
        return self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )

    def label_codes(self) -> LabelCodes:
        """Return label encodings by column, from the `label_codes` table or built-in defaults."""
        if not self.has("label_codes"):
            return {
                column: {label: code for code, label in enumerate(labels)}
                for column, labels in KNOWN_LABELS.items()
            }
        return build_label_codes(
            collect_bounded(self.raw("label_codes"), MAX_LABEL_CODES, "labels")
        )


def build_label_codes(rows: Iterable) -> LabelCodes:
    """Build a label-to-code mapping for each column from rows with the `label_codes` schema."""
    codes: LabelCodes = {}
    for row in sorted(rows, key=lambda row: (row["column_name"], row["code"])):
        codes.setdefault(row["column_name"], {})[row["label_text"]] = row["code"]
    return codes


def _cast_csv_field(column: str, dtype: str) -> str:
    """Return SQL that casts a CSV field to its declared type and fails on a malformed number."""
    field = quoted(column)
    # Exports often write integers as '3.0' when the column contains nulls.
    value_expr = (
        f"regexp_replace({field}, '[.]0*$', '')"
        if dtype in ("int", "bigint")
        else field
    )
    error_suffix = literal(
        f" is no {dtype} for {column}; load_csv_folder would quarantine its line"
    )
    error_expr = f"IF({field} != 'NaN', raise_error({field} || {error_suffix}), NULL)"
    return f"coalesce(try_cast({value_expr} AS {dtype}), {error_expr}) AS {field}"
