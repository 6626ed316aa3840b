"""CSV export and import for lossless tables and the two-column submission file."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.sources.storage import Outputs

COLUMNS_FILE = "_columns.json"
SUBMISSION_SCHEMA = "id bigint, isDefault double"

# Multiline CSV is not splittable, so each file must be small enough for a single task.
MAX_ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(outputs: Outputs, name: str, df: DataFrame) -> None:
    """Publish a table as CSV files with headers, plus a sidecar file holding its schema."""
    with outputs.publish(name) as version:
        writer = df.write.options(
            **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        writer.csv((version / "rows").path)
        version.write_bytes(COLUMNS_FILE, df.schema.json().encode())


def read_csv_table(outputs: Outputs, name: str) -> DataFrame:
    """Read a `write_csv_table` output. Values round-trip, except that empty strings become null."""
    version = outputs.current(name)
    schema = StructType.fromJson(json.loads(version.read_bytes(COLUMNS_FILE)))
    reader = version.spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv((version / "rows").path, multiLine=True, mode="FAILFAST")


def write_submission(outputs: Outputs, scored_df: DataFrame) -> DataFrame:
    """Publish `loan_id` and `score` as CSV with the header `id,isDefault`, and read it back."""
    with outputs.publish("submission") as version:
        submission_df = scored_df.selectExpr("loan_id AS id", "score AS isDefault")
        submission_df.write.csv(version.path, header=True)
    return version.spark.read.csv(version.path, SUBMISSION_SCHEMA, header=True)
