"""Jobs that load CSV deliveries with inferred schemas and report schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sqltext import array_of
from creditloom.operators.frames import union_tables
from creditloom.session import checkpointed, run_concurrently, run_for_each_key
from creditloom.sources.csv_records import read_numbered_records
from creditloom.sources.inference import (
    COLUMNS_SCHEMA,
    INFERRED_TYPES,
    ParsedCsvFiles,
    InferredColumn,
    detect_schema_drift,
    merge_source_schemas,
)
from creditloom.sources.schemas import LOAN_SOURCES, TABLE_TYPES
from creditloom.sources.storage import Folder, Outputs
from creditloom.sources.tables import TableReader

OUTPUT_PREFIX = "undeclared"

_DECLARED_SCHEMAS = {source: TABLE_TYPES[source] for source in LOAN_SOURCES}
_ARRAY_COLUMN_TYPES = dict(zip(("integers", "doubles", "texts"), INFERRED_TYPES))


def report_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types and compare them with its source's declared schema.

    Resent lines are deduplicated. Lines that do not match their header cannot be used for type
    inference and are skipped, as are files without a readable header.
    """
    lines_df = (
        TableReader(spark, data_dir).raw("loan_csv_lines").drop("sent_at").distinct()
    )
    return detect_schema_drift(ParsedCsvFiles.of(lines_df).profile(), _DECLARED_SCHEMAS)


def load_csv_with_inferred_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV files with arbitrary columns into one table per source, inferring the schema.

    Each subfolder is a source, whose table has the union of its files' columns. Quoted fields may
    contain line breaks. The tables, their column lists, the quarantined records and a schema drift
    report are published together. Returns each loaded record's values in `integers`, `doubles` and
    `texts` arrays, ordered by column name.
    """
    paths = [
        file_stamp.path
        for file_stamp in Folder(spark, str(data_dir)).matching_stamps("[^_.]*/*")
    ]
    records_df = read_numbered_records(spark, paths).selectExpr(
        "split_part(path, '/', -2) AS source",
        "split_part(path, '/', -1) AS file_name",
        "line_no",
        "line_text",
    )
    parsed_files = ParsedCsvFiles.of(records_df).stored()
    profile_df = checkpointed(parsed_files.profile())
    schemas = merge_source_schemas(profile_df)
    outputs = Outputs.at(spark, out_dir)
    with outputs.publish(OUTPUT_PREFIX) as version:

        def write_source(source: str) -> None:
            folder = version / "sources" / source
            folder.write_frame("rows", parsed_files.typed(source, schemas[source]))
            folder.write_rows("columns", schemas[source], COLUMNS_SCHEMA)

        run_concurrently(
            spark,
            lambda: run_for_each_key(spark, schemas, write_source),
            lambda: version.write_frame("quarantine", parsed_files.rejected()),
            lambda: version.write_frame(
                "drift", detect_schema_drift(profile_df, _DECLARED_SCHEMAS)
            ),
        )
    if not schemas:
        array_fields = ", ".join(
            f"{name} array<{data_type}>"
            for name, data_type in _ARRAY_COLUMN_TYPES.items()
        )
        return spark.createDataFrame(
            [], f"source string, file_name string, {array_fields}"
        )
    return union_tables(
        {
            source: _group_values_by_type(*read_loaded_source(outputs, source))
            for source in schemas
        }
    )


def read_loaded_source(
    outputs: Outputs, source: str
) -> tuple[DataFrame, list[InferredColumn]]:
    """Read a source's typed table and columns, as published by `load_csv_with_inferred_schema`."""
    folder = outputs.current(OUTPUT_PREFIX) / "sources" / source
    return folder.read_frame("rows"), [
        InferredColumn(**row) for row in folder.read_rows("columns")
    ]


def _group_values_by_type(df: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    types_by_alias = {
        f"value_{index}": column.kind for index, column in enumerate(columns)
    }
    array_exprs = (
        f"{array_of((alias for alias in types_by_alias if types_by_alias[alias] == data_type), data_type)} AS {name}"
        for name, data_type in _ARRAY_COLUMN_TYPES.items()
    )
    return df.toDF("file_name", "line_no", *types_by_alias).selectExpr(
        "file_name", *array_exprs
    )
