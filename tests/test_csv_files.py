"""Test exporting tables as CSV."""

from creditloom.sources.csv_files import read_csv_table, write_csv_table
from tests.support import collect_values


def test_large_partition_is_split_across_files_without_data_loss(spark, outputs):
    df = spark.range(0, 250_000, 1, 1).selectExpr(
        "id", "concat('a', chr(10), id) AS text"
    )
    write_csv_table(outputs, "table", df)
    intact_df = read_csv_table(outputs, "table").filter(
        "text = concat('a', chr(10), id)"
    )
    rows_per_file_df = intact_df.groupBy("_metadata.file_path").count()
    assert sorted(collect_values(rows_per_file_df, "count")) == [
        50_000,
        100_000,
        100_000,
    ]
