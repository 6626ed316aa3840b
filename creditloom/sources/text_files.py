"""Read text files with line numbers, regardless of how many input splits each file has."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.operators.frames import aggregate
from creditloom.operators.lookup import lookup_join
from creditloom.session import checkpointed
from creditloom.sources.storage import as_literal_path

_SPLIT_BYTES = 64


def read_numbered_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return each line's `path`, file `modified` time, 1-based `line_no` and `line_text`.

    Line numbers are derived from per-split counts, so only the counts need to be shuffled. A
    byte-order mark at the start of a file is stripped, and a trailing carriage return is moved to
    the `ending` column.
    """
    raw_df = spark.read.text(list(map(as_literal_path, paths)), lineSep="\n")
    lines = checkpointed(
        raw_df.selectExpr(
            "struct(_metadata.file_path AS path, _metadata.file_block_start AS start) AS split",
            "_metadata.file_modification_time AS modified",
            "monotonically_increasing_id() AS serial",
            "value",
        )
    )
    split_stats = aggregate(lines, ["split"], lines="count(1)", last="max(serial)")
    running_count = F.sum("lines").over(
        Window.partitionBy("split.path").orderBy("split.start")
    )
    offsets = checkpointed(
        split_stats.select("split", (running_count - F.col("last")).alias("shift"))
    )
    lookup_bytes = offsets.selectExpr(
        f"sum(octet_length(split.path) + {_SPLIT_BYTES})"
    ).first()[0]
    numbered_df = lookup_join(lines, offsets, "split", lookup_bytes or 0).selectExpr(
        "url_decode(replace(split.path, '+', '%2B')) AS path",
        "modified",
        "serial + shift AS line_no",
        r"IF(endswith(value, '\r'), '\r', '') AS ending",
        "IF(ending = '', value, left(value, length(value) - 1)) AS unended",
        r"substr(unended, 1 + int(line_no = 1 AND startswith(value, '\ufeff'))) AS line_text",
    )
    return numbered_df.drop("unended")
