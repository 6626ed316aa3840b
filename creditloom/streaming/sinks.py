"""Streaming query runner and table sinks with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.operators.frames import aggregate
from creditloom.session import apply_defaults
from creditloom.sources.storage import SUCCESS_MARKER, Outputs

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SNAPSHOT_EVERY = 16


def process_available_batches(
    stream: DataFrame,
    outputs: Outputs,
    on_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Run `on_batch` on all data that has arrived since the stream's checkpoint, then stop.

    After an interruption, Spark replays the uncommitted batch with the same rows and batch id.
    """
    apply_defaults(stream.sparkSession, STATE_STORE_SETTINGS)
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=(outputs.folder / "checkpoint").path
    ).awaitTermination()


@dataclass(frozen=True)
class BatchTable:
    """A table with one output per micro-batch, so a replayed batch overwrites its own rows."""

    outputs: Outputs
    schema: StructType | str

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch's rows and return them as read back from storage."""
        return self.outputs.write_table(f"batch-{batch_id:09d}", rows)

    def batches(self, ids: Sequence[int] | None = None) -> dict[int, str]:
        """Return the path of each committed batch by ascending id, listing only `ids` if given."""
        patterns = ["*"] if ids is None else [f"{batch_id:09d}" for batch_id in ids]
        table_dir = self.outputs.folder
        return {
            int(batch_dir.removeprefix("batch-")): (
                table_dir / batch_dir / version
            ).path
            for pattern in patterns
            for batch_dir, version, _ in table_dir.matches(
                f"batch-{pattern}/v*/{SUCCESS_MARKER}"
            )
        }

    def read(self, ids: Sequence[int] | None = None) -> DataFrame:
        """Read all committed batches, or only those with the given ids."""
        spark = self.outputs.folder.spark
        paths = self.batches(ids).values()
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class CompactedTable:
    """A periodically compacted table that subsequent batches can read.

    Each batch writes only its delta, except that every `SNAPSHOT_EVERY`-th writes a full snapshot.
    A read therefore opens at most that many directories, however long the stream has been running.
    """

    parts: BatchTable

    def add(
        self,
        rows: DataFrame,
        batch_id: int,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Write a batch's rows. On snapshot batches, `compact` selects the rows to retain."""
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            rows = compact(rows.unionByName(self.up_to(batch_id - 1))).hint("rebalance")
        self.parts.append(rows, batch_id)

    def up_to(self, batch_id: int) -> DataFrame:
        """Read the table as of the given batch, inclusive."""
        return self.parts.read(
            range(max(batch_id - batch_id % SNAPSHOT_EVERY, 0), batch_id + 1)
        )

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or 0 if there is none."""
        return max(self.parts.batches(), default=0)


class UpsertTable:
    """A merge-on-read table: batches write changed rows, and reads return the latest per key."""

    def __init__(self, outputs: Outputs, schema: StructType, keys: Sequence[str]):
        versioned_schema = StructType(list(schema)).add("batch_id", "long")
        self._changes = CompactedTable(BatchTable(outputs, versioned_schema))
        self._columns, self._keys = schema.names, keys

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a batch's inserted and updated rows, versioned by batch id."""
        versioned_df = updates_df.selectExpr("*", f"{batch_id}L AS batch_id")
        self._changes.add(versioned_df, batch_id, self._newest)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        last_batch_id = self._changes.last_batch()
        df = self._changes.up_to(last_batch_id)
        return (self._newest(df) if last_batch_id % SNAPSHOT_EVERY else df).select(
            *self._columns
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return aggregate(rows, self._keys, newest="max_by(struct(*), batch_id)").select(
            "newest.*"
        )


def materialize_aggregate(
    agg_df: DataFrame, keys: Sequence[str], outputs: Outputs
) -> DataFrame:
    """Upsert a streaming aggregate's updates into its table and return the current result."""
    table = UpsertTable(outputs / "table", agg_df.schema, keys)
    process_available_batches(agg_df, outputs, table.upsert, mode="update")
    return table.read()
