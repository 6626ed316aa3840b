"""Directory access on any Spark-supported file system, and versioned storage for job outputs."""

from __future__ import annotations

import hashlib
import logging
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import takewhile
from pathlib import Path
from typing import Any, NamedTuple, Protocol, Self, TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.session import run_for_each_key, get_shared_dir
from creditloom.sources.commit_log import CommitLog

SUCCESS_MARKER = "_SUCCESS"
MAX_LOGGED_REPORT_ROWS = 100
FINGERPRINT_SCHEMA = "path string, size bigint, modified bigint"

log = logging.getLogger(__name__)


def as_literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileFingerprint(NamedTuple):
    """Path, size and modification time, used to identify a file and detect changes to it."""

    path: str
    size: int
    modified: int


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object store directory, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop(self) -> tuple[Any, Any]:
        path_cls = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return (
            path_cls(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration()),
            path_cls,
        )

    def _locate(self, name: str) -> tuple[Any, Any]:
        fs, path_cls = self._hadoop
        return fs, path_cls((self / name).path)

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file or directory tree."""
        fs, path = self._locate(name)
        return fs.getContentSummary(path).getLength()

    def qualified(self, name: str) -> str:
        """Return the normalized, fully qualified path of `name`."""
        fs, path = self._locate(name)
        return fs.makeQualified(path).toString()

    def stamps(self, *names: str) -> list[FileFingerprint]:
        """Recursively fingerprint the non-empty files that Spark would read at the given paths."""
        return self._listed([as_literal_path((self / name).path) for name in names])

    def matching_stamps(self, pattern: str) -> list[FileFingerprint]:
        """Fingerprint files as `stamps` does, for the paths that match a glob pattern."""
        fs, path = self._locate(pattern)
        return self._listed([(self / pattern).path] if fs.globStatus(path) else [])

    def _listed(self, patterns: list[str]) -> list[FileFingerprint]:
        if not patterns:
            return []
        files_df = self.spark.read.load(
            patterns, "binaryFile", recursiveFileLookup=True
        )
        fingerprints_df = files_df.where("length > 0").selectExpr(
            "path", "length", "unix_millis(modificationTime)"
        )
        return sorted(FileFingerprint(*row) for row in fingerprints_df.collect())

    def matches(self, pattern: str) -> list[list[str]]:
        """Return sorted glob matches, each as its path components relative to this directory."""
        fs, path = self._locate(pattern)
        depth = pattern.count("/") + 1
        statuses = fs.globStatus(path) or []
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        fs, path = self._locate(name)
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_once(self, name: str, content: bytes) -> bool:
        """Atomically create a small file if absent. Only the caller that creates it gets True.

        The content is written to a temporary file, then hard-linked (on local disk) or renamed into
        place. Non-local file systems need an atomic rename that fails if the target exists, as
        HDFS provides.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        fs, target_path = self._locate(name)
        if fs.getUri().getScheme() == "file":
            local_path = Path(fs.makeQualified(target_path).toUri().getPath())
            return _create_via_hard_link(
                local_path.with_name(Path(temp_name).name), local_path, content
            )
        self.write_bytes(temp_name, content)
        _, temp_path = self._locate(temp_name)
        if fs.rename(temp_path, target_path):
            return True
        fs.delete(temp_path, False)
        if not fs.exists(target_path):
            raise OSError(f"Could not create {target_path}")
        return False

    def read_bytes(self, name: str) -> bytes:
        """Read the contents of a small file."""
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> None:
        """Save a few rows of fitted state as one Parquet file, without running a Spark job."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(records, arrow_schema), buffer)
        self.write_bytes(f"{name}.parquet", buffer.getvalue().to_pybytes())

    def read_rows(self, name: str) -> list[dict[str, Any]]:
        """Read the rows saved by `write_rows`, preserving their order."""
        buffer = pa.BufferReader(self.read_bytes(f"{name}.parquet"))
        return pq.ParquetFile(buffer).read().to_pylist()

    def write_frame(self, name: str, df: DataFrame) -> None:
        """Save a DataFrame of any size as Parquet."""
        df.write.parquet((self / f"{name}.parquet").path)

    def read_frame(self, name: str, schema: str | None = None) -> DataFrame:
        """Read `write_frame` or `write_rows` output. Pass `schema` to skip the inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(as_literal_path((self / f"{name}.parquet").path))


def _create_via_hard_link(temp_path: Path, target_path: Path, content: bytes) -> bool:
    """Create a file via a hard link, which, unlike a local rename, fails if the target exists."""
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(content)
    try:
        os.link(temp_path, target_path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True


class Saveable(Protocol):
    """Fitted state that can be saved to an empty directory and loaded from it."""

    def save(self, folder: Folder) -> None: ...

    @classmethod
    def load(cls, folder: Folder) -> Self: ...


State = TypeVar("State", bound=Saveable)


@dataclass(frozen=True)
class Outputs:
    """Versioned store for the named outputs of a job.

    Each write reserves a new directory (`<name>/v000001`, `<name>/v000002` and so on), and the
    latest `CommitLog` entry points to the current version. A rerun therefore replaces an output
    atomically, an interrupted run leaves the last committed version in place, concurrent runs never
    write to the same directory, and no version is ever deleted.

    A store scoped with `based_on` records a hash of its inputs in each commit and ignores versions
    built from other inputs, so a restartable stage is reused only while its inputs are unchanged.
    """

    folder: Folder
    basis: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> Outputs:
        """Open the store in `out_dir`, or in a new directory on shared storage if it is None."""
        if out_dir is None:
            return cls(
                Folder(spark, get_shared_dir(spark)) / f"outputs-{uuid.uuid4().hex}"
            )
        return cls(Folder(spark, str(out_dir)))

    def __truediv__(self, name: str) -> Outputs:
        return replace(self, folder=self.folder / name)

    def based_on(self, *inputs: object) -> Outputs:
        """Return a store scoped to additional inputs: plain values, such as file fingerprints."""
        digest = hashlib.sha256(repr((self.basis, inputs)).encode()).hexdigest()
        return replace(self, basis=digest[:32])

    def after(self, name: str) -> Outputs:
        """Return a store scoped to the current version of the upstream output `name`."""
        return self.based_on(name, self.current(name).name)

    @contextmanager
    def publish(self, name: str) -> Iterator[Folder]:
        """Yield a new version directory for the output `name` and commit it on success."""
        commit_log = CommitLog(self.folder / name)
        version = commit_log.claim()
        yield version
        if not version.has(SUCCESS_MARKER):
            version.create_once(SUCCESS_MARKER, b"")
        commit_log.commit(version, lambda _: self.basis)
        log.info("Published %s", version.path)

    def history(self, name: str) -> list[Folder]:
        """Return the versions committed since the output's inputs last changed, oldest first."""
        return list(self._newest_first(name))[::-1]

    def has(self, name: str) -> bool:
        """Return whether the output has a committed version."""
        return any(self._newest_first(name))

    def current(self, name: str) -> Folder:
        """Return the directory of the output's current version."""
        for version in self._newest_first(name):
            return version
        raise FileNotFoundError(f"No finished output in {(self.folder / name).path}")

    def _newest_first(self, name: str) -> Iterator[Folder]:
        commits = CommitLog(self.folder / name).newest_first()
        matching_commits = takewhile(
            lambda commit: self.basis in (None, commit.note), commits
        )
        return (commit.version for commit in matching_commits)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a Parquet table and read it back, which also truncates its lineage."""
        with self.publish(name) as version:
            df.write.parquet(version.path)
        return self.folder.spark.read.schema(df.schema).parquet(version.path)

    def write_tables(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several tables concurrently."""
        return run_for_each_key(
            self.folder.spark, tables, lambda name: self.write_table(name, tables[name])
        )

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of a published Parquet table."""
        return self.folder.spark.read.parquet(self.current(name).path)

    def table_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Run a restartable stage: read the table if committed, otherwise build and publish it."""
        return (
            self.read_table(name) if self.has(name) else self.write_table(name, build())
        )

    def save(self, name: str, state: State) -> State:
        """Publish fitted state and return it reloaded from storage."""
        with self.publish(name) as version:
            state.save(version)
        return type(state).load(version)

    def state_once(
        self, name: str, state_cls: type[State], fit: Callable[[], State]
    ) -> State:
        """Run a restartable stage: load the state if committed, otherwise fit and publish it."""
        return (
            state_cls.load(self.current(name))
            if self.has(name)
            else self.save(name, fit())
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a summary under `reports/` and log its first rows."""
        report_df = self.write_table(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            for row in report_df.orderBy(report_df.columns[0]).take(
                MAX_LOGGED_REPORT_ROWS
            ):
                log.info("%s: %s", name, row.asDict())
        return report_df
