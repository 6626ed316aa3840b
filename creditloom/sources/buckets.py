"""A merge-on-read table whose upsert cost scales with the changes, regardless of key distribution.

Base rows are stored in hash buckets, sorted by key. Changes are written as separate deltas and
merged on read: unchanged buckets are plain scans, and in the others a Bloom filter on the delta
keys lets unaffected rows skip the shuffle. A key lookup reads only the matching buckets, so
downstream stages can consume changes without a full table scan.

Two kinds of compaction bound read amplification. Size-tiered compaction combines deltas of similar
size, so their number grows logarithmically with their row count. Once deltas exceed a set fraction
of the table, they are compacted into the buckets with the highest ratio of pending rows. Both kinds
have bounded write amplification. Buckets split as the table grows (linear hashing, Litwin 1980),
without moving rows in any other bucket.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.sqltext import quoted
from creditloom.operators.frames import aggregate, align_to_schema, select_columns
from creditloom.operators.lookup import ID_BYTES
from creditloom.operators.membership import BloomFilter, StoredKeySet
from creditloom.sources.commit_log import Commit, CommitLog
from creditloom.sources.storage import Folder

BUCKET_ROWS = 2_000_000

# Number of deltas that triggers compaction of a tier; also the size ratio between tiers.
DELTAS_PER_TIER = 4

# Compact deltas into the buckets once the ratio of pending rows to base rows exceeds this.
MAX_PENDING_RATIO = 0.25

# Maximum number of lookup ids to push down to Parquet, which skips pages that contain none of them.
PUSHED_IDS = 256

log = logging.getLogger(__name__)


class Bucket(NamedTuple):
    """A manifest entry: the version that stores a bucket (None if empty) and its row count."""

    holder: str | None = None
    rows: int = 0


@dataclass(frozen=True)
class Snapshot:
    """Table metadata as of one commit.

    Attributes:
        manifest: Version that stores the bucket manifest.
        settled: Number of base rows in the buckets.
        deltas: Row count of each delta, by version.
        delivered: Number of rows upserted by this commit.
        followed: For a derived table, the number of the last source commit processed.
        restored: For a rollback, the number of the commit it restored.
    """

    manifest: str | None = None
    settled: int = 0
    deltas: dict[str, int] = field(default_factory=dict)
    delivered: int = 0
    followed: int = 0
    restored: int = 0

    @classmethod
    def at(cls, commit: Commit | None) -> Snapshot:
        return cls(**commit.note) if commit else cls()

    @property
    def pending(self) -> int:
        return sum(self.deltas.values())


class _CommitConflictError(Exception):
    """A concurrent writer has already replaced the state that this commit was based on."""


@dataclass(frozen=True)
class BucketedTable:
    """A hash-bucketed table stored in `folder`, with `keys` as its primary key.

    `resolve` deduplicates rows to one per key. Its result must not depend on row order, duplicates
    or whether some rows were already resolved, so that any number of jobs can merge concurrently.
    Files are immutable, so the versions returned by `live_versions` must be retained.
    """

    folder: Folder
    keys: Sequence[str]
    schema: str
    resolve: Callable[[DataFrame], DataFrame]

    @classmethod
    def derived(cls, folder: Folder, keys: Sequence[str], schema: str) -> BucketedTable:
        """Define a derived table that keeps each key's latest row by a trailing source `commit_no`."""

        def get_latest_records(df: DataFrame) -> DataFrame:
            return aggregate(df, keys, newest="max_by(struct(*), commit_no)").select(
                "newest.*"
            )

        return cls(folder, keys, f"{schema}, commit_no int", get_latest_records)

    @property
    def commits(self) -> CommitLog:
        """The commit log that records the table's snapshots."""
        return CommitLog(self.folder)

    def snapshot(self, commit_no: int | None = None) -> Snapshot:
        """Return the current snapshot, or the snapshot as of `commit_no`."""
        commits = self.commits
        return Snapshot.at(
            commits.latest() if commit_no is None else commits.read(commit_no)
        )

    def buckets(self, snapshot: Snapshot) -> list[Bucket]:
        """Return a snapshot's buckets in index order."""
        if snapshot.manifest is None:
            return [Bucket()]
        return [
            Bucket(**row)
            for row in (self.folder / snapshot.manifest).read_rows("manifest")
        ]

    def live_versions(self, since: int | None = None) -> set[str]:
        """Return the versions referenced by the current snapshot.

        With `since`, include those needed to read any commit from that one on, or their `changes`.
        """
        versions = set()
        latest_commit = self.commits.latest()
        for commit in (
            self._history(since or latest_commit.number, latest_commit.number)
            if latest_commit
            else ()
        ):
            snapshot = Snapshot.at(commit)
            versions |= {
                snapshot.manifest,
                *snapshot.deltas,
                *(bucket.holder for bucket in self.buckets(snapshot)),
            }
        return versions - {None}

    def read(self, commit_no: int | None = None) -> DataFrame:
        """Read the current rows, or those as of `commit_no`. Later commits do not affect the result."""
        snapshot = self.snapshot(commit_no)
        buckets = self.buckets(snapshot)
        pending_df = self._pending(snapshot.deltas)
        dirty_indices = (
            self._buckets_of(pending_df, len(buckets)) if snapshot.deltas else set()
        )
        unchanged_df = self._settled(buckets, set(range(len(buckets))) - dirty_indices)
        merged_df = self._merged(
            self._settled(buckets, dirty_indices), pending_df, snapshot.pending
        )
        return unchanged_df.union(merged_df)

    def find(self, keys_df: DataFrame, commit_no: int | None = None) -> DataFrame:
        """Look up the rows for a materialised table of keys, in one scan of only their buckets.

        Duplicate keys are allowed. Keys that are unknown or contain a null match nothing.
        """
        snapshot = self.snapshot(commit_no)
        buckets = self.buckets(snapshot)
        pending_df = self._pending(snapshot.deltas)
        # Hashes depend on the data type, so cast the lookup keys to the table's key types.
        lookup_keys = StoredKeySet.of(
            align_to_schema(
                keys_df, dict(select_columns(pending_df, *self.keys).dtypes)
            )
        )
        matched_df, _ = lookup_keys.split(
            self._near(buckets, lookup_keys).union(pending_df)
        )
        return self.resolve(matched_df)

    def changes(self, after: int, up_to: int) -> DataFrame:
        """Return the rows as of commit `up_to` whose keys were upserted since commit `after`.

        Returns all rows if `after` is 0. Keys whose upserts were rolled back also count as changed.
        A downstream stage that tracks its last processed commit needs only this and `removed`.
        """
        return self._delivered(after, up_to, as_of=up_to)

    def replaced(self, after: int, up_to: int) -> DataFrame:
        """Return the pre-images, as of commit `after`, of the rows in `changes` and `removed`."""
        return self._delivered(after, up_to, as_of=after) if after else self._scan([])

    def removed(self, after: int, up_to: int) -> DataFrame:
        """Return the keys present at commit `after` that rollbacks have deleted by commit `up_to`."""
        if not after or not any(
            Snapshot.at(commit).restored for commit in self._history(after, up_to)
        ):
            return select_columns(self._scan([]), *self.keys)
        previous_df = self.replaced(after, up_to)
        current_df = self.changes(after, up_to)
        return select_columns(previous_df, *self.keys).subtract(
            select_columns(current_df, *self.keys)
        )

    def create(self, rows: DataFrame) -> None:
        """Initialise the table from rows with unique keys. Does nothing if a manifest exists."""
        if self.snapshot().manifest is None:
            buckets = [Bucket()] * max(math.ceil(rows.count() / BUCKET_ROWS), 1)
            version = self.commits.claim()
            self._commit(
                version, Snapshot(), settled=self._write_buckets(version, rows, buckets)
            )

    def merge(self, updates_df: DataFrame, upkeep: bool = True) -> None:
        """Upsert rows as a delta. If `upkeep` is false, defer compaction to a later `keep_up` call."""
        version = self.commits.claim()
        if row_count := self._write_delta(version, updates_df):
            self._commit(version, Snapshot(), delta_rows=row_count)
        if upkeep:
            self.keep_up()

    def roll_back(
        self, after: int, up_to: int, keeping: DataFrame | None = None
    ) -> None:
        """Atomically roll back the commits in (`after`, `up_to`] and upsert the rows in `keeping`.

        The rollback is a new commit that writes only those rows. It fails if the table's rows have
        changed since `up_to`, as those changes would be silently lost.
        """
        if not 1 <= after <= up_to:
            raise ValueError(f"Expected a commit from 1 to {up_to}, not {after}")
        target_snapshot = self.snapshot(after)
        version = self.commits.claim()
        row_count = 0 if keeping is None else self._write_delta(version, keeping)
        deltas = target_snapshot.deltas | (
            {version.name: row_count} if row_count else {}
        )

        def build_rollback_snapshot(latest_commit: Commit) -> dict:
            newer_snapshots = map(
                self.snapshot, range(up_to + 1, latest_commit.number + 1)
            )
            if any(
                snapshot.delivered or snapshot.restored for snapshot in newer_snapshots
            ):
                raise RuntimeError(
                    f"{self.folder.path} has changed since commit {up_to}"
                )
            return asdict(
                replace(
                    target_snapshot, deltas=deltas, delivered=row_count, restored=after
                )
            )

        self.commits.commit(version, build_rollback_snapshot)
        self.keep_up()

    def follow(
        self, source: BucketedTable, derive_changes: Callable[[int, int], DataFrame]
    ) -> None:
        """Upsert `derive_changes(after, up_to)` for the unprocessed commits of `source`.

        The rows and the source commit number are committed atomically, so each change is applied
        exactly once even if runs fail or overlap, and `derive_changes` may read this table's rows.
        """
        latest_commit = source.commits.latest()
        while (
            latest_commit
            and (processed_commit_no := self.snapshot().followed) < latest_commit.number
        ):
            version = self.commits.claim()
            row_count = self._write_delta(
                version, derive_changes(processed_commit_no, latest_commit.number)
            )
            self._commit(
                version,
                Snapshot(followed=processed_commit_no),
                delta_rows=row_count,
                followed=latest_commit.number,
            )
        self.keep_up()

    def keep_up(self) -> None:
        """Run any bucket and delta compactions that are due."""
        while (
            snapshot := self.snapshot()
        ).pending > MAX_PENDING_RATIO * snapshot.settled:
            self.compact(share=0.5)
        while tier := _select_deltas_to_compact(self.snapshot().deltas):
            version = self.commits.claim()
            row_count = self._write_delta(version, self._pending(tier))
            self._commit(version, Snapshot(deltas=tier), delta_rows=row_count)

    def compact(self, share: float = 1.0) -> None:
        """Compact at least the fraction `share` of pending rows, splitting buckets as needed."""
        snapshot = self.snapshot()
        if not snapshot.deltas:
            return
        buckets = self.buckets(snapshot)
        pending_df = self._placed(self._pending(snapshot.deltas), len(buckets))
        num_buckets = max(
            math.ceil((snapshot.settled + snapshot.pending) / BUCKET_ROWS), len(buckets)
        )
        rewrite_indices = _select_buckets_to_compact(
            buckets, dict(pending_df.groupBy("bucket").count().collect()), share
        )
        rewrite_indices |= {
            get_bucket_index(new_index, len(buckets))
            for new_index in range(len(buckets), num_buckets)
        }

        indices_df = self.folder.spark.createDataFrame(
            pa.table({"bucket": sorted(rewrite_indices)})
        )
        split_dfs = StoredKeySet(
            indices_df, len(rewrite_indices), len(rewrite_indices) * ID_BYTES
        ).split(pending_df)
        selected_df, remaining_df = (df.drop("bucket") for df in split_dfs)
        merged_df = self._merged(
            self._settled(buckets, rewrite_indices), selected_df, snapshot.pending
        )
        retained_buckets = [
            Bucket() if i in rewrite_indices or i >= len(buckets) else buckets[i]
            for i in range(num_buckets)
        ]
        version = self.commits.claim()
        base_count = self._write_buckets(version, merged_df, retained_buckets)
        remaining_count = (
            self._write_delta(version, remaining_df)
            if len(rewrite_indices) < len(buckets)
            else 0
        )
        self._commit(version, snapshot, remaining_count, base_count)

    def _delivered(self, after: int, up_to: int, as_of: int) -> DataFrame:
        *later_commits, oldest_commit = self._history(after, up_to) if after else [None]
        if Snapshot.at(oldest_commit).manifest is None:
            return self.read(as_of)
        upsert_versions = (
            commit.version.name
            for commit in later_commits
            if Snapshot.at(commit).delivered
        )
        return self.find(self._pending(upsert_versions), as_of)

    def _history(self, after: int, up_to: int) -> Iterator[Commit]:
        """Yield commits from `up_to` back to `after`, or to an older commit restored by a rollback."""
        while up_to > after:
            yield (commit := self.commits.read(up_to))
            up_to = up_to - 1
            after = min(after, Snapshot.at(commit).restored or after)
        yield self.commits.read(after)

    def _merged(
        self, settled: DataFrame, pending_df: DataFrame, max_pending_rows: int
    ) -> DataFrame:
        if not max_pending_rows:
            return settled
        bloom_filter = BloomFilter(
            select_columns(pending_df, *self.keys), max_pending_rows
        )
        candidates_df, unchanged_df = bloom_filter.screen(settled)
        return unchanged_df.unionByName(
            self.resolve(candidates_df.unionByName(pending_df))
        )

    def _settled(self, buckets: Sequence[Bucket], numbers: Iterable[int]) -> DataFrame:
        non_empty_indices = (index for index in sorted(numbers) if buckets[index].rows)
        return self._scan(
            [
                f"{buckets[index].holder}/rows/bucket={index}"
                for index in non_empty_indices
            ]
        )

    def _near(self, buckets: Sequence[Bucket], lookup_keys: StoredKeySet) -> DataFrame:
        """Scan the base rows in the keys' buckets, with predicate pushdown for a few integer ids."""
        key_column, key_type = lookup_keys.keys.dtypes[0]
        if lookup_keys.count > PUSHED_IDS or key_type not in ("int", "bigint"):
            return self._settled(
                buckets, self._buckets_of(lookup_keys.keys, len(buckets))
            )
        # Any id falls in some page's range in every bucket, so filter each bucket by its own ids.
        # Use ORed equalities, as a long IN list would be pushed down only as a min/max range.
        bucketed_keys_df = self._placed(lookup_keys.keys.dropna(), len(buckets))
        candidates_df = self._scan([])
        ids_by_bucket_df = aggregate(
            bucketed_keys_df, ["bucket"], ids=f"collect_set({quoted(key_column)})"
        )
        for index, ids in ids_by_bucket_df.collect():
            predicate = " OR ".join(f"{quoted(key_column)} = {value}" for value in ids)
            candidates_df = candidates_df.union(
                self._settled(buckets, [index]).filter(predicate)
            )
        return candidates_df

    def _pending(self, versions: Iterable[str]) -> DataFrame:
        return self._scan([f"{version}/delta" for version in versions])

    def _scan(self, names: Collection[str]) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / name).path for name in names]
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*paths)

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Add a `bucket` column from each row's key hash, matching `get_bucket_index`."""
        modulus = 1 << buckets.bit_length()
        index_expr = f"pmod(xxhash64({', '.join(map(quoted, self.keys))}), {modulus})"
        return rows.selectExpr(
            "*",
            f"{index_expr} - IF({index_expr} < {buckets}, 0, {modulus // 2}) AS bucket",
        )

    def _buckets_of(self, rows: DataFrame, buckets: int) -> set[int]:
        if buckets == 1:
            return {0}
        bucketed_df = self._placed(select_columns(rows, *self.keys), buckets)
        return {index for (index,) in bucketed_df.select("bucket").distinct().collect()}

    def _write_delta(self, version: Folder, rows: DataFrame) -> int:
        self.resolve(rows).write.parquet((version / "delta").path)
        return self._pending([version.name]).count()

    def _write_buckets(
        self, version: Folder, rows: DataFrame, others: list[Bucket]
    ) -> int:
        """Write bucketed rows and a manifest that includes `others`; return the total row count."""
        path = (version / "rows").path
        bucketed_df = self._placed(rows, len(others))
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        sorted_df.write.parquet(path, partitionBy="bucket")
        written_df = self.folder.spark.read.schema(bucketed_df.schema).parquet(path)
        manifest = list(others)
        for index, row_count in written_df.groupBy("bucket").count().collect():
            manifest[index] = Bucket(version.name, row_count)
        version.write_rows("manifest", manifest, "holder string, rows bigint")
        return sum(bucket.rows for bucket in manifest)

    def _commit(
        self,
        version: Folder,
        read_snapshot: Snapshot,
        delta_rows: int = 0,
        settled: int | None = None,
        followed: int | None = None,
    ) -> None:
        """Commit `version`, replacing `read_snapshot`'s deltas and, if `settled` is set, its buckets."""

        def build_next_snapshot(latest_commit: Commit | None) -> dict:
            current = Snapshot.at(latest_commit)
            is_stale = (
                settled is not None and current.manifest != read_snapshot.manifest
            )
            is_duplicate = (
                followed is not None and current.followed != read_snapshot.followed
            )
            if (
                is_stale
                or is_duplicate
                or not read_snapshot.deltas.keys() <= current.deltas.keys()
            ):
                raise _CommitConflictError
            deltas = {
                name: row_count
                for name, row_count in current.deltas.items()
                if name not in read_snapshot.deltas
            }
            deltas |= {version.name: delta_rows} if delta_rows else {}
            base_fields = (
                (current.manifest, current.settled)
                if settled is None
                else (version.name, settled)
            )
            upserted_count = 0 if read_snapshot.deltas else delta_rows
            return asdict(
                Snapshot(
                    *base_fields, deltas, upserted_count, followed or current.followed
                )
            )

        try:
            self.commits.commit(version, build_next_snapshot)
        except _CommitConflictError:
            log.info(
                "Another job has done the work of %s, which stays unused", version.path
            )


def get_bucket_index(key_hash: int, buckets: int) -> int:
    """Map a hash to a bucket by its low bits, using one bit fewer if that bucket does not exist yet."""
    modulus = 1 << buckets.bit_length()
    return (
        key_hash % modulus
        if key_hash % modulus < buckets
        else key_hash % (modulus // 2)
    )


def _select_buckets_to_compact(
    buckets: Sequence[Bucket], pending_counts: Mapping[int, int], share: float
) -> set[int]:
    """Select buckets covering `share` of the pending rows, lowest write amplification first."""
    selected_indices = set()
    rows_needed = share * sum(pending_counts.values())
    for index in sorted(
        pending_counts, key=lambda i: (buckets[i].rows / pending_counts[i], i)
    ):
        if rows_needed <= 0:
            break
        selected_indices.add(index)
        rows_needed -= pending_counts[index]
    return selected_indices


def _select_deltas_to_compact(deltas: Mapping[str, int]) -> dict[str, int]:
    """Return the smallest size tier with enough deltas to compact, or an empty dict."""
    sorted_deltas = sorted(deltas.items(), key=lambda delta: delta[1])
    tiers = groupby(
        sorted_deltas, lambda delta: int(math.log(delta[1], DELTAS_PER_TIER))
    )
    full_tiers = (
        tier
        for _, tier_deltas in tiers
        if len(tier := dict(tier_deltas)) >= DELTAS_PER_TIER
    )
    return next(full_tiers, {})
