"""Commit log that orders the versions of an output across concurrent writers.

A writer first reserves a version directory and writes its data there. It then makes the version
current by appending the next log entry. Claims and entries are both numbered files that only one
writer can create. Their numbers are contiguous, so the latest is found with a few existence checks
instead of listing a directory that grows with the output's history.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TYPE_CHECKING, Any, NamedTuple

if TYPE_CHECKING:
    from creditloom.sources.storage import Folder

_CLAIM_PATH_FORMAT = "_log/{:06d}.claim"
_ENTRY_PATH_FORMAT = "_log/{:06d}.json"


class Commit(NamedTuple):
    """A log entry: its 1-based `number`, `version` directory and writer metadata (`note`)."""

    number: int
    version: Folder
    note: Any


@dataclass(frozen=True)
class CommitLog:
    """Commit log for the output stored in `folder`."""

    folder: Folder

    def claim(self) -> Folder:
        """Reserve a new version for this writer. Readers ignore it until it is committed."""
        number = self._count(_CLAIM_PATH_FORMAT) + 1
        while not self.folder.create_once(_CLAIM_PATH_FORMAT.format(number), b""):
            number += 1
        return self.folder / f"v{number:06d}"

    def commit(
        self, version: Folder, build_metadata: Callable[[Commit | None], Any]
    ) -> Commit:
        """Make a version current, using optimistic concurrency control.

        `build_metadata` takes the previous commit and returns JSON-serializable metadata. On a
        write conflict, it is called again with the other writer's commit. It may raise to abort,
        which leaves the log unchanged.
        """
        while True:
            previous = self.latest()
            commit = Commit(
                previous.number + 1 if previous else 1,
                version,
                build_metadata(previous),
            )
            entry = json.dumps({"version": version.name, "note": commit.note})
            if self.folder.create_once(
                _ENTRY_PATH_FORMAT.format(commit.number), entry.encode()
            ):
                return commit

    def read(self, number: int) -> Commit:
        """Read the commit with the given number."""
        entry = json.loads(self.folder.read_bytes(_ENTRY_PATH_FORMAT.format(number)))
        return Commit(number, self.folder / entry["version"], entry["note"])

    def newest_first(self) -> Iterator[Commit]:
        """Lazily iterate over all commits, from newest to oldest."""
        return map(self.read, range(self._count(_ENTRY_PATH_FORMAT), 0, -1))

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        return next(self.newest_first(), None)

    def _count(self, path_format: str) -> int:
        def is_unused(number: int) -> bool:
            return not self.folder.has(path_format.format(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )
