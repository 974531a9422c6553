"""A commit log that tracks which data directories are visible to readers."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from nightbook.sources.files import StoragePath


class CommitLog:
    """An append-only log of numbered, atomically created commit records.

    Data is written to a new directory first and then referenced by a commit record. Readers only
    follow commit records, so partial writes are never visible and nothing is modified in place.
    Assumes a single writer at a time.
    """

    def __init__(self, root: StoragePath):
        self.root = root

    def _record(self, version: int) -> StoragePath:
        return self.root / "commits" / f"{version}.json"

    def numbers(self) -> list[int]:
        """Return the committed versions in ascending order."""
        file_names = (self.root / "commits").names("*.json")
        return sorted(int(name.removesuffix(".json")) for name in file_names)

    def latest(self) -> int:
        """Return the latest version, or 0 if empty. Versions must be contiguous from 1.

        Uses binary search, because a long-running stream produces too many commit files to list.
        """
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._record(n).exists()
        )

    def read(self, version: int) -> dict[str, Any]:
        return json.loads(self._record(version).read_text())

    def commit(self, version: int, record: dict[str, Any]) -> None:
        self._record(version).publish_text(json.dumps(record))

    def append(self, record: dict[str, Any]) -> None:
        self.commit(self.latest() + 1, record)

    @staticmethod
    def new_folder() -> str:
        """Return a unique data directory path, relative to the root."""
        return f"data/{uuid.uuid4().hex}"
