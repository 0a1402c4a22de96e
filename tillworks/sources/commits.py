"""Commit log for a small, versioned JSON document with atomic updates.

Concurrent writes are reliably rejected only on file systems where rename never overwrites, such as
HDFS. On object stores and local disks, the caller must ensure there is one writer at a time.
"""

import json

from tillworks.sources.files import FileSystem


class CommitLog:
    """Sequentially numbered versions of a document, stored in `<folder>/_commits`."""

    def __init__(self, fs: FileSystem, folder: str):
        self._files = fs
        self._folder = f"{folder}/_commits"
        self._version = 0

    def latest(self) -> dict | None:
        """Return the latest document, or None if the log is empty. Raise if it is unreadable."""
        # Versions are contiguous, so exponential search finds the latest in a few existence checks.
        version, step = self._version, 1
        while step:
            if self._files.exists(self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._version = version
        return (
            json.loads(self._files.read_text(self._path(version))) if version else None
        )

    def add(self, document: dict) -> None:
        """Commit the version after the last one seen. Fail if another writer already has."""
        self._files.publish_text(self._path(self._version + 1), json.dumps(document))
        self._version += 1

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
