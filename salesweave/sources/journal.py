"""Commit log that records which data folders are active. Appending an entry commits a change."""

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession

from salesweave.sources import folders


class Journal:
    """Append-only log of numbered JSON files. Empty entries from interrupted writes are ignored."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def latest(self) -> dict | None:
        """Return the latest complete entry, or None if there is none."""
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[dict]:
        """Yield complete entries from newest to oldest."""
        for version in range(self._count(), 0, -1):
            if text := folders.read_marker(self.spark, self._path(version)):
                yield json.loads(text)

    def add(self, entry: dict) -> None:
        """Append ``entry`` to the log."""
        folders.write_note(self.spark, self._path(self._count() + 1), json.dumps(entry))

    def _count(self) -> int:
        return folders.get_content_summary(self.spark, self.folder).files

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:06}"
