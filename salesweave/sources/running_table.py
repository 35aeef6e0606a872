"""Persisted aggregates with exactly-once incremental updates."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from salesweave.errors import MissingInputError
from salesweave.sources import folders
from salesweave.sources.lake import Lake
from salesweave.sources.month_folders import MonthFolders
from salesweave.sources.scratch import stage

CombineFn = Callable[[DataFrame], DataFrame]


class IncrementalAggregateTable:
    """A double-buffered aggregate table whose current version alternates between two directories.

    An update reads one directory, writes the other, and then creates a commit marker. Until the
    marker exists, readers and restarted jobs see the previous version, so a batch is never applied
    twice or partially.
    """

    def __init__(self, lake: Lake, name: str) -> None:
        self.lake = lake
        self.name = name
        self._markers = lake.path(f"{name}/applied")

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self._updates()
        if not version:
            raise MissingInputError(
                f"no batch has been applied to {self.lake.path(self.name)}"
            )
        return self._read(version)

    def add(self, df: DataFrame, batch_id: str, combine_fn: CombineFn) -> None:
        """Merge ``df`` into the aggregate, unless ``batch_id`` has already been applied.

        ``combine_fn`` receives the union of the existing rows and ``df``, and must return the same
        columns and types as ``df``.
        """
        marker_path = f"{self._markers}/{batch_id}"
        if not folders.exists(self.lake.spark, marker_path):
            self._write_next(self._updates(), df, combine_fn)
            folders.write_note(self.lake.spark, marker_path)

    def _read(self, version: int) -> DataFrame:
        return self.lake.read(self._version(version))

    def _write_next(self, version: int, df: DataFrame, combine_fn: CombineFn) -> None:
        if version:
            df = self.lake.read(self._version(version), df.schema).unionByName(df)
        self.lake.write(self._version(version + 1), combine_fn(df))

    def _updates(self) -> int:
        return folders.get_content_summary(self.lake.spark, self._markers).files

    def _version(self, version: int) -> str:
        return f"{self.name}/{'odd' if version % 2 else 'even'}"


class MonthlyAggregateTable(IncrementalAggregateTable):
    """An aggregate partitioned by ``month``. A batch reads and writes only the affected months."""

    def last_months(self) -> list[str]:
        """Return the months changed by the most recent batch."""
        return self._state(self._updates())["changed"]

    def _read(self, version: int) -> DataFrame:
        return self._folders(version).read(
            StructType.fromJson(self._state(version)["schema"])
        )

    def _write_next(self, version: int, df: DataFrame, combine_fn: CombineFn) -> None:
        df, partitions = stage(df), self._folders(version)
        months = [row.month for row in df.select("month").distinct().collect()]
        existing_df = partitions.read(df.schema).filter(col("month").isin(months))
        combined_df = combine_fn(existing_df.unionByName(df)).hint("rebalance", "month")
        month_versions = partitions.replaced(combined_df, months).turns
        state = {
            "schema": df.schema.jsonValue(),
            "turns": month_versions,
            "changed": months,
        }
        folders.write_note(self.lake.spark, self._note(version + 1), json.dumps(state))

    def _folders(self, version: int) -> MonthFolders:
        month_versions = self._state(version)["turns"] if version else {}
        return MonthFolders(self.lake, f"{self.name}/months", month_versions)

    def _state(self, version: int) -> dict:
        return json.loads(folders.read_marker(self.lake.spark, self._note(version)))

    def _note(self, version: int) -> str:
        return self.lake.path(self._version(version))
