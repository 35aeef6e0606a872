"""A month-partitioned table whose partitions can be rewritten without affecting readers."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from salesweave.operators.concurrency import run_concurrently
from salesweave.sources.lake import Lake
from salesweave.sources.tables import create_small_dataframe


class MonthFolders(NamedTuple):
    """A table snapshot. Each ``month`` has two folder slots, and ``turns`` holds the active one."""

    lake: Lake
    name: str
    turns: dict[str, int]

    def folder(self, month: str) -> str:
        """Return the path of a month's active slot."""
        return self.lake.path(self._part(month))

    def read(self, schema: StructType) -> DataFrame:
        """Read all active partitions. Filtering on ``month`` enables partition pruning."""
        if not self.turns:
            return create_small_dataframe(self.lake.spark, [], schema)
        reader = self.lake.spark.read.schema(schema).option(
            "basePath", self.lake.path(self.name)
        )
        return reader.parquet(*map(self.folder, self.turns)).select(
            *schema.fieldNames()
        )

    def replaced(self, df: DataFrame, months: Iterable[str]) -> "MonthFolders":
        """Write ``df``, which must cover exactly the given ``months``, to the inactive slots.

        Returns a new snapshot, which takes effect once the caller commits its ``turns``.
        """
        slot_zero_months = [month for month, slot in self.turns.items() if slot == 0]
        target_slot = col("month").isin(slot_zero_months).cast("int")
        self.lake.write_partitions(
            self.name, df.withColumn("turn", target_slot), ["month", "turn"]
        )
        updated_slots = {month: int(self.turns.get(month) == 0) for month in months}
        return self._replace(turns=self.turns | updated_slots)

    def concatenated(
        self, max_files: dict[str, int], schema: StructType
    ) -> "MonthFolders":
        """Compact each given month into at most ``max_files[month]`` files.

        Like ``replaced``, this writes to the inactive slots and returns a new snapshot. Each month
        runs as a separate job to avoid a shuffle or sort.
        """
        snapshot = self._replace(
            turns=self.turns | {month: 1 - self.turns[month] for month in max_files}
        )

        def compact_month(month: str) -> None:
            month_df = (
                self._replace(turns={month: self.turns[month]})
                .read(schema)
                .drop("month")
            )
            self.lake.write(snapshot._part(month), month_df.coalesce(max_files[month]))

        run_concurrently(self.lake.spark, compact_month, max_files)
        return snapshot

    def _part(self, month: str) -> str:
        return f"{self.name}/month={month}/turn={self.turns[month]}"
