"""Storage for a lake's single silver table, shared by full runs, merges, streams and backfills.

The layout depends on the last writer: unpartitioned after a full run, bucketed for merges, or
partitioned by month. A job that needs another layout converts the table once. Full runs and
conversions write a new directory before committing it, so a failure leaves the table unchanged.
"""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from salesweave.errors import MissingInputError
from salesweave.functions.dates import month_key
from salesweave.operators.aggregates import union_all
from salesweave.plans.silver.clean import PRECEDENCE
from salesweave.schema import SILVER_COLUMNS, SILVER_SCHEMA
from salesweave.sources import folders
from salesweave.sources.journal import Journal
from salesweave.sources.keyed_table import KeyedTable
from salesweave.sources.lake import Lake
from salesweave.sources.month_folders import MonthFolders
from salesweave.sources.tables import create_small_dataframe
from salesweave.sources.warehouse import Frozen

SILVER_TABLE = "silver/unified_sales"

# Store lineage with each order so later writes can resolve conflicts by precedence.
_LINEAGE_FIELDS = map(StructField, PRECEDENCE, (IntegerType(), LongType(), LongType()))
STORED_SCHEMA = StructType([*SILVER_SCHEMA, *_LINEAGE_FIELDS])
MONTHLY_SCHEMA = StructType([*STORED_SCHEMA, StructField("month", StringType())])

_PLAIN = "plain"
_MERGED = "merged"
_MONTHLY = "monthly"


class _Version(NamedTuple):
    layout: str
    name: str
    turns: dict[str, int] | None = None


def has_silver(lake: Lake) -> bool:
    """Return whether the lake has a silver table."""
    return _current(lake) is not None


def read_silver(lake: Lake) -> DataFrame:
    """Read the stored silver table with its declared schema."""
    return read_silver_with_lineage(lake).select(*SILVER_COLUMNS)


def read_silver_with_lineage(lake: Lake) -> DataFrame:
    """Read the stored silver table, including each order's source feed, file and row number."""
    version = _current(lake)
    if version is None:
        raise MissingInputError(
            f"{SILVER_TABLE} has not been written to the lake at {lake.root}"
        )
    if version.layout == _MERGED:
        return (
            _get_keyed_table(lake, version).read().select(*STORED_SCHEMA.fieldNames())
        )
    if version.layout == _MONTHLY:
        return (
            MonthFolders(lake, version.name, version.turns)
            .read(MONTHLY_SCHEMA)
            .drop("month")
        )
    return lake.read(version.name, STORED_SCHEMA)


def get_publishable_silver(lake: Lake) -> Frozen | DataFrame:
    """Return a zero-copy reference to a full run's output, or a DataFrame for other layouts."""
    version = _current(lake)
    silver_df = read_silver(lake)
    return (
        Frozen.of(lake.path(version.name), silver_df)
        if version.layout == _PLAIN
        else silver_df
    )


def write_silver(lake: Lake, df: DataFrame) -> DataFrame:
    """Overwrite the table and return it. Merges never replace rows written without lineage."""
    version = _new_version(_PLAIN)
    stored_df = lake.write(version.name, _select_stored_columns(df))
    _record(lake, version)
    return stored_df.select(*SILVER_COLUMNS)


def write_silver_by_month(lake: Lake, df: DataFrame) -> None:
    """Overwrite the table, partitioned by month, with one file per task in each partition."""
    version = _new_version(_MONTHLY)
    monthly_df = _select_stored_columns(df).withColumn("month", month_key("order_date"))
    lake.write(
        version.name,
        monthly_df.selectExpr("*", "0 AS turn"),
        partition_by=["month", "turn"],
    )
    names = folders.list_names(lake.spark, lake.path(version.name))
    month_versions = {
        name.removeprefix("month="): 0 for name in names if name.startswith("month=")
    }
    _record(lake, version._replace(turns=month_versions))


def open_partitioned_silver(lake: Lake) -> MonthFolders:
    """Open the month-partitioned table, converting if needed. Read it with ``MONTHLY_SCHEMA``."""
    if not has_silver(lake) or _current(lake).layout != _MONTHLY:
        monthly_df = read_silver_with_lineage(lake).withColumn(
            "month", month_key("order_date")
        )
        write_silver_by_month(lake, monthly_df.hint("rebalance", "month"))
    version = _current(lake)
    return MonthFolders(lake, version.name, version.turns)


def overwrite_month_partitions(lake: Lake, df: DataFrame, months: list[str]) -> None:
    """Atomically overwrite the ``months`` partitions with ``df``, leaving the others untouched."""
    updated = open_partitioned_silver(lake).replaced(
        df.select(*MONTHLY_SCHEMA.fieldNames()), months
    )
    _record(lake, _Version(_MONTHLY, updated.name, updated.turns))


def concatenate_month_partitions(
    lake: Lake, max_files_by_month: dict[str, int]
) -> None:
    """Atomically compact the given month partitions to at most their specified file counts."""
    updated = open_partitioned_silver(lake).concatenated(
        max_files_by_month, MONTHLY_SCHEMA
    )
    _record(lake, _Version(_MONTHLY, updated.name, updated.turns))


def open_keyed_silver(lake: Lake) -> KeyedTable:
    """Open the table for upserts. A row is replaced only by one with higher precedence."""
    current_version = _current(lake)
    if current_version and current_version.layout == _MERGED:
        return _get_keyed_table(lake, current_version)
    table = _get_keyed_table(lake, version := _new_version(_MERGED))
    if current_version:
        table.merge(read_silver_with_lineage(lake), "consolidated")
    else:
        table.create(create_small_dataframe(lake.spark, [], STORED_SCHEMA))
    _record(lake, version)
    return table


def merge_metadata_path(lake: Lake, name: str) -> str:
    """Return a merge metadata path in the current table version, so a full run resets it."""
    open_keyed_silver(lake)
    return f"{_current(lake).name}/{name}"


def _select_stored_columns(df: DataFrame) -> DataFrame:
    if not set(PRECEDENCE) <= set(df.columns):
        df = union_all([df, create_small_dataframe(df.sparkSession, [], STORED_SCHEMA)])
    return df.select(*STORED_SCHEMA.fieldNames())


def _get_keyed_table(lake: Lake, version: _Version) -> KeyedTable:
    return KeyedTable(lake.spark, lake.path(version.name), ["order_id"], PRECEDENCE)


def _new_version(layout: str) -> _Version:
    return _Version(layout, f"{SILVER_TABLE}/{layout}-{uuid4().hex}")


def _current(lake: Lake) -> _Version | None:
    entry = _journal(lake).latest()
    return entry and _Version(**entry)


def _record(lake: Lake, version: _Version) -> None:
    _journal(lake).add(version._asdict())


def _journal(lake: Lake) -> Journal:
    return Journal(lake.spark, lake.path(f"{SILVER_TABLE}/versions"))
