"""Incremental ingestion: checkpoint processed raw files so each run reads only new ones."""

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesweave.feeds import MERGED_FEEDS
from salesweave.operators.aggregates import union_all
from salesweave.sources import folders
from salesweave.sources.lake import Lake
from salesweave.sources.tables import RawFeeds, read_table, table_path

_FILE_SCHEMA = (
    "table string, file_path string, file_size long, file_modification_time timestamp"
)


class IncrementalLoad(NamedTuple):
    """A named batch holding each table's rows from files that no earlier load included."""

    name: str
    tables: dict[str, DataFrame]

    @property
    def feeds(self) -> RawFeeds:
        """The tables listed by ``feed_table_names``, keyed by feed."""
        return dict(zip(MERGED_FEEDS, self.tables.values(), strict=True))


def feed_table_names(kind: str = "sales") -> list[str]:
    """Return both feeds' table names for loaded records (``sales``) or raw files (``files``)."""
    return [f"{feed.name}_{kind}" for feed in MERGED_FEEDS]


def iter_pending_loads(
    lake: Lake, checkpoint: str, data_dir: str, tables: list[str]
) -> Iterator[IncrementalLoad]:
    """Yield loads of ``tables`` not yet committed to ``checkpoint``. The first may be empty.

    A load's file manifest is written before it is yielded, and the load is committed when the next
    one is requested. An interrupted run therefore replays the same load under the same name before
    picking up newer files. Files are identified by path, size and modification time. A rewritten
    file is reprocessed in full, so consumers must be idempotent.
    """
    spark = lake.spark
    source_dfs = {table: read_table(spark, data_dir, table) for table in tables}
    load_id, is_new = (
        folders.get_content_summary(spark, lake.path(f"{checkpoint}/taken")).files,
        False,
    )
    while not is_new:
        load_id += 1
        load_name = f"{load_id:06}"
        manifest = f"{checkpoint}/files/{load_name}"
        if is_new := not lake.has(manifest):
            files_df = union_all(
                [_list_table_files(spark, data_dir, table) for table in tables]
            )
            prior_manifests = [
                lake.path(f"{checkpoint}/files/{i:06}") for i in range(1, load_id)
            ]
            if prior_manifests:
                files_df = files_df.subtract(
                    spark.read.schema(_FILE_SCHEMA).parquet(*prior_manifests)
                )
                if files_df.isEmpty():
                    return
            lake.write(manifest, files_df)
        files = spark.read.schema(_FILE_SCHEMA).parquet(lake.path(manifest)).collect()

        def read_increment(table: str) -> DataFrame:
            paths = [unquote(file.file_path) for file in files if file.table == table]
            reader = spark.read.schema(source_dfs[table].schema)
            root = table_path(data_dir, table)
            if folders.is_folder(spark, root):
                reader = reader.option("basePath", root)
            return reader.parquet(*paths) if paths else source_dfs[table].limit(0)

        yield IncrementalLoad(
            load_name, {table: read_increment(table) for table in tables}
        )
        folders.write_note(spark, lake.path(f"{checkpoint}/taken/{load_name}"))


def _list_table_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(table_path(data_dir, table))
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    return files_df.select(lit(table).alias("table"), *metadata_columns)
