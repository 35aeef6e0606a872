"""Read the raw Parquet input tables and build small DataFrames from job results."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesweave.errors import MissingInputError
from salesweave.feeds import MERGED_FEEDS, Feed
from salesweave.sources import folders

# Raw rows by feed, in order of precedence.
RawFeeds = dict[Feed, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name``."""
    path = table_path(data_dir, name)
    if not folders.exists(spark, path):
        raise MissingInputError(
            f"the raw table {name} is absent: there is nothing at {path}"
        )
    return spark.read.parquet(path)


def read_sales(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw sales: source fields as strings, plus ``row_no`` and ``landed_at``."""
    return read_table(spark, data_dir, f"{feed.name}_sales")


def read_files(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's delivered files: ``file_id``, ``file_name``, ``landed_at`` and ``content``."""
    return read_table(spark, data_dir, f"{feed.name}_files")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the companies' product catalog, including barcodes and replacement products."""
    return read_table(spark, data_dir, "product_catalog")


def has_feeds(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains a raw sales table for either company."""
    paths = [table_path(data_dir, f"{feed.name}_sales") for feed in MERGED_FEEDS]
    return any(folders.exists(spark, path) for path in paths)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = MERGED_FEEDS
) -> RawFeeds:
    """Read the raw sales table of each feed."""
    return {feed: read_sales(spark, data_dir, feed) for feed in feeds}


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame, such as per-table job results, via Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
