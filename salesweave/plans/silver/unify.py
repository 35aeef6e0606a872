"""Union all feeds and deduplicate them to one row per order."""

from pyspark.sql import DataFrame, SparkSession

from salesweave.functions.money import line_total
from salesweave.operators.ranking import keep_first
from salesweave.operators.sieve import deduplicate_with_bloom_filter
from salesweave.plans.silver.clean import PRECEDENCE, conform_all, filter_valid_rows
from salesweave.plans.silver.stored import has_silver, read_silver, write_silver
from salesweave.schema import SILVER_COLUMNS
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage
from salesweave.sources.tables import RawFeeds, has_feeds, read_feeds

# Below this row count, a full shuffle is faster than finding the duplicate ids first.
SELECTIVE_SHUFFLE_MIN_ROWS_SETTING = "spark.salesweave.inPlaceRows"
_DEFAULT_SELECTIVE_SHUFFLE_MIN_ROWS = 1_000_000


def with_line_total(df: DataFrame) -> DataFrame:
    """Add ``line_total_inr``, or recompute it after a price change."""
    return df.withColumn("line_total_inr", line_total())


def deduplicate_orders(conformed_df: DataFrame) -> DataFrame:
    """Return the highest-precedence valid row for each order id, with its lineage and raw fields.

    Order dates and landing times do not affect precedence. All null ids are treated as one key.
    """
    return with_line_total(
        keep_first(filter_valid_rows(conformed_df), ["order_id"], PRECEDENCE)
    )


def deduplicate_orders_for_write(conformed_df: DataFrame) -> DataFrame:
    """Deduplicate orders for writing. For large inputs, shuffle only potential duplicates."""
    min_rows = int(
        conformed_df.sparkSession.conf.get(
            SELECTIVE_SHUFFLE_MIN_ROWS_SETTING, str(_DEFAULT_SELECTIVE_SHUFFLE_MIN_ROWS)
        )
    )
    if conformed_df.count() < min_rows:
        return deduplicate_orders(conformed_df)
    return with_line_total(
        deduplicate_with_bloom_filter(
            filter_valid_rows(conformed_df), ["order_id"], PRECEDENCE
        )
    )


def unify(feeds: RawFeeds) -> DataFrame:
    """Build silver rows from ``feeds`` with one scan per feed and a single shuffle on order id."""
    return deduplicate_orders(conform_all(feeds)).select(*SILVER_COLUMNS)


def read_conformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and conform all raw rows from both companies."""
    return conform_all(read_feeds(spark, data_dir))


def get_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both companies' silver rows without materializing them, for jobs that read them once.

    If ``data_dir`` holds a lake instead of raw tables, read its stored silver table.
    """
    lake = Lake(spark, data_dir)
    if not has_feeds(spark, data_dir) and has_silver(lake):
        return read_silver(lake)
    return unify(read_feeds(spark, data_dir))


def stage_silver_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given silver ``columns`` for jobs that read them multiple times."""
    if has_feeds(spark, data_dir):
        return stage(
            deduplicate_orders_for_write(read_conformed_rows(spark, data_dir)).select(
                *columns
            )
        )
    return stage(get_silver_rows(spark, data_dir).select(*columns))


def build_silver_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> Lake:
    """Build the silver table from both companies' loaded records and return its lake."""
    lake = Lake(spark, lake_dir)
    write_silver(
        lake, deduplicate_orders_for_write(read_conformed_rows(spark, data_dir))
    )
    return lake
