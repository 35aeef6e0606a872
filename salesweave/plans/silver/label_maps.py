"""Use the maintained label mapping table to remap an existing feed or onboard a new one."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from salesweave.feeds import COMPANY_B, COMPANY_C, LABEL_FIELDS, MERGED_FEEDS, Feed
from salesweave.plans.silver.clean import map_labels_by_lookup
from salesweave.plans.silver.consolidate import consolidate
from salesweave.plans.silver.unify import read_conformed_rows, deduplicate_orders
from salesweave.sources.lake import Lake
from salesweave.sources.tables import read_feeds, read_table


def get_latest_label_mappings(
    label_maps_df: DataFrame, company: str, field: str
) -> DataFrame:
    """Return the latest mapping for each of a company's labels. A null value unmaps the label."""
    mappings_df = label_maps_df.filter(
        (col("source_company") == company) & (col("field_name") == field)
    )
    return mappings_df.groupBy("source_label").agg(
        max_by("unified_label", "entry_id").alias("unified_label")
    )


def with_label_mappings(feed: Feed, label_maps_df: DataFrame) -> Feed:
    """Return a copy of ``feed`` that uses the mapping table for all label fields."""
    mappings_by_field = {
        name: get_latest_label_mappings(label_maps_df, feed.company, name)
        for name in LABEL_FIELDS
    }
    return replace(feed, vocabularies=mappings_by_field)


def remap_labels(
    orders_df: DataFrame, label_maps_df: DataFrame, company: str
) -> DataFrame:
    """Return a company's orders with their current and remapped category and region."""
    df = orders_df.filter(col("source_company") == company).select(
        "order_id",
        col("raw_category").alias("category"),
        col("raw_region").alias("region"),
        col("category").alias("old_category"),
        col("region").alias("old_region"),
    )
    for name in ("category", "region"):
        df = map_labels_by_lookup(
            df, name, get_latest_label_mappings(label_maps_df, company, name)
        )
    new_labels = struct("category", "region")
    old_labels = struct("old_category", "old_region")
    is_changed = (new_labels != old_labels).alias("changed")
    return df.select(
        "order_id", "old_category", "category", "old_region", "region", is_changed
    )


def run_remap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the mapping table would change the acquired company's silver rows."""
    orders_df = deduplicate_orders(read_conformed_rows(spark, data_dir))
    return remap_labels(
        orders_df, read_table(spark, data_dir, "label_maps"), COMPANY_B.company
    )


def run_onboard_third_company(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    feed: Feed = COMPANY_C,
) -> DataFrame:
    """Consolidate a third feed at the lowest precedence, so existing companies' rows are kept."""
    new_feed = with_label_mappings(feed, read_table(spark, data_dir, "label_maps"))
    feeds = read_feeds(spark, data_dir, [*MERGED_FEEDS, new_feed])
    return consolidate(feeds, Lake(spark, lake_dir))
