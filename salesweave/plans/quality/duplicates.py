"""Detect duplicate orders, whether they share an order ID or have different IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    struct,
)

from salesweave.functions.measures import sum_money
from salesweave.functions.money import line_total
from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.joins import lookup_join
from salesweave.plans.silver.clean import PRECEDENCE, filter_valid_rows
from salesweave.plans.silver.unify import read_conformed_rows, get_silver_rows
from salesweave.schema import MONEY_TOTAL_TYPE, ORDER_VALUE_COLUMNS
from salesweave.sources.scratch import stage

_DUPLICATE_SALE_KEYS = (
    "source_company",
    "order_date",
    "product_name",
    "quantity",
    "unit_price_inr",
    "region",
    "payment_mode",
)


def find_order_conflicts(conformed: DataFrame) -> DataFrame:
    """Return row, company and version counts and the dropped revenue per duplicate order ID.

    One version indicates exact duplicates; several mean deduplication chose between conflicting
    values. A first pass over just the ID column finds the few duplicate IDs. Their rows are then
    aggregated by version, which avoids skew even for a placeholder ID.
    """
    origin = struct(*PRECEDENCE, "source_company").alias("origin")
    valid_rows = filter_valid_rows(conformed).select(
        "order_id", *ORDER_VALUE_COLUMNS, origin
    )
    duplicate_ids = stage(
        valid_rows.groupBy("order_id").count().filter(col("count") > 1).drop("count")
    )

    feed_bit = call_function(
        "shiftleft", lit(1).cast("long"), col("origin.source_rank")
    )
    versions = (
        lookup_join(valid_rows, duplicate_ids, ["order_id"], "semi")
        .groupBy(*ORDER_VALUE_COLUMNS, "order_id")
        .agg(
            count("*").alias("rows"),
            F.min("origin").alias("first"),
            bit_or(feed_bit).alias("feeds"),
        )
    )
    retained_version = F.min(
        struct("first", coalesce(line_total(), lit(0)).alias("revenue"))
    )
    dropped_revenue = (
        sum_money(line_total() * col("rows")) - retained_version["revenue"]
    )
    return versions.groupBy("order_id").agg(
        F.sum("rows").alias("row_count"),
        bit_count(bit_or("feeds")).cast("long").alias("companies"),
        count("*").alias("versions"),
        retained_version["first"]["source_company"].alias("kept_company"),
        dropped_revenue.cast(MONEY_TOTAL_TYPE).alias("dropped_revenue_inr"),
    )


def find_double_bookings(sales: DataFrame) -> DataFrame:
    """Return groups of orders identical except for ID and category, with their excess revenue."""
    complete_orders = drop_nulls(
        sales, "order_id", "order_date", "product_name", "unit_price_inr"
    )
    groups = complete_orders.groupBy(*_DUPLICATE_SALE_KEYS).agg(
        F.min("order_id").alias("first_order_id"), count("*").alias("order_count")
    )
    excess_revenue = (line_total() * (col("order_count") - 1)).cast(MONEY_TOTAL_TYPE)
    return groups.filter(col("order_count") > 1).select(
        "first_order_id",
        *_DUPLICATE_SALE_KEYS,
        "order_count",
        excess_revenue.alias("excess_revenue_inr")
    )


def run_duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs within or across both companies' feeds."""
    return find_order_conflicts(read_conformed_rows(spark, data_dir))


def run_suspected_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate sales that deduplication by order ID cannot detect."""
    return find_double_bookings(get_silver_rows(spark, data_dir))
