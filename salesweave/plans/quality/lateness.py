"""Measure order arrival delays to determine how long to wait before closing a month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from salesweave.functions.measures import sum_count, sum_money
from salesweave.operators.aggregates import summarize
from salesweave.plans.gold.tables import with_month
from salesweave.plans.silver.unify import read_conformed_rows, deduplicate_orders

_GROUP_KEYS = ("source_company", "month")


def arrival_delays(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    late_after_days: int = 7,
) -> DataFrame:
    """Compute arrival delay percentiles in days per company and order month.

    Percentiles are exact. Orders are pre-aggregated by delay, so each window partition has one row
    per distinct delay. An order dated after its landing date has a negative delay.
    """
    delay = col("delay")
    order_count = col("orders")
    orders_with_delay = with_month(orders).withColumn(
        "delay", datediff(col("landed_at").cast("date"), "order_date")
    )
    delay_counts = summarize(
        orders_with_delay,
        [*_GROUP_KEYS, "delay"],
        count("*").alias("orders"),
        sum_money("line_total_inr").alias("revenue"),
    )
    window = Window.partitionBy(*_GROUP_KEYS)
    cumulative_counts = delay_counts.select(
        "*",
        F.sum(order_count).over(window.orderBy(delay)).alias("so_far"),
        F.sum(order_count).over(window).alias("in_all"),
    )

    def compute_delay_percentile(percentile: int) -> Column:
        reaches_percentile = col("so_far") * 100 >= col("in_all") * percentile
        return F.min(when(reaches_percentile, delay)).alias(f"p{percentile}_days")

    is_late = delay > late_after_days
    return cumulative_counts.groupBy(*_GROUP_KEYS).agg(
        F.sum(order_count).alias("sales_rows"),
        *map(compute_delay_percentile, percentiles),
        F.max(delay).alias("max_days"),
        sum_count(when(is_late, order_count)).alias("late_rows"),
        sum_money(when(is_late, col("revenue"))).alias("late_revenue_inr"),
    )


def run_arrival_delays(
    spark: SparkSession, data_dir: str, late_after_days: int = 7
) -> DataFrame:
    """Compute arrival delays and late-arriving revenue for each order month."""
    orders = deduplicate_orders(read_conformed_rows(spark, data_dir))
    return arrival_delays(orders, late_after_days=late_after_days)
