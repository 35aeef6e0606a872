"""Detect suspected stockouts from statistically significant gaps in a product's sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    lead,
    lit,
    unix_date,
    when,
)

from salesweave.functions.measures import sum_money
from salesweave.functions.money import average_amount
from salesweave.operators.aggregates import summarize
from salesweave.plans.analytics.trading_period import filter_to_trading_period
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import MONEY_TOTAL_TYPE, PRODUCT_KEYS_NAME_FIRST, PRODUCT_KEYS
from salesweave.sources.scratch import stage

_LOOKBACK_DAYS = 28


def detect_stockouts(
    sales: DataFrame, p_value_threshold: float = 1e-4, long_gap_days: int = 60
) -> DataFrame:
    """Return each significant gap in a product's sales with its estimated lost revenue.

    Under constant demand, the orders in the four weeks before a gap would be uniformly distributed
    over those weeks and the gap. A gap is reported if the probability that none fall in it
    (``chance``) is below ``p_value_threshold``. Its ``kind`` is ``open`` if it extends to the
    company's last trading day, ``long`` if it ended after more than ``long_gap_days`` (possibly
    seasonal), and otherwise ``ended``.

    Orders are pre-aggregated by day, so a window has one row per day even for high-volume products.
    """
    daily_sales = summarize(
        sales.filter(col("quantity") > 0),
        [*PRODUCT_KEYS, "order_date"],
        count("*").alias("orders"),
        sum_money("line_total_inr").alias("revenue"),
    )
    product_window = Window.partitionBy(*PRODUCT_KEYS_NAME_FIRST).orderBy("day")
    lookback_window = product_window.rangeBetween(1 - _LOOKBACK_DAYS, 0)
    period_sales = filter_to_trading_period(stage(daily_sales)).filter(
        "order_date <= last_trading_day"
    )
    next_sale_day = lead("day").over(product_window)
    gap_end_day = coalesce(next_sale_day - 1, unix_date("last_trading_day"))
    gaps = period_sales.withColumn("day", unix_date("order_date")).select(
        *PRODUCT_KEYS,
        date_add("order_date", 1).alias("first_silent_day"),
        (gap_end_day - col("day")).alias("silent_days"),
        next_sale_day.isNull().alias("is_open"),
        F.sum("orders").over(lookback_window).alias("recent_orders"),
        F.sum("revenue")
        .over(lookback_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("recent_revenue"),
    )
    gap_days = col("silent_days")
    lost_revenue = average_amount(col("recent_revenue") * gap_days, lit(_LOOKBACK_DAYS))
    kind = (
        when(col("is_open"), "open")
        .when(gap_days > long_gap_days, "long")
        .otherwise("ended")
    )
    return (
        gaps.withColumn(
            "chance",
            F.pow(_LOOKBACK_DAYS / (_LOOKBACK_DAYS + gap_days), "recent_orders"),
        )
        .filter(col("chance") < p_value_threshold)
        .withColumns({"lost_revenue_inr": lost_revenue, "kind": kind})
        .drop("recent_revenue", "is_open")
    )


def run_suspected_stockouts(
    spark: SparkSession, data_dir: str, chance: float = 1e-4
) -> DataFrame:
    """Return suspected stockouts and estimated lost revenue at significance level ``chance``."""
    return detect_stockouts(get_silver_rows(spark, data_dir), chance)
