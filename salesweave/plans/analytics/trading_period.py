"""Determine each company's trading period, excluding outlier dates in its feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    datediff,
    lag,
    struct,
    when,
)

from salesweave.sources.scratch import stage

# Placeholder dates such as 1970 and 2099 are decades away from any real order.
_OUTLIER_GAP_DAYS = 3653
_MIN_ACTIVITY_SHARE = 0.1


def filter_to_trading_period(daily_sales: DataFrame) -> DataFrame:
    """Drop rows with outlier dates and add each company's ``last_trading_day``.

    ``daily_sales`` needs ``source_company``, ``order_date`` and an ``orders`` count, and is read
    twice. Each company's dates are split into segments at gaps of over ten years, and the segment
    with the most orders is its trading period. The last trading day is the latest day with at least
    10 percent of the period's average orders per active day, so a few mistyped dates cannot extend
    it. Every window is bounded by the number of calendar days.
    """
    daily_orders = daily_sales.groupBy("source_company", "order_date").agg(
        F.sum("orders").alias("orders")
    )
    date_window = Window.partitionBy("source_company").orderBy("order_date")
    day = col("order_date")
    segmented = daily_orders.withColumn(
        "after_gap", datediff(day, lag(day).over(date_window)) > _OUTLIER_GAP_DAYS
    ).withColumn("part", count_if("after_gap").over(date_window))
    avg_orders = avg("orders").over(Window.partitionBy("source_company", "part"))
    segments = (
        segmented.withColumn(
            "is_busy", col("orders") >= avg_orders * _MIN_ACTIVITY_SHARE
        )
        .groupBy("source_company", "part")
        .agg(
            struct(
                F.sum("orders"),
                F.min(day).alias("first_day"),
                F.max(day).alias("last_day"),
                F.max(when(col("is_busy"), day)).alias("last_trading_day"),
            ).alias("period")
        )
    )
    periods = stage(
        segments.groupBy("source_company").agg(F.max("period").alias("period"))
    )
    in_period = day.between(col("period.first_day"), col("period.last_day"))
    joined = daily_sales.join(broadcast(periods), "source_company").filter(in_period)
    return joined.select(*daily_sales.columns, "period.last_trading_day")
