"""Measure how late-arriving and duplicate rows changed monthly totals after month-end close."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from salesweave.functions.dates import month_key, month_number
from salesweave.functions.measures import sum_money
from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.ranking import keep_first
from salesweave.plans.silver.clean import PRECEDENCE, filter_valid_rows
from salesweave.plans.silver.unify import read_conformed_rows, with_line_total
from salesweave.schema import MONEY_TOTAL_TYPE


def compute_revenue_restatement(conformed: DataFrame) -> DataFrame:
    """Return each month's orders and revenue at close and now, with the change in revenue.

    Silver is not rebuilt for every close. A row counts at its month's close if it had landed by
    then and no higher-precedence duplicate had. Only the first row per order ID and landing month
    can matter, which limits the window to one row per month even for a skewed placeholder ID.
    """
    valid_rows = with_line_total(filter_valid_rows(conformed)).withColumn(
        "landed", month_number("landed_at")
    )
    candidates = keep_first(valid_rows, ["order_id", "landed"], PRECEDENCE)
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy(*PRECEDENCE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = candidates.withColumn(
        "displaced", F.min("landed").over(preceding_window)
    )

    order_month = month_number("order_date")
    is_final = col("displaced").isNull()
    counted_at_close = (col("landed") <= order_month) & (
        is_final | (col("displaced") > order_month)
    )
    order_id = col("order_id")
    revenue = col("line_total_inr")
    monthly_totals = (
        drop_nulls(versions, "order_date")
        .groupBy(month_key("order_date").alias("month"))
        .agg(
            bool_or(is_final).alias("in_silver"),
            count(when(counted_at_close, order_id)).alias("orders_at_close"),
            sum_money(when(counted_at_close, revenue)).alias("revenue_at_close_inr"),
            count(when(is_final, order_id)).alias("final_orders"),
            sum_money(when(is_final, revenue)).alias("final_revenue_inr"),
        )
    )
    restated = (col("final_revenue_inr") - col("revenue_at_close_inr")).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        monthly_totals.filter("in_silver")
        .drop("in_silver")
        .withColumn("restated_inr", restated)
    )


def run_monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue restatement across both companies."""
    return compute_revenue_restatement(read_conformed_rows(spark, data_dir))
