"""Monthly trends in revenue and payment mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when, year
from pyspark.sql.types import DecimalType

from salesweave.functions.dates import month_key, month_number
from salesweave.functions.measures import total_orders, total_revenue_inr
from salesweave.functions.numbers import percentage
from salesweave.operators.aggregates import summarize
from salesweave.operators.joins import lookup_join
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import MONEY_TOTAL_TYPE
from salesweave.sources.scratch import stage


def compute_revenue_growth(sales: DataFrame) -> DataFrame:
    """Return monthly and year-to-date revenue with month-over-month and year-over-year growth.

    Growth is null if the comparison month had no positive revenue. The window has one row per
    month, regardless of order volume.
    """
    monthly_revenue = summarize(
        _with_month_start(sales), ["start"], total_revenue_inr()
    )
    month_window = Window.orderBy(month_number("start"))
    revenue = col("total_revenue_inr")

    def growth_pct(months_back: int) -> Column:
        prior_revenue = _lag_calendar_months(revenue, month_window, months_back)
        return when(
            prior_revenue > 0, percentage(revenue - prior_revenue, prior_revenue)
        )

    year_to_date = F.sum(revenue).over(
        Window.partitionBy(year("start")).orderBy("start")
    )
    return monthly_revenue.select(
        month_key("start").alias("month"),
        revenue,
        growth_pct(1).alias("mom_growth_pct"),
        growth_pct(12).alias("yoy_growth_pct"),
        year_to_date.cast(MONEY_TOTAL_TYPE).alias("ytd_revenue_inr"),
    )


def compute_payment_mix(sales: DataFrame) -> DataFrame:
    """Return each payment mode's share of monthly regional revenue and its percentage-point change.

    Payment modes are free text, so their cardinality may be too high for one window partition.
    Totals per month and region are joined back instead.
    """
    keys = ["start", "region", "payment_mode"]
    mode_totals = stage(
        summarize(_with_month_start(sales), keys, total_orders(), total_revenue_inr())
    )
    region_totals = mode_totals.groupBy("start", "region").agg(
        F.sum("total_revenue_inr").alias("whole")
    )
    shares = lookup_join(mode_totals, region_totals, ["start", "region"]).withColumn(
        "share_pct", percentage(col("total_revenue_inr"), col("whole"))
    )
    month_window = Window.partitionBy("region", "payment_mode").orderBy(
        month_number("start")
    )
    change = col("share_pct") - _lag_calendar_months(col("share_pct"), month_window, 1)
    return shares.select(
        month_key("start").alias("month"),
        *mode_totals.drop("start").columns,
        "share_pct",
        change.cast(DecimalType(18, 1)).alias("share_change"),
    )


def _with_month_start(sales: DataFrame) -> DataFrame:
    return sales.withColumn("start", trunc("order_date", "month"))


def _lag_calendar_months(
    value: Column, month_window: WindowSpec, months: int
) -> Column:
    """Lag ``value`` by exactly ``months`` calendar months. ``lag`` would skip missing months."""
    return F.max(value).over(month_window.rangeBetween(-months, -months))


def run_month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue trend across both companies."""
    return compute_revenue_growth(get_silver_rows(spark, data_dir))


def run_payment_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment mix per month and region across both companies."""
    return compute_payment_mix(get_silver_rows(spark, data_dir))
