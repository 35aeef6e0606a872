"""Daily revenue: rolling sums per product and anomaly detection per region.

Orders are aggregated by day before any window is applied, so a window partition has at most one row
per calendar day regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, size, unix_date, when
from pyspark.sql.types import DecimalType

from salesweave.functions.measures import sum_money
from salesweave.operators.aggregates import drop_nulls, summarize
from salesweave.operators.median import array_median
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import MONEY_TOTAL_TYPE, PRODUCT_KEYS_NAME_FIRST, PRODUCT_KEYS


def compute_rolling_revenue(sales_df: DataFrame) -> DataFrame:
    """Return daily product sales with 7- and 28-day rolling revenue and days since prior sale."""
    daily_df = summarize(
        sales_df,
        [*PRODUCT_KEYS, "order_date"],
        F.sum("quantity").alias("units_sold"),
        sum_money("line_total_inr").alias("revenue_inr"),
    )
    window = Window.partitionBy(*PRODUCT_KEYS_NAME_FIRST).orderBy("day")

    def sum_trailing_revenue(num_days: int) -> Column:
        total = F.sum("revenue_inr").over(window.rangeBetween(1 - num_days, 0))
        return total.cast(MONEY_TOTAL_TYPE).alias(f"revenue_{num_days}d_inr")

    days_since_previous = (col("day") - lag("day").over(window)).alias(
        "days_since_previous"
    )
    return daily_df.withColumn("day", unix_date("order_date")).select(
        *daily_df.columns,
        sum_trailing_revenue(7),
        sum_trailing_revenue(28),
        days_since_previous,
    )


def detect_revenue_anomalies(
    sales_df: DataFrame, lookback_weeks: int = 8, min_weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Return days when a region's revenue is over ``factor`` times above or below its baseline.

    The baseline is the median for the same weekday over the previous ``lookback_weeks``, which is
    robust to a single outlier. A day is evaluated only if it has at least ``min_weeks`` such
    observations and a positive baseline.
    """
    daily_df = summarize(
        sales_df,
        ["region", "order_date"],
        sum_money("line_total_inr").alias("revenue_inr"),
    )
    weekday = F.weekday("order_date")
    epoch_day = unix_date("order_date")
    weekday_window = Window.partitionBy("region", weekday).orderBy(epoch_day)
    prior_revenues = collect_list("revenue_inr").over(
        weekday_window.rangeBetween(-7 * lookback_weeks, -7)
    )
    revenue = col("revenue_inr")
    baseline = col("baseline_inr")
    direction = when(revenue > baseline * factor, "high").when(
        revenue * factor < baseline, "low"
    )
    eligible_df = (
        daily_df.withColumn("earlier", prior_revenues)
        .withColumn(
            "baseline_inr", array_median(col("earlier")).cast(DecimalType(29, 3))
        )
        .filter((size("earlier") >= min_weeks) & (baseline > 0))
    )
    return drop_nulls(
        eligible_df.drop("earlier").withColumn("direction", direction), "direction"
    )


def run_rolling_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling revenue for both companies' products."""
    return compute_rolling_revenue(get_silver_rows(spark, data_dir))


def run_daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenue anomalies in each region."""
    return detect_revenue_anomalies(get_silver_rows(spark, data_dir))
