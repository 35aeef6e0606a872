"""Decompose a revenue change into volume, price, new product and lost product effects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from salesweave.functions.measures import is_paid_sale, sum_money
from salesweave.operators.aggregates import summarize
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import PRODUCT_RANKING_KEYS

# Start and end dates, both inclusive.
Period = tuple[date, date]


def price_volume_bridge(
    sales_df: DataFrame, base: Period, current: Period
) -> DataFrame:
    """Decompose each category's revenue change from the ``base`` to the ``current`` period.

    For a product sold in both periods, the volume effect is the change in units times the base
    price, and the price effect is the change in price times the current units. Returns and free
    goods are excluded because they have no comparable price.
    """
    in_base, in_current = (
        col("order_date").between(*period) for period in (base, current)
    )
    products_df = summarize(
        sales_df.filter(is_paid_sale() & (in_base | in_current)),
        PRODUCT_RANKING_KEYS,
        F.sum(when(in_base, col("quantity"))).alias("base_units"),
        F.sum(when(in_base, col("line_total_inr"))).alias("base"),
        F.sum(when(in_current, col("quantity"))).alias("current_units"),
        F.sum(when(in_current, col("line_total_inr"))).alias("current"),
    )
    base_revenue = col("base")
    current_revenue = col("current")
    units_change = col("current_units") - col("base_units")
    volume_effect = units_change * base_revenue.cast("double") / col("base_units")
    price_effect = (current_revenue - base_revenue).cast("double") - volume_effect
    return products_df.groupBy("category").agg(
        sum_money(base_revenue).alias("base_revenue_inr"),
        sum_money(current_revenue).alias("current_revenue_inr"),
        coalesce(F.sum(volume_effect), lit(0.0)).alias("volume_effect_inr"),
        coalesce(F.sum(price_effect), lit(0.0)).alias("price_effect_inr"),
        sum_money(when(base_revenue.isNull(), current_revenue)).alias(
            "new_revenue_inr"
        ),
        sum_money(when(current_revenue.isNull(), base_revenue)).alias(
            "lost_revenue_inr"
        ),
    )


def run_price_volume_bridge(
    spark: SparkSession,
    data_dir: str,
    base: Period = (date(2023, 1, 1), date(2023, 6, 30)),
    current: Period = (date(2024, 1, 1), date(2024, 6, 30)),
) -> DataFrame:
    """Compute both companies' price-volume bridge between two periods (half years by default)."""
    return price_volume_bridge(get_silver_rows(spark, data_dir), base, current)
