"""Promotion lift analysis. The feeds do not flag promotions, so they are inferred from prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    isnull,
    median,
    struct,
    trunc,
    when,
)

from salesweave.functions.measures import is_paid_sale, sum_money
from salesweave.functions.money import average_amount
from salesweave.functions.numbers import percentage
from salesweave.operators.aggregates import summarize
from salesweave.plans.quality.price_outliers import flag_price_outliers
from salesweave.plans.silver.unify import stage_silver_rows
from salesweave.schema import MONEY_TOTAL_TYPE, PRODUCT_KEYS_NAME_FIRST, PRODUCT_KEYS

_INPUT_COLUMNS = (
    *PRODUCT_KEYS,
    "order_date",
    "quantity",
    "unit_price_inr",
    "line_total_inr",
)


def compute_promotion_lift(
    sales_df: DataFrame, discount_pct: int = 7, min_weeks: int = 8
) -> DataFrame:
    """Compare each product's promotion weeks with its regular weeks.

    A promotion week has an average selling price at least ``discount_pct`` below the product's
    median weekly price. ``lift_pct`` is the increase in units per week, and ``extra_revenue_inr``
    is the incremental revenue over the same number of regular weeks. Weeks without sales have no
    price and are ignored, and a product needs at least ``min_weeks`` regular weeks. One missing
    decimal point would outweigh an entire promotion, so price outliers are excluded and counted in
    ``suspect_orders``.

    Orders are aggregated by week first, so a window has one row per week even for a best seller.
    """
    flagged_df = flag_price_outliers(sales_df.select(*_INPUT_COLUMNS))
    paid_sales_df = flagged_df.filter(is_paid_sale() & (col("product_name") != ""))
    is_valid_price = isnull("direction")
    weekly_df = summarize(
        paid_sales_df.withColumn("week", trunc("order_date", "week")),
        [*PRODUCT_KEYS, "week"],
        F.sum(when(is_valid_price, col("quantity"))).alias("units"),
        sum_money(when(is_valid_price, col("line_total_inr"))).alias("revenue"),
        count("direction").alias("suspect_orders"),
    )
    price_paise = call_function("div", col("revenue") * 100, col("units"))
    median_price_paise = median(price_paise).over(
        Window.partitionBy(*PRODUCT_KEYS_NAME_FIRST)
    )
    classified_df = weekly_df.withColumn(
        "on_offer", price_paise * 100 <= median_price_paise * (100 - discount_pct)
    )

    def aggregate_weeks(condition: Column) -> Column:
        return struct(
            count_if(condition).alias("weeks"),
            F.sum(when(condition, col("units"))).alias("units"),
            sum_money(when(condition, col("revenue"))).alias("revenue"),
        )

    products_df = classified_df.groupBy(*PRODUCT_KEYS).agg(
        aggregate_weeks(~col("on_offer")).alias("regular"),
        aggregate_weeks(col("on_offer")).alias("offer"),
        F.sum("suspect_orders").alias("suspect_orders"),
    )
    regular, offer = col("regular"), col("offer")
    expected_units = regular["units"] * offer["weeks"]
    expected_revenue = (
        average_amount(regular["revenue"], regular["weeks"]) * offer["weeks"]
    )
    lift = percentage(
        offer["units"] * regular["weeks"] - expected_units, expected_units
    )
    return products_df.filter(
        (regular["weeks"] >= min_weeks) & (offer["weeks"] > 0)
    ).select(
        *PRODUCT_KEYS,
        regular["weeks"].alias("regular_weeks"),
        offer["weeks"].alias("offer_weeks"),
        average_amount(regular["revenue"], regular["units"]).alias("regular_price_inr"),
        average_amount(offer["revenue"], offer["units"]).alias("offer_price_inr"),
        lift.alias("lift_pct"),
        (offer["revenue"] - expected_revenue)
        .cast(MONEY_TOTAL_TYPE)
        .alias("extra_revenue_inr"),
        "suspect_orders",
    )


def run_promotion_lift(
    spark: SparkSession, data_dir: str, discount_pct: int = 7
) -> DataFrame:
    """Compute each product's unit lift and incremental revenue during promotion weeks."""
    return compute_promotion_lift(
        stage_silver_rows(spark, data_dir, *_INPUT_COLUMNS), discount_pct
    )
