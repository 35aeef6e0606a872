"""Detect outliers relative to each product's median price. Cleaning does not validate prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DecimalType

from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.median import with_median
from salesweave.plans.silver.unify import stage_silver_rows
from salesweave.schema import PRODUCT_KEYS_NAME_FIRST, PRODUCT_KEYS

_ORDER_COLUMNS = ("order_id", *PRODUCT_KEYS, "unit_price_inr")


def flag_price_outliers(
    sales: DataFrame, factor: int = 5, min_orders: int = 5
) -> DataFrame:
    """Return orders with a product name and price, adding ``median_price_inr`` and ``direction``.

    The direction is ``high`` above ``median * factor``, ``low`` below ``median / factor``, and null
    otherwise. Products with fewer than ``min_orders`` orders or no positive median are not flagged.
    """
    sales_with_median = with_median(
        drop_nulls(sales, "product_name"), PRODUCT_KEYS_NAME_FIRST, "unit_price_inr"
    )
    price = col("unit_price_inr")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return sales_with_median.select(
        *sales.columns,
        median.cast(DecimalType(19, 3)).alias("median_price_inr"),
        when((col("values") >= min_orders) & (median > 0), direction).alias(
            "direction"
        ),
    )


def find_price_outliers(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Return orders whose price is off the median by more than ``factor``, e.g. a decimal error."""
    return drop_nulls(
        flag_price_outliers(sales.select(*_ORDER_COLUMNS), factor), "direction"
    )


def run_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5
) -> DataFrame:
    """Find price outliers in both companies' orders."""
    return find_price_outliers(
        stage_silver_rows(spark, data_dir, *_ORDER_COLUMNS), factor
    )
