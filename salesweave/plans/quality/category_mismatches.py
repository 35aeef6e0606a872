"""Detect miscategorized orders, which split a product across categories in the rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from salesweave.errors import ParameterError
from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.joins import lookup_join
from salesweave.plans.silver.unify import stage_silver_rows
from salesweave.schema import PRODUCT_KEYS, UNMAPPED_CATEGORY
from salesweave.sources.scratch import stage

_ORDER_COLUMNS = ("order_id", *PRODUCT_KEYS, "line_total_inr", "category")


def category_mismatches(
    sales: DataFrame, majority_pct: int = 80, min_orders: int = 5
) -> DataFrame:
    """Return orders whose category is null or differs from their product's ``usual_category``.

    A product has a usual category if it has at least ``min_orders`` orders and at least
    ``majority_pct`` percent of them share a non-empty, mapped category. Other products are skipped.
    """
    if not 50 < majority_pct <= 100:
        raise ParameterError(
            f"a majority is above 50 and at most 100 percent, not {majority_pct}"
        )
    orders = drop_nulls(sales, "product_name").select(*_ORDER_COLUMNS)
    products = (
        orders.groupBy(*PRODUCT_KEYS, "category")
        .count()
        .groupBy(*PRODUCT_KEYS)
        .agg(
            max_by("category", "count").alias("usual_category"),
            F.max("count").alias("agreeing"),
            F.sum("count").alias("orders"),
        )
    )
    usual_category = col("usual_category")
    top_count = col("agreeing")
    order_count = col("orders")
    has_majority = (order_count >= min_orders) & (
        top_count * 100 >= order_count * majority_pct
    )
    inconsistent = products.filter(
        has_majority
        & (top_count < order_count)
        & ~usual_category.isin("", UNMAPPED_CATEGORY)
    )
    candidates = lookup_join(
        orders,
        stage(inconsistent.select(*PRODUCT_KEYS, usual_category)),
        PRODUCT_KEYS,
        "inner",
    )
    return candidates.filter(~col("category").eqNullSafe(usual_category))


def run_category_mismatches(
    spark: SparkSession, data_dir: str, majority_pct: int = 80
) -> DataFrame:
    """Find orders whose category differs from their product's majority category."""
    return category_mismatches(
        stage_silver_rows(spark, data_dir, *_ORDER_COLUMNS), majority_pct
    )
