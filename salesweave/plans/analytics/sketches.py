"""Approximate distinct counts, quantiles and frequent items using fixed-size sketches.

Each task emits one small sketch per group, so shuffle size is independent of the number of orders
or products, and skewed groups add no extra cost.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    split,
    xxhash64,
)

from salesweave.errors import ParameterError
from salesweave.functions.measures import sum_count
from salesweave.operators.aggregates import drop_nulls, union_all
from salesweave.plans.gold.tables import with_month
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import MONEY_TYPE, PRODUCT_KEYS
from salesweave.sources.lake import Lake

PRODUCT_SKETCH_TABLE = "gold/product_sketches"

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# This size keeps the normalized rank error below 0.05 percent with 99 percent confidence.
_KLL_SIZE = 8192
# The frequent items sketch has a maximum count error of this factor * row count / items tracked.
_FREQUENT_ITEMS_ERROR = 3.5


def product_sketches(sales: DataFrame) -> DataFrame:
    """Return the sales count and a HyperLogLog sketch of products sold per region and month."""
    return (
        with_month(drop_nulls(sales, "product_name"))
        .groupBy("region", "month")
        .agg(
            count("*").alias("sales_rows"),
            hll_sketch_agg(xxhash64(*PRODUCT_KEYS), _HLL_BITS).alias("products"),
        )
    )


def distinct_products(sketches: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Merge sketches by ``group_keys`` and return sales counts and distinct product estimates."""
    return sketches.groupBy(*group_keys).agg(
        sum_count("sales_rows").alias("sales_rows"),
        hll_sketch_estimate(hll_union_agg("products")).alias("distinct_products"),
    )


def estimate_order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the given ``percentiles`` of line totals per company and category.

    The KLL sketch stores integer paise, so every estimate is a value that occurs in the data.
    """
    paise = (col("line_total_inr") * 100).cast("long")
    sketches = (
        drop_nulls(sales, "category", "line_total_inr")
        .groupBy("source_company", "category")
        .agg(
            count("*").alias("priced_orders"),
            kll_sketch_agg_bigint(paise, _KLL_SIZE).alias("sketch"),
        )
    )
    values = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    quantiles = arrays_zip(
        lit(list(percentiles)).alias("percentile"), values.alias("paise")
    )
    return sketches.select("*", inline(quantiles)).select(
        "source_company",
        "category",
        "percentile",
        "priced_orders",
        (col("paise") * Decimal("0.01")).cast(MONEY_TYPE).alias("order_value_inr"),
    )


def find_frequent_products(
    sales: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Return products with at least ``min_share`` of a region's sales, accurate to ``tolerance``.

    Products with a share below ``min_share - tolerance`` are never returned.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ParameterError("the tolerance must be positive and below the share")
    max_error = tolerance / 2
    k = math.ceil(1 / (min_share - tolerance))
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    # The sketch counts plain strings. Company names contain no tabs, so split on the first tab.
    product_key = concat_ws("\t", *PRODUCT_KEYS)
    top_by_region = (
        drop_nulls(sales, "product_name")
        .groupBy("region")
        .agg(
            count("*").alias("region_rows"),
            call_function("approx_top_k", product_key, lit(k), lit(max_tracked)).alias(
                "top"
            ),
        )
    )
    key_parts = split("item", "\t", 2)
    return (
        top_by_region.select("*", inline("top"))
        .filter(col("count") >= col("region_rows") * (min_share - max_error))
        .select(
            "region",
            *(key_parts[index].alias(name) for index, name in enumerate(PRODUCT_KEYS)),
            "region_rows",
            col("count").alias("estimated_rows"),
        )
    )


def run_approx_distinct_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the sketches and estimate distinct products per region-month, region and overall."""
    sketches = product_sketches(get_silver_rows(spark, data_dir))
    stored = Lake(spark, lake_dir).write(PRODUCT_SKETCH_TABLE, sketches)
    grouping_sets = (["region", "month"], ["region"], [])
    return union_all([distinct_products(stored, keys) for keys in grouping_sets])


def run_approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value to show skew that the mean hides."""
    return estimate_order_value_quantiles(get_silver_rows(spark, data_dir))


def run_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 1 percent of a region's orders."""
    return find_frequent_products(get_silver_rows(spark, data_dir))
