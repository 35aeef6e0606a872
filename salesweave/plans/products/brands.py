"""Measure brand concentration in each category of the merged business."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, substring_index, when

from salesweave.functions.measures import is_paid_sale, sum_money
from salesweave.functions.numbers import percentage
from salesweave.functions.product_names import normalize_product_name
from salesweave.operators.aggregates import summarize
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import PRODUCT_RANKING_KEYS


def compute_brand_concentration(sales: DataFrame) -> DataFrame:
    """Return each category's top brand, HHI, and revenue share of brands sold by both companies.

    The brand is the first word of the normalized name. ``hhi`` is the Herfindahl-Hirschman index,
    the sum of squared percentage shares: 10,000 for a single brand, and near 0 for many small ones.
    """
    revenue = col("revenue")
    product_revenue = summarize(
        sales.filter(is_paid_sale() & (col("product_name") != "")),
        PRODUCT_RANKING_KEYS,
        sum_money("line_total_inr").alias("revenue"),
    )
    brand_revenue = (
        product_revenue.withColumn(
            "brand",
            substring_index(normalize_product_name(col("product_name")), " ", 1),
        )
        .groupBy("category", "brand")
        .agg(
            sum_money(revenue).alias("revenue"),
            (F.min("source_company") != F.max("source_company")).alias("shared"),
        )
    )
    total_revenue = sum_money(revenue)
    top_brand = F.min(struct(-revenue, "brand"))
    return brand_revenue.groupBy("category").agg(
        count("*").alias("brands"),
        total_revenue.alias("total_revenue_inr"),
        top_brand["brand"].alias("top_brand"),
        percentage(F.max(revenue), total_revenue).alias("top_brand_pct"),
        percentage(sum_money(when(col("shared"), revenue)), total_revenue).alias(
            "shared_brands_pct"
        ),
        (F.sum(F.pow(revenue, 2)) * 10_000 / F.pow(total_revenue, 2)).alias("hhi"),
    )


def run_brand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand concentration and the two companies' brand overlap for each category."""
    return compute_brand_concentration(get_silver_rows(spark, data_dir))
