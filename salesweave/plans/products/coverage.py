"""Find catalog products with no sales, and sold products missing from the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from salesweave.functions.measures import total_revenue_inr
from salesweave.functions.text import strip
from salesweave.operators.aggregates import union_all
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import PRODUCT_KEYS
from salesweave.sources.tables import read_catalog


def summarize_listings_and_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return listing count, lowest ``listing_id`` and sales for each product in either input.

    The inputs are unioned and aggregated instead of joined, so duplicate listings cannot
    double-count sales and a best seller cannot cause join skew.
    """
    listings = catalog.select(
        "source_company", strip(col("product_name")).alias("product_name"), "listing_id"
    )
    combined = union_all([listings, sales]).filter(col("product_name") != "")
    return combined.groupBy(*PRODUCT_KEYS).agg(
        F.min("listing_id").alias("listing_id"),
        count("listing_id").alias("listings"),
        count_if(col("listing_id").isNull()).alias("sales_rows"),
        total_revenue_inr(),
        F.max("order_date").alias("last_order_date"),
    )


def compute_catalog_coverage(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign each product name a ``status``: ``selling``, ``unsold`` or ``unlisted``."""
    status = (
        when(col("listings") == 0, "unlisted")
        .when(col("sales_rows") == 0, "unsold")
        .otherwise("selling")
    )
    return (
        summarize_listings_and_sales(sales, catalog)
        .drop("listing_id")
        .withColumn("status", status)
    )


def run_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both companies' catalogs with their sales."""
    return compute_catalog_coverage(
        get_silver_rows(spark, data_dir), read_catalog(spark, data_dir)
    )
