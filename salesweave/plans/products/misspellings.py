"""Fuzzy match unlisted product names in sales to their most likely catalogue listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from salesweave.functions.product_names import normalize_product_name
from salesweave.operators.aggregates import summarize
from salesweave.operators.concurrency import repartition_if_few_files
from salesweave.operators.fuzzy_join import edit_distance_join
from salesweave.plans.products.coverage import compute_catalog_coverage
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import PRODUCT_KEYS
from salesweave.sources.scratch import stage
from salesweave.sources.tables import read_catalog


def resolve_misspellings(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each unlisted name to its company's closest listing within an edit distance of two.

    Full normalized names are compared. Ties go to the lowest listing ID; unmatched names get nulls.
    """
    normalized_name = normalize_product_name(col("product_name"))
    coverage = compute_catalog_coverage(sales, catalog)
    unlisted = stage(
        coverage.filter(col("status") == "unlisted").select(
            *PRODUCT_KEYS, normalized_name.alias("text")
        )
    )
    listed = summarize(
        catalog.withColumn("match", normalized_name),
        ["source_company", "match"],
        F.min("listing_id").alias("listing_id"),
    )
    candidates = edit_distance_join(
        repartition_if_few_files(unlisted, "product_name"), listed, ["source_company"]
    )
    best_matches = candidates.groupBy(*PRODUCT_KEYS).agg(
        F.min(struct("distance", "listing_id")).alias("best")
    )
    return unlisted.join(best_matches, list(PRODUCT_KEYS), "left").select(
        *PRODUCT_KEYS, "best.listing_id", "best.distance"
    )


def run_resolve_misspelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both companies' unlisted product names to their most likely listings."""
    return resolve_misspellings(
        get_silver_rows(spark, data_dir), read_catalog(spark, data_dir)
    )
