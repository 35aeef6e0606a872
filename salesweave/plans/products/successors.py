"""Resolve replaced products to their current successor to preserve history across relaunches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from salesweave.functions.measures import sum_money
from salesweave.operators.aggregates import drop_nulls, summarize
from salesweave.operators.graph import find_terminal_nodes
from salesweave.operators.joins import lookup_join
from salesweave.plans.products.coverage import summarize_listings_and_sales
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import MONEY_TOTAL_TYPE
from salesweave.sources.scratch import stage
from salesweave.sources.tables import read_catalog


def compute_successor_revenue(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each listing's current successor, own revenue and total revenue for that lineage.

    Sales of a name with multiple listings are attributed to the lowest listing ID. A listing whose
    replacement chain contains a cycle has no successor.
    """
    terminal_nodes = find_terminal_nodes(
        catalog.select("listing_id", "replaced_by").toDF("node", "next")
    )
    revenue = drop_nulls(summarize_listings_and_sales(sales, catalog), "listing_id")
    joined = terminal_nodes.withColumnRenamed("node", "listing_id").join(
        revenue, "listing_id", "left"
    )
    listings = stage(
        joined.select(
            "listing_id",
            col("end").alias("current_listing_id"),
            col("hops").cast("int"),
            coalesce("total_revenue_inr", lit(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("own_revenue_inr"),
        )
    )
    lineage_revenue = summarize(
        listings,
        ["current_listing_id"],
        sum_money("own_revenue_inr").alias("lineage_revenue_inr"),
    )
    return lookup_join(listings, lineage_revenue, ["current_listing_id"])


def run_successor_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by product lineage across both companies' catalogues."""
    return compute_successor_revenue(
        get_silver_rows(spark, data_dir), read_catalog(spark, data_dir)
    )
