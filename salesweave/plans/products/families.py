"""Build a product master by grouping listings linked by barcode or replacement into families."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.graph import connected_components
from salesweave.operators.joins import lookup_join
from salesweave.sources.scratch import stage
from salesweave.sources.tables import read_catalog


def has_barcode() -> Column:
    """Return a predicate for listings whose barcode is neither empty nor all zeros."""
    return col("barcode").rlike("[^0]")


def build_product_families(catalog: DataFrame) -> DataFrame:
    """Return each listing with its family's ID (minimum listing ID), size and company count."""
    components = connected_components(_build_listing_edges(catalog)).withColumnRenamed(
        "node", "listing_id"
    )
    members = stage(
        catalog.join(components, "listing_id", "left").select(
            "listing_id",
            "source_company",
            coalesce("component", "listing_id").alias("component"),
        )
    )
    families = members.groupBy("component").agg(
        F.min("listing_id").alias("family_id"),
        count("*").alias("family_size"),
        count_distinct("source_company").alias("companies"),
    )
    return lookup_join(members, stage(families), ["component"]).drop(
        "source_company", "component"
    )


def _build_listing_edges(catalog: DataFrame) -> DataFrame:
    """Build edges from each listing to its replacement and to its barcode's minimum listing ID."""
    barcoded_listings = catalog.filter(has_barcode()).select(
        col("listing_id").alias("a"), "barcode"
    )
    min_listing_ids = stage(
        barcoded_listings.groupBy("barcode").agg(F.min("a").alias("b"))
    )
    replacement_edges = drop_nulls(
        catalog.select("listing_id", "replaced_by").toDF("a", "b"), "b"
    )
    listing_ids = catalog.select(col("listing_id").alias("b"))
    barcode_edges = lookup_join(barcoded_listings, min_listing_ids, ["barcode"]).drop(
        "barcode"
    )
    return barcode_edges.unionByName(
        lookup_join(replacement_edges, listing_ids, ["b"], "semi")
    )


def run_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product families across both companies' catalogues."""
    return build_product_families(read_catalog(spark, data_dir))
