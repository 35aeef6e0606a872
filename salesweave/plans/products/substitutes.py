"""Group substitute products across brands and descriptions, and recommend which to keep.

A name is parsed as a brand, style words, a product descriptor and a pack size. No vocabulary is
configured; descriptors and synonyms are both inferred from the catalogues:

* A descriptor word ("lentils") is concentrated in a few categories, while a style word
  ("classic") follows the catalogue's overall category distribution.
* When the companies describe a product differently ("red lentils", "split lentils"), shared
  barcodes identify the synonyms. The mapping then applies to all listings with that descriptor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    floor,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from salesweave.functions.measures import sum_money
from salesweave.functions.numbers import percentage
from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.concurrency import repartition_if_few_files
from salesweave.operators.joins import lookup_join
from salesweave.operators.ranking import desc_with_tie_breakers, keep_first
from salesweave.plans.products.coverage import summarize_listings_and_sales
from salesweave.plans.products.families import has_barcode
from salesweave.plans.products.names import with_standard_name
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import PRODUCT_KEYS
from salesweave.sources.scratch import stage
from salesweave.sources.tables import read_catalog

# Packs are substitutes within a logarithmic size bucket that spans this factor.
_PACK_CLASS_FACTOR = 4.0
_SUBSTITUTE_GROUP_KEYS = ("need", "pack_unit", "pack_class")


def infer_listing_needs(catalog: DataFrame) -> DataFrame:
    """Return each named listing with its pack and ``need`` (its most common equivalent descriptor)."""
    listings = stage(
        drop_nulls(
            with_standard_name(repartition_if_few_files(catalog, "listing_id")),
            "base_name",
        )
    )
    joined = listings.join(_extract_descriptors(listings), "listing_id", "left")
    descriptors = stage(joined.withColumn("wording", coalesce("wording", "base_name")))
    return lookup_join(
        descriptors, stage(_infer_synonyms(descriptors)), ["wording"]
    ).select(
        "listing_id",
        coalesce("synonym", "wording").alias("need"),
        "pack_size",
        "pack_unit",
    )


def build_substitute_groups(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each listed product with its substitute group, revenue share and recommendation.

    The best seller per need and pack size bucket is marked ``keep``. The others reference it in
    ``keep_instead`` and are marked ``review``, or ``delist`` if they have no sales.
    """
    pack_class = floor(log(_PACK_CLASS_FACTOR, "pack_size"))
    listing_sales = summarize_listings_and_sales(sales, catalog).join(
        infer_listing_needs(catalog), "listing_id"
    )
    products = stage(listing_sales.withColumn("pack_class", pack_class))

    groups = products.groupBy("need").agg(
        F.min("listing_id").alias("group_id"),
        F.count("*").alias("group_products"),
        count_distinct("source_company").alias("group_companies"),
        sum_money("total_revenue_inr").alias("group_revenue"),
    )
    has_sales = col("sales_rows") > 0
    best_sellers = keep_first(
        products.filter(has_sales),
        _SUBSTITUTE_GROUP_KEYS,
        desc_with_tie_breakers("total_revenue_inr", "listing_id"),
    )
    best_seller_ids = best_sellers.select(
        *_SUBSTITUTE_GROUP_KEYS, col("listing_id").alias("leader")
    )

    is_best_seller = col("leader") == col("listing_id")
    return lookup_join(
        lookup_join(products, groups, ["need"]), best_seller_ids, _SUBSTITUTE_GROUP_KEYS
    ).select(
        "group_id",
        "need",
        "group_products",
        "group_companies",
        "listing_id",
        *PRODUCT_KEYS,
        "pack_size",
        "pack_unit",
        "total_revenue_inr",
        percentage(col("total_revenue_inr"), col("group_revenue")).alias(
            "share_of_group_pct"
        ),
        when(is_best_seller, "keep")
        .when(has_sales, "review")
        .otherwise("delist")
        .alias("advice"),
        when(~is_best_seller, col("leader")).alias("keep_instead"),
    )


def _extract_descriptors(listings: DataFrame) -> DataFrame:
    """Extract the category-specific words after each listing's brand, preserving word order."""
    words = listings.select(
        "listing_id",
        "source_company",
        "category_label",
        posexplode(split("base_name", " ")).alias("place", "word"),
    ).filter(col("place") > 0)
    baseline = (
        _compute_category_concentration(words, [])
        .select("concentration")
        .scalar()
        .alias("overall")
    )
    # A descriptor word's concentration is at least twice the baseline or halfway from it to 1.
    threshold = least(col("overall") * 2, (col("overall") + 1) / 2)
    word_scores = _compute_category_concentration(words, ["word"]).select("*", baseline)
    vocabulary = word_scores.filter(coalesce("concentration", lit(1.0)) >= threshold)
    descriptor_words = lookup_join(
        words, stage(vocabulary.select("word")), ["word"], "semi"
    )
    ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
    return descriptor_words.groupBy("listing_id").agg(
        array_join(ordered_words, " ").alias("wording")
    )


def _compute_category_concentration(words: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the probability that two occurrences within a company share a category.

    This is Simpson's index. It is null if no company has at least two occurrences.
    """
    category_counts = (
        drop_nulls(words, "category_label")
        .groupBy(*keys, "source_company", "category_label")
        .count()
    )
    count = col("count").cast("double")
    pair_counts = category_counts.groupBy(*keys, "source_company").agg(
        F.sum(count * (count - 1)).alias("alike"),
        (F.sum(count) * (F.sum(count) - 1)).alias("all"),
    )
    return pair_counts.groupBy(*keys).agg(
        try_divide(F.sum("alike"), F.sum("all")).alias("concentration")
    )


def _infer_synonyms(descriptors: DataFrame) -> DataFrame:
    """Map each descriptor to the most frequent canonical descriptor among its shared barcodes.

    Uses voting rather than transitive closure, so one incorrect barcode cannot merge two needs.
    """
    barcoded_listings = descriptors.filter(has_barcode()).select(
        "listing_id", "barcode", "wording"
    )
    with_frequency = lookup_join(
        barcoded_listings, descriptors.groupBy("wording").count(), ["wording"]
    )
    barcodes = with_frequency.groupBy("barcode").agg(
        max_by("wording", struct("count", "wording")).alias("synonym"),
        F.count("*").alias("listings"),
    )
    votes = lookup_join(
        barcoded_listings, barcodes.filter(col("listings") > 1), ["barcode"], "inner"
    )
    vote_counts = votes.groupBy("wording", "synonym").count()
    return keep_first(
        vote_counts, ["wording"], desc_with_tie_breakers("count", "synonym")
    ).drop("count")


def run_substitute_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build substitute product groups across both companies' catalogues."""
    return build_substitute_groups(
        get_silver_rows(spark, data_dir), read_catalog(spark, data_dir)
    )
