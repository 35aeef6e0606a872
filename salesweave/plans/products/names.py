"""Standardize product names and compare prices for the same product across both companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesweave.feeds import MERGED_FEEDS, Feed
from salesweave.functions.measures import is_paid_sale, when_company, sum_money
from salesweave.functions.money import average_amount
from salesweave.functions.product_names import normalize_product_name, parse_pack_size
from salesweave.operators.aggregates import drop_nulls, summarize
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import MONEY_TYPE, PRODUCT_KEYS
from salesweave.sources.tables import read_catalog

STANDARD_NAME_COLUMNS = ("base_name", "pack_size", "pack_unit")


def with_standard_name(df: DataFrame) -> DataFrame:
    """Add ``base_name``, ``pack_size`` and ``pack_unit`` columns parsed from ``product_name``."""
    normalized = df.withColumn("folded", normalize_product_name(col("product_name")))
    return normalized.withColumns(parse_pack_size(col("folded"))).drop("folded")


def compute_price_gaps(
    sales: DataFrame, feeds: tuple[Feed, Feed] = MERGED_FEEDS
) -> DataFrame:
    """Return units sold, average selling prices and the price gap for products both companies sell.

    Sales are pre-aggregated by name, so each name is standardized once rather than once per order.
    """
    paid_sales = sales.filter(is_paid_sale() & (col("product_name") != ""))
    aggregations = [
        F.sum("quantity").alias("units"),
        sum_money("line_total_inr").alias("revenue"),
    ]
    sales_by_name = with_standard_name(
        summarize(paid_sales, PRODUCT_KEYS, *aggregations)
    )

    unit_exprs = {
        f"{feed.name}_units": F.sum(when_company(feed.company, "units"))
        for feed in feeds
    }
    price_exprs = {
        f"{feed.name}_price_inr": average_amount(
            sum_money(when_company(feed.company, "revenue")), units_sold
        )
        for feed, units_sold in zip(feeds, unit_exprs.values())
    }
    products = sales_by_name.groupBy(*STANDARD_NAME_COLUMNS).agg(
        *(expr.alias(name) for name, expr in (unit_exprs | price_exprs).items())
    )
    first_price, second_price = map(col, price_exprs)
    return drop_nulls(products, *unit_exprs).withColumn(
        "price_gap_inr", (second_price - first_price).cast(MONEY_TYPE)
    )


def run_standardize_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's standardized name and pack size in grams, millilitres or pieces."""
    return with_standard_name(read_catalog(spark, data_dir)).select(
        "listing_id", *STANDARD_NAME_COLUMNS
    )


def run_cross_company_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acquired company's average price minus the original company's, per product."""
    return compute_price_gaps(get_silver_rows(spark, data_dir))
