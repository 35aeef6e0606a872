"""Business reports. Each reads only published tables and returns sorted rows."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from salesweave.errors import ParameterError, require_positive
from salesweave.functions.measures import sum_count
from salesweave.operators.aggregates import union_all
from salesweave.operators.ordered_groups import with_position
from salesweave.operators.ranking import top_k
from salesweave.plans.gold import tables
from salesweave.plans.gold.tables import MONTHLY_REVENUE, TOP_PRODUCTS
from salesweave.plans.reports.publish import PUBLISHED_SILVER
from salesweave.schema import MONEY_TOTAL_TYPE
from salesweave.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Reports that return a single gold table without further transformation.
LISTINGS = {
    "monthly-revenue": tables.MONTHLY_REVENUE,
    "category-performance": tables.CATEGORY_PERFORMANCE,
    "region-performance": tables.REGION_PERFORMANCE,
    "company-comparison": tables.COMPANY_COMPARISON,
    "payment-modes": tables.PAYMENT_MODE_SUMMARY,
}
REPORT_NAMES = ("overview", *LISTINGS, "top-products", "categories")


def report(warehouse: Warehouse, name: str, **options) -> DataFrame:
    """Run the report called ``name``.

    ``monthly-revenue`` accepts ``month``; ``top-products`` accepts ``limit`` and ``category``.
    """
    if name not in REPORT_NAMES:
        raise ParameterError(
            f"there is no report {name!r}; choose from {', '.join(REPORT_NAMES)}"
        )
    handlers = {
        "overview": overview,
        "monthly-revenue": monthly_revenue,
        "top-products": top_products,
        "categories": available_categories,
    }
    if name in handlers:
        return handlers[name](warehouse, **options)
    return read_listing(warehouse, LISTINGS[name], **options)


def read_listing(warehouse: Warehouse, table: tables.GoldTable) -> DataFrame:
    """Read a published gold table in its declared sort order."""
    return warehouse.table(table.name).orderBy(*table.order())


def monthly_revenue(warehouse: Warehouse, month: str | None = None) -> DataFrame:
    """Return revenue for all months, or only ``month``. A month without sales returns no rows."""
    monthly_df = read_listing(warehouse, MONTHLY_REVENUE)
    return monthly_df.filter(col("month") == month) if month else monthly_df


def overview(warehouse: Warehouse) -> DataFrame:
    """Return one row with total orders, revenue, date range, and company and category counts."""
    return compute_sales_overview(warehouse.table(PUBLISHED_SILVER))


def compute_sales_overview(sales_df: DataFrame) -> DataFrame:
    """Compute the overview metrics from silver rows.

    Pre-aggregates by company and category, because two distinct counts would triple every row.
    """
    subtotals_df = sales_df.groupBy("source_company", "category").agg(
        count("*").alias("orders"),
        F.sum("line_total_inr").alias("revenue"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    return subtotals_df.agg(
        sum_count("orders").alias("total_orders"),
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("total_revenue_inr"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        count_distinct("source_company").alias("num_companies"),
        count_distinct("category").alias("num_categories"),
    )


def top_products(
    warehouse: Warehouse, limit: int = 15, category: str | None = None
) -> DataFrame:
    """Return the first ``limit`` stored top products, optionally filtered by ``category``.

    The stored table holds only the overall top products, so a category's results may be
    incomplete. If none match, a warning lists the available categories.
    """
    require_positive("limit", limit)
    products_df = warehouse.table(TOP_PRODUCTS.name)
    if category:
        products_df = products_df.filter(col("category") == category)
        if products_df.isEmpty():
            categories = ", ".join(
                row.category for row in available_categories(warehouse).collect()
            )
            logger.warning(
                "no top product is in %r; the categories are: %s", category, categories
            )
    return top_k(products_df, TOP_PRODUCTS.order(), limit)


def available_categories(warehouse: Warehouse) -> DataFrame:
    """Return the categories ``top_products`` can filter by, at most one per stored product."""
    categories_df = warehouse.table(TOP_PRODUCTS.name).select("category").distinct()
    position = row_number().over(Window.orderBy("category")).cast("long")
    return categories_df.select(position.alias("position"), "category")


def read_all_listings(warehouse: Warehouse) -> DataFrame:
    """Union the five listings into one schema with ``report``, ``position`` and ``label``."""

    def normalize_listing(name: str, table: tables.GoldTable) -> DataFrame:
        column_mapping = {table.keys[0]: "label", table.orders_column: "total_orders"}
        sort_key = when(lit(table.by_revenue), col("total_revenue_inr"))
        listing_df = report(warehouse, name).withColumnsRenamed(column_mapping)
        return listing_df.withColumns({"report": lit(name), "ranked_by": sort_key})

    combined_df = union_all(
        [normalize_listing(name, table) for name, table in LISTINGS.items()]
    )
    ranked_df = with_position(
        combined_df, [desc("ranked_by"), "label"], keys=["report"]
    )
    return ranked_df.orderBy("report", "position").select(
        "report",
        "position",
        "label",
        "total_orders",
        "total_units_sold",
        "total_revenue_inr",
        "avg_order_value_inr",
        "pct_of_total_revenue",
    )
