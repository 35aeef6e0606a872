"""Run reports from raw tables, publishing only the tables each report needs."""

from pyspark.sql import DataFrame, SparkSession

from salesweave.errors import require_positive
from salesweave.plans.gold.tables import (
    MONTHLY_REVENUE,
    TOP_PRODUCTS,
    GoldTable,
    dimension_totals,
)
from salesweave.plans.reports import reports
from salesweave.plans.reports.publish import PUBLISHED_SILVER
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage
from salesweave.sources.warehouse import Warehouse


def _build_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.of(Lake(spark))
    warehouse.publish(PUBLISHED_SILVER, get_silver_rows(spark, data_dir))
    return warehouse


def _build_top_products_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.of(Lake(spark))
    warehouse.publish(
        TOP_PRODUCTS.name, TOP_PRODUCTS.from_sales(get_silver_rows(spark, data_dir))
    )
    return warehouse


def _build_summary_warehouse(
    spark: SparkSession, data_dir: str, *tables: GoldTable
) -> Warehouse:
    warehouse = Warehouse.of(Lake(spark))
    totals_df = stage(dimension_totals(get_silver_rows(spark, data_dir)))
    warehouse.release({table.name: table.from_totals(totals_df) for table in tables})
    return warehouse


def _build_listing_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return reports.report(
        _build_summary_warehouse(spark, data_dir, reports.LISTINGS[name]), name
    )


def run_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver table and read it back from the warehouse by name."""
    return _build_silver_warehouse(spark, data_dir).table(PUBLISHED_SILVER)


def run_report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, revenue, date range, companies and categories across both companies."""
    return reports.overview(_build_silver_warehouse(spark, data_dir))


def run_report_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly, category, region, company and payment reports in one DataFrame."""
    return reports.read_all_listings(
        _build_summary_warehouse(spark, data_dir, *reports.LISTINGS.values())
    )


def run_report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in chronological order."""
    return _build_listing_report(spark, data_dir, "monthly-revenue")


def run_report_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories ranked by revenue."""
    return _build_listing_report(spark, data_dir, "category-performance")


def run_report_region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions ranked by revenue."""
    return _build_listing_report(spark, data_dir, "region-performance")


def run_report_company_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics for each company."""
    return _build_listing_report(spark, data_dir, "company-comparison")


def run_report_payment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment modes ranked by revenue."""
    return _build_listing_report(spark, data_dir, "payment-modes")


def run_report_single_month(
    spark: SparkSession, data_dir: str, month: str = "2023-06"
) -> DataFrame:
    """Return the order count and revenue for ``month``."""
    return reports.monthly_revenue(
        _build_summary_warehouse(spark, data_dir, MONTHLY_REVENUE), month
    )


def run_report_top_products(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return up to ``limit`` best-selling products."""
    require_positive("limit", limit)
    return reports.top_products(_build_top_products_warehouse(spark, data_dir), limit)


def run_report_top_products_in_category(
    spark: SparkSession, data_dir: str, category: str = "Snacks", limit: int = 5
) -> DataFrame:
    """Return up to ``limit`` of the stored top products, filtered by ``category``."""
    require_positive("limit", limit)
    return reports.top_products(
        _build_top_products_warehouse(spark, data_dir), limit, category
    )


def run_report_available_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories in the top products table."""
    return reports.available_categories(_build_top_products_warehouse(spark, data_dir))
