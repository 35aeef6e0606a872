"""Basic operations behind the gold tables and reports, each run over the full silver dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesweave.functions.measures import sales_totals, total_revenue_inr
from salesweave.operators.aggregates import drop_nulls, summarize, with_share_of_total
from salesweave.operators.ranking import desc_with_tie_breakers, top_k
from salesweave.plans.gold.tables import (
    MONTHLY_REVENUE,
    TOP_PRODUCTS,
    GoldTable,
    product_totals,
)
from salesweave.plans.reports.reports import compute_sales_overview
from salesweave.plans.silver.export import chronological_order
from salesweave.plans.silver.report import quality_by_feed, transform_report
from salesweave.plans.silver.stored import read_silver
from salesweave.plans.silver.unify import (
    read_conformed_rows,
    build_silver_lake,
    get_silver_rows,
)
from salesweave.sources.csv_export import read_csv, write_csv
from salesweave.sources.lake import Lake

_ROW_COUNT_COLUMNS = ("raw_rows", "cleaned_rows", "duplicates_dropped", "final_rows")


def run_scan_silver(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the silver table and read it back with its declared schema, as downstream jobs do."""
    return read_silver(build_silver_lake(spark, data_dir, lake_dir))


def run_sink_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export product totals to CSV by descending revenue and read the files back."""
    totals_df = product_totals(get_silver_rows(spark, data_dir))
    export_path = Lake(spark, lake_dir).path("export/products")
    write_csv(totals_df, export_path, TOP_PRODUCTS.order())
    return read_csv(spark, export_path, totals_df.schema)


def run_filter_equals(
    spark: SparkSession, data_dir: str, column: str = "category", value: str = "Snacks"
) -> DataFrame:
    """Return orders where ``column`` equals ``value`` (case-sensitive)."""
    return get_silver_rows(spark, data_dir).filter(col(column) == value)


def run_group_aggregate(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("category", "region")
) -> DataFrame:
    """Aggregate orders, units and revenue by ``keys``, excluding rows with a null key."""
    return summarize(get_silver_rows(spark, data_dir), keys, *sales_totals())


def run_global_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, total revenue, and first and last order dates."""
    return compute_sales_overview(get_silver_rows(spark, data_dir)).drop(
        "num_companies", "num_categories"
    )


def run_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of companies and categories."""
    return compute_sales_overview(get_silver_rows(spark, data_dir)).select(
        "num_companies", "num_categories"
    )


def run_distinct_values(
    spark: SparkSession, data_dir: str, column: str = "category"
) -> DataFrame:
    """Return the sorted distinct non-null values of ``column``."""
    values_df = drop_nulls(get_silver_rows(spark, data_dir), column).select(column)
    return values_df.distinct().orderBy(column)


def run_avg_order_value(
    spark: SparkSession,
    data_dir: str,
    keys: tuple[str, ...] = ("source_company", "region"),
) -> DataFrame:
    """Compute revenue per order by ``keys``. Unlike ``avg``, this counts unpriced orders."""
    table = GoldTable("order_values", keys, MONTHLY_REVENUE.measures)
    return table.from_sales(get_silver_rows(spark, data_dir))


def run_share_of_total(
    spark: SparkSession, data_dir: str, column: str = "region"
) -> DataFrame:
    """Compute revenue and share of total revenue for each value of ``column``."""
    revenue_df = summarize(
        get_silver_rows(spark, data_dir), [column], total_revenue_inr()
    )
    return with_share_of_total(revenue_df, "total_revenue_inr", "pct_of_total_revenue")


def run_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable dates, missing quantities and regions, and unmapped categories per feed."""
    return quality_by_feed(read_conformed_rows(spark, data_dir))


def run_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and final row counts across cleaning and deduplication."""
    report_df = transform_report(read_conformed_rows(spark, data_dir))
    return report_df.filter(col("metric").isin(*_ROW_COUNT_COLUMNS))


def run_sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all orders by ascending date, with null dates last."""
    return get_silver_rows(spark, data_dir).orderBy(*chronological_order())


def run_sort_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all products by descending revenue."""
    return product_totals(get_silver_rows(spark, data_dir)).orderBy(
        *TOP_PRODUCTS.order()
    )


def run_top_k(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` orders by line total."""
    return top_k(
        get_silver_rows(spark, data_dir),
        desc_with_tie_breakers("line_total_inr", "order_id"),
        k,
    )
