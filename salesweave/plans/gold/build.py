"""Build gold tables from the stored silver table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from salesweave.errors import require_positive
from salesweave.functions.measures import sum_count, sum_money
from salesweave.operators.aggregates import union_all
from salesweave.operators.concurrency import run_concurrently
from salesweave.plans.gold import tables
from salesweave.plans.gold.tables import DIMENSIONS, GOLD_TABLES, GoldTable
from salesweave.plans.silver.stored import read_silver
from salesweave.plans.silver.unify import build_silver_lake
from salesweave.sources.csv_export import write_csv
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage


def build_table(table: GoldTable, lake: Lake) -> DataFrame:
    """Overwrite one gold table, reading only the silver columns that it needs."""
    return lake.write(table.stored_as, table.from_sales(read_silver(lake)))


def build_gold(lake: Lake, export: bool = True) -> dict[GoldTable, DataFrame]:
    """Overwrite all six gold tables and, if ``export`` is set, their sorted CSV exports.

    Silver is scanned twice rather than six times: once by product, and once for the totals by
    dimension from which the other five tables are rolled up.
    """
    sales = read_silver(lake)
    totals = stage(tables.dimension_totals(sales))

    def build(table: GoldTable) -> DataFrame:
        can_roll_up = set(table.keys) <= set(DIMENSIONS)
        df = table.from_totals(totals) if can_roll_up else table.from_sales(sales)
        stored = lake.write(table.stored_as, df)
        if export:
            write_csv(stored, lake.path(f"export/{table.name}"), table.order())
        return stored

    return run_concurrently(lake.spark, build, GOLD_TABLES)


def describe_gold(gold_tables: dict[GoldTable, DataFrame]) -> DataFrame:
    """Return each table's row count, total orders (null if not tracked) and total revenue."""

    def describe(table: GoldTable, df: DataFrame) -> DataFrame:
        orders = sum_count(table.orders_column) if table.orders_column else lit(None)
        return df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            orders.cast("long").alias("total_orders"),
            sum_money("total_revenue_inr").alias("total_revenue_inr"),
        )

    return union_all([describe(table, df) for table, df in gold_tables.items()])


def run_build_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and export all gold tables, and return a summary of each."""
    return describe_gold(build_gold(build_silver_lake(spark, data_dir, lake_dir)))


def run_monthly_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the table of orders, revenue and average order value per month."""
    return build_table(
        tables.MONTHLY_REVENUE, build_silver_lake(spark, data_dir, lake_dir)
    )


def run_category_performance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the table of units, revenue, orders and average order value per category."""
    return build_table(
        tables.CATEGORY_PERFORMANCE, build_silver_lake(spark, data_dir, lake_dir)
    )


def run_region_performance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the table of orders and revenue per region."""
    return build_table(
        tables.REGION_PERFORMANCE, build_silver_lake(spark, data_dir, lake_dir)
    )


def run_company_comparison(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build totals per company. A shared order id counts for the company kept by deduplication."""
    return build_table(
        tables.COMPANY_COMPARISON, build_silver_lake(spark, data_dir, lake_dir)
    )


def run_payment_mode_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the table of orders, revenue and revenue share per payment mode."""
    return build_table(
        tables.PAYMENT_MODE_SUMMARY, build_silver_lake(spark, data_dir, lake_dir)
    )


def run_top_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, top_n: int = 15
) -> DataFrame:
    """Build the table of the ``top_n`` products by revenue."""
    require_positive("top_n", top_n)
    table = replace(tables.TOP_PRODUCTS, limit=top_n)
    return build_table(table, build_silver_lake(spark, data_dir, lake_dir))
