"""Cohort analysis of product sales by launch month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trunc

from salesweave.functions.dates import month_key, month_number
from salesweave.functions.measures import sum_money, total_revenue_inr
from salesweave.functions.numbers import percentage
from salesweave.functions.product_names import normalize_product_name
from salesweave.operators.aggregates import summarize
from salesweave.operators.joins import lookup_join
from salesweave.plans.analytics.trading_period import filter_to_trading_period
from salesweave.plans.products.misspellings import resolve_misspellings
from salesweave.plans.silver.unify import stage_silver_rows
from salesweave.schema import PRODUCT_KEYS_NAME_FIRST, PRODUCT_KEYS
from salesweave.sources.scratch import stage
from salesweave.sources.tables import read_catalog


def build_launch_cohorts(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the count and revenue of selling products by launch month and age in months.

    A product's launch month is that of its first sale in the company's full trading period, so the
    earliest cohort holds the pre-existing products. Returns are excluded. Names are normalized for
    case and whitespace, and misspelled names are resolved to their listing. Partitions of both
    windows contain one row per month.
    """
    order_count = count("*").alias("orders")
    positive_sales = sales.filter(col("quantity") > 0)
    daily_sales = stage(
        summarize(
            positive_sales,
            [*PRODUCT_KEYS, "order_date"],
            order_count,
            total_revenue_inr(),
        )
    )
    resolved = lookup_join(
        filter_to_trading_period(daily_sales),
        _resolve_listed_names(sales, catalog),
        PRODUCT_KEYS,
    )
    normalized_name = normalize_product_name(coalesce("listed_name", "product_name"))
    monthly_sales = summarize(
        resolved.withColumns(
            {"product_name": normalized_name, "start": trunc("order_date", "month")}
        ),
        [*PRODUCT_KEYS, "start"],
        sum_money("total_revenue_inr").alias("total_revenue_inr"),
    )
    launch_month = F.min("start").over(Window.partitionBy(*PRODUCT_KEYS_NAME_FIRST))
    age_months = month_number("start") - month_number("launch")
    cohorts = (
        monthly_sales.withColumn("launch", launch_month)
        .groupBy(
            month_key("launch").alias("launch_month"), age_months.alias("age_months")
        )
        .agg(
            count("*").alias("selling_products"),
            sum_money("total_revenue_inr").alias("total_revenue_inr"),
        )
    )
    # Every product sells in its launch month, so the maximum monthly count is the cohort size.
    cohort_size = F.max("selling_products").over(Window.partitionBy("launch_month"))
    return cohorts.withColumn("launched_products", cohort_size).withColumn(
        "selling_pct", percentage(col("selling_products"), col("launched_products"))
    )


def _resolve_listed_names(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    listed_names = catalog.select(
        "listing_id", col("product_name").alias("listed_name")
    )
    matched = resolve_misspellings(sales, catalog).join(listed_names, "listing_id")
    return stage(matched.select(*PRODUCT_KEYS, "listed_name"))


def run_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product retention and revenue for each monthly launch cohort."""
    columns = (*PRODUCT_KEYS, "order_date", "quantity", "line_total_inr")
    sales = stage_silver_rows(spark, data_dir, *columns)
    return build_launch_cohorts(sales, read_catalog(spark, data_dir))
