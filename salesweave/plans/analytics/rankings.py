"""Rankings over the full product catalog, which cannot be derived from the stored top 15."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from salesweave.operators.ordered_groups import with_running_sums
from salesweave.operators.ranking import top_k_per_key
from salesweave.plans.gold.tables import TOP_PRODUCTS, product_totals
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import MONEY_TOTAL_TYPE, PRODUCT_RANKING_KEYS


def top_products_per_category(sales_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` products by revenue in each category."""
    return top_k_per_key(
        product_totals(sales_df), ["category"], TOP_PRODUCTS.order(), limit
    )


def assign_abc_classes(
    sales_df: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue and add their cumulative revenue and ABC class.

    A product is in class A if higher-ranked products account for less than ``a_pct`` of total
    revenue, in class B if they account for less than ``b_pct``, and in class C otherwise.
    """
    revenue = col("total_revenue_inr")
    products_df = product_totals(sales_df).filter(revenue > 0).drop("total_units_sold")
    ranked_df = with_running_sums(
        products_df, TOP_PRODUCTS.order(), {"position": lit(1), "running": revenue}
    )
    cumulative_revenue = col("running").cast(MONEY_TOTAL_TYPE)
    grand_total = col("running_in_all").cast(MONEY_TOTAL_TYPE)
    preceding_revenue_scaled = (cumulative_revenue - revenue) * 100
    return ranked_df.select(
        *PRODUCT_RANKING_KEYS,
        revenue,
        "position",
        cumulative_revenue.alias("cumulative_revenue_inr"),
        when(preceding_revenue_scaled < grand_total * a_pct, "A")
        .when(preceding_revenue_scaled < grand_total * b_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def run_top_products_per_category(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top products by revenue in each category across both companies."""
    return top_products_per_category(get_silver_rows(spark, data_dir), limit)


def run_product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC revenue classes to the products in the merged catalog."""
    return assign_abc_classes(get_silver_rows(spark, data_dir))
