"""Reconcile each stored gold table against the stored silver table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from salesweave.functions.measures import sum_count, sum_money
from salesweave.operators.aggregates import union_all
from salesweave.plans.gold.build import build_gold
from salesweave.plans.gold.tables import GOLD_TABLES, GoldTable, with_month
from salesweave.plans.silver.stored import read_silver
from salesweave.plans.silver.unify import build_silver_lake
from salesweave.sources.lake import Lake


def reconcile_gold(lake: Lake) -> DataFrame:
    """Report each gold table's included and excluded revenue, and whether their sum matches silver.

    Every measure except ``gold_revenue_inr`` is computed from silver alone, so a stale or corrupt
    gold table fails reconciliation.
    """
    sales = read_silver(lake)
    control_totals = array(*(_silver_control_totals(table) for table in GOLD_TABLES))
    entries = [
        with_month(sales)
        .agg(control_totals.alias("accounts"))
        .select(inline("accounts"))
    ]
    revenue = col("total_revenue_inr")
    for table in GOLD_TABLES:
        name = lit(table.name).alias("table_name")
        entries.append(
            lake.read(table.stored_as).select(name, revenue.alias("gold_revenue_inr"))
        )
        if table.limit is not None:
            top_rows = table.from_sales(sales)
            entries.append(
                top_rows.select(name, (-revenue).alias("below_cut_revenue_inr"))
            )

    amount_columns = (
        "null_key_revenue_inr",
        "below_cut_revenue_inr",
        "silver_revenue_inr",
    )
    totals = (
        union_all(entries)
        .groupBy("table_name")
        .agg(
            sum_money("gold_revenue_inr").alias("gold_revenue_inr"),
            sum_count("null_key_rows").alias("null_key_rows"),
            *(sum_money(name).alias(name) for name in amount_columns),
        )
    )
    excluded_revenue = col("null_key_revenue_inr") + col("below_cut_revenue_inr")
    accounted_revenue = col("gold_revenue_inr") + excluded_revenue
    return totals.withColumn("balanced", accounted_revenue == col("silver_revenue_inr"))


def _silver_control_totals(table: GoldTable) -> Column:
    """Return a table's control totals. The caller subtracts top-N revenue from ``below_cut``."""
    has_null_key = reduce(or_, (col(key).isNull() for key in table.keys))
    subject_to_limit = ~has_null_key & lit(table.limit is not None)
    revenue = col("line_total_inr")
    return struct(
        lit(table.name).alias("table_name"),
        count_if(has_null_key).alias("null_key_rows"),
        sum_money(when(has_null_key, revenue)).alias("null_key_revenue_inr"),
        sum_money(when(subject_to_limit, revenue)).alias("below_cut_revenue_inr"),
        sum_money(revenue).alias("silver_revenue_inr"),
    )


def run_gold_reconciliation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build silver and gold, and reconcile the stored tables."""
    lake = build_silver_lake(spark, data_dir, lake_dir)
    build_gold(lake, export=False)
    return reconcile_gold(lake)
