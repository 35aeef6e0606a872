"""Test physical plans for the shuffles, scans and pruning that determine cost at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit
from salesweave.plans.analytics.rankings import run_top_products_per_category
from salesweave.plans.gold.tables import MONTHLY_REVENUE, TOP_PRODUCTS
from salesweave.plans.incremental.backfill import read_by_month
from salesweave.plans.silver.clean import run_clean_company_a, run_clean_company_b
from salesweave.plans.silver.stored import write_silver
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.sources.keyed_table import KeyedTable
from tests.support import settings


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("job", [run_clean_company_a, run_clean_company_b])
def test_cleaning_uses_no_shuffles_or_python_udfs(spark, odd_dir, job):
    plan = get_physical_plan(job(spark, odd_dir))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_silver_shuffles_once_after_map_side_deduplication(spark, odd_dir):
    plan = get_physical_plan(get_silver_rows(spark, odd_dir))
    assert count_shuffles(plan) == 1 and plan.count("FileScan") == 2
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, odd_dir, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        get_silver_rows(spark, odd_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_monthly_revenue_prunes_unused_columns(spark, odd_dir):
    plan = get_physical_plan(
        MONTHLY_REVENUE.from_sales(get_silver_rows(spark, odd_dir))
    )
    assert not re.search("product_name|itemname|department|salesregion|landed_at", plan)


def test_rankings_apply_limit_before_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        TOP_PRODUCTS.from_sales(get_silver_rows(spark, odd_dir))
    )
    assert re.search(
        r"WindowGroupLimit \[category.*5, Partial",
        get_physical_plan(run_top_products_per_category(spark, odd_dir)),
    )


def test_merge_shuffles_only_incoming_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    batch_df = spark.range(100).select(
        (col("id") % 50).alias("id"), col("id").alias("version"), lit("x").alias("note")
    )
    table.merge(batch_df, "first")
    assert count_shuffles(get_physical_plan(table.read())) == 0
    plan = get_physical_plan(table.winners(batch_df, "second"))
    assert count_shuffles(plan) == 1 and "Bucketed: true" in plan
    assert "note" not in re.search("FileScan.*", plan).group()


def test_month_filter_prunes_partitions(spark, example_dir, lake):
    write_silver(lake, get_silver_rows(spark, example_dir))
    assert re.search(
        r"PartitionFilters: \[.*2023-02",
        get_physical_plan(read_by_month(lake).filter(col("month") == "2023-02")),
    )
