"""Tests for consolidating raw feeds into silver and gold, against hand-computed results."""

import csv
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from salesweave.errors import FeedError, IntegrityError
from salesweave.feeds import COMPANY_A
from salesweave.plans.gold import build, star_schema, tables
from salesweave.plans.gold.cube import run_sales_cube
from salesweave.plans.gold.reconciliation import reconcile_gold
from salesweave.plans.quality.quarantine import (
    QUARANTINE_TABLE,
    run_quarantine_dropped_rows,
)
from salesweave.plans.silver.export import SILVER_EXPORT, export_silver
from salesweave.plans.silver.label_maps import run_onboard_third_company
from salesweave.plans.silver.stored import read_silver, write_silver
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.sources.lake import Lake
from tests.support import (
    company_a_row,
    assert_matches_sql,
    company_b_row,
    collect_rows,
    silver,
    write_tables,
)


def read_export_lines(lake: Lake, name: str) -> list[str]:
    """Read the lines of an export's CSV files without Spark, keeping only the first header."""
    files = [
        path.read_text("utf-8").splitlines()
        for path in sorted(Path(lake.path(name)).glob("*.csv"))
    ]
    return files[0][:1] + [line for lines in files for line in lines[1:]]


def test_raw_tables_take_precedence_over_stored_silver(spark, tmp_path):
    data_dir = write_tables(tmp_path, company_a_sales=[company_a_row(1, "fresh")])
    write_silver(Lake(spark, data_dir), silver(spark, [{"order_id": "stale"}]))
    assert collect_rows(get_silver_rows(spark, data_dir).select("order_id")) == [
        ("fresh",)
    ]


def test_multi_file_export_is_sorted_in_filename_order(
    spark, odd_dir, lake, as_if_large
):
    write_silver(lake, get_silver_rows(spark, odd_dir))
    export_silver(lake)
    files = sorted(Path(lake.path(SILVER_EXPORT)).glob("*.csv"))
    dates = []
    for path in files:
        with path.open(encoding="utf-8", newline="") as csv_file:
            dates += [
                record["order_date"] or "undated" for record in csv.DictReader(csv_file)
            ]
    assert (
        len(files) > 1
        and dates == sorted(dates)
        and len(dates) == read_silver(lake).count()
    )


def test_maximum_amounts_sum_without_precision_loss(spark, tmp_path):
    max_values = {"quantity": "9999999", "price": "9999999.99"}
    data_dir = write_tables(
        tmp_path,
        company_a_sales=[company_a_row(1, "A-1", **max_values)],
        company_b_sales=[company_b_row(n, f"B-{n}", **max_values) for n in range(50)],
    )
    line_total_a = 9999999 * Decimal("9999999.99")
    line_total_b = 9999999 * Decimal("829999999.17")
    assert sorted(collect_rows(build.run_company_comparison(spark, data_dir))) == [
        ("Company A", 1, 9999999, line_total_a, line_total_a),
        ("Company B", 50, 50 * 9999999, 50 * line_total_b, line_total_b),
    ]


def test_top_products_breaks_ties_by_name_and_respects_limit(spark):
    sales = silver(
        spark, [{"product_name": name} for name in ("b", "a", "B", "é", None)]
    )
    top_products = replace(tables.TOP_PRODUCTS, limit=3).from_sales(sales)
    assert [row.product_name for row in top_products.collect()] == ["B", "a", "b"]


def test_reconciliation_detects_stale_gold_table(spark, lake):
    write_silver(lake, silver(spark, [{}, {"payment_mode": None}]))
    build.build_gold(lake, export=False)
    write_silver(lake, silver(spark, [{}, {"payment_mode": None, "quantity": 2}]))
    balanced = reconcile_gold(lake).filter("balanced").select("table_name")
    assert collect_rows(balanced) == [("payment_mode_summary",)]


def test_quarantine_preserves_raw_fields(spark, example_dir, lake):
    run_quarantine_dropped_rows(spark, example_dir, lake.root)
    row = lake.read(QUARANTINE_TABLE).filter(col("order_id") == "B-5").first()
    raw_fields = (row.raw_order_date, row.raw_category, row.raw_quantity)
    assert raw_fields == ("2023-01-09", "Pet Care", "abc")


def test_star_schema_validation_rejects_missing_or_duplicate_dimension_rows(
    spark, lake
):
    star = star_schema.write_star_schema(
        silver(spark, [{}, {"product_name": None, "category": "Tea"}]), lake
    )
    with pytest.raises(IntegrityError, match="has 2"):
        star_schema.validate_star_schema(
            star._replace(dates=star.dates.union(star.dates))
        )
    with pytest.raises(IntegrityError, match="has 0"):
        star_schema.validate_star_schema(star._replace(products=star.products.limit(1)))


@pytest.mark.parametrize(
    "change",
    [
        {"fields": {"order_id": "id"}},
        {"inr_per_unit": 83.0},
        {"vocabularies": {"quantity": {}}},
        {"stripped": ("order_date",)},
    ],
)
def test_invalid_feed_definition_is_rejected(change):
    with pytest.raises(FeedError):
        replace(COMPANY_A, **change)
