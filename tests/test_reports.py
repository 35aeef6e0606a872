"""Tests for warehouse publishing, reports and the CLI."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from salesweave.cli import main
from salesweave.errors import SPARK_ERRORS, NotPublishedError, ParameterError
from salesweave.plans.reports.health import check_warehouse
from salesweave.plans.reports.publish import (
    PUBLISHED_TABLES,
    build_lake_with_gold,
    publish,
)
from salesweave.plans.reports.reports import REPORT_NAMES, report
from salesweave.sources.lake import Lake
from salesweave.sources.warehouse import Warehouse
from tests.support import collect_rows


@pytest.fixture(scope="module")
def built(spark, example_dir, tmp_path_factory) -> Lake:
    return build_lake_with_gold(
        spark, example_dir, str(tmp_path_factory.mktemp("reports"))
    )


@pytest.fixture(scope="module")
def warehouse(built) -> Warehouse:
    published_warehouse = Warehouse.of(built)
    publish(built, published_warehouse)
    return published_warehouse


def test_overview(warehouse):
    (row,) = collect_rows(report(warehouse, "overview"))
    assert " ".join(map(str, row)) == "7 888.03 2023-01-05 2023-03-01 2 6"


@pytest.mark.parametrize(
    "name, labels",
    [
        ("monthly-revenue", ["2023-01", "2023-02", "2023-03", "NaT"]),
        (
            "category-performance",
            ["Edible Oils", "Beverages", "Home Care", "Staples", "Unmapped", "Snacks"],
        ),
        ("region-performance", ["North Zone", "Unknown", "Central", "West Zone"]),
        ("company-comparison", ["Company A", "Company B"]),
        ("payment-modes", ["UPI", "Cash", "Card", "Credit"]),
    ],
)
def test_reports_return_rows_in_expected_order(warehouse, name, labels):
    assert [row[0] for row in report(warehouse, name).collect()] == labels


@pytest.mark.parametrize(
    "month, rows",
    [("2023-02", 1), ("2023-2", 0), ("x' OR '1'='1", 0), ("", 4), (None, 4)],
)
def test_month_filter_is_treated_as_literal(warehouse, month, rows):
    assert report(warehouse, "monthly-revenue", month=month).count() == rows


def test_top_products_by_limit_and_category(warehouse, caplog):
    def get_top_products(**options):
        return collect_rows(
            report(warehouse, "top-products", **options).select(
                "position", "product_name"
            )
        )

    assert (
        get_top_products(limit=2)
        == get_top_products(limit=2, category="")
        == [(1, "Oil"), (2, "Tea")]
    )
    assert len(get_top_products(limit=99)) == 6
    assert get_top_products(category="Staples") == [(1, "Rice")]
    assert get_top_products(category="staples") == []
    assert "Beverages, Edible Oils, Home Care, Snacks, Staples, Unmapped" in caplog.text


def test_invalid_requests_fail_before_reading_data(lake):
    unpublished_warehouse = Warehouse.of(lake)
    with pytest.raises(ParameterError, match="limit"):
        report(unpublished_warehouse, "top-products", limit=0)
    with pytest.raises(ParameterError, match="payment-modes"):
        report(unpublished_warehouse, "profits")
    with pytest.raises(ParameterError):
        unpublished_warehouse.table("../elsewhere")
    for name in REPORT_NAMES:
        with pytest.raises(NotPublishedError):
            report(unpublished_warehouse, name)


def test_skipped_table_is_dropped_without_affecting_others(
    spark, built, tmp_path, caplog
):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), "shop")
    region_tables = {"region_performance": PUBLISHED_TABLES["region_performance"]}
    warehouse.publish("notes", spark.range(3))
    publish(built, warehouse, region_tables)
    assert (
        spark.sql("SELECT * FROM shop.region_performance").schema
        == built.read(*region_tables.values()).schema
    )

    status_df = publish(built, warehouse, {"region_performance": "gold/lost"})
    assert collect_rows(status_df) == [("region_performance", "skipped", None)]
    assert "skipping region_performance" in caplog.text
    assert [table.name for table in spark.catalog.listTables("shop")] == ["notes"]
    with pytest.raises(NotPublishedError):
        warehouse.table("region_performance")

    assert collect_rows(publish(built, warehouse, region_tables)) == [
        ("region_performance", "loaded", 4)
    ]
    assert warehouse.table("notes").count() == 3


def test_release_and_rollback_are_atomic(spark, lake):
    warehouse = Warehouse.of(lake, "releases")

    def get_release_and_row_counts() -> list[int]:
        counts = [spark.table(f"releases.{name}").count() for name in "ab"]
        return [warehouse.served().number, *counts]

    warehouse.release({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(1).select(
        raise_error("made to fail").cast("long").alias("id")
    )
    with pytest.raises(SPARK_ERRORS):
        warehouse.release({"a": spark.range(3), "b": failing_df})
    assert get_release_and_row_counts() == [1, 1, 2]
    warehouse.release({"a": spark.range(3), "b": spark.range(4).toDF("renamed")})
    assert get_release_and_row_counts() == [2, 3, 4]
    warehouse.roll_back()
    assert get_release_and_row_counts() == [1, 1, 2]
    with pytest.raises(NotPublishedError, match="no earlier release"):
        warehouse.roll_back()


def test_corrupt_table_fails_only_its_report_with_one_line_error(built, lake, capsys):
    warehouse = Warehouse.of(lake, "damaged")
    assert {row.status for row in check_warehouse(warehouse).collect()} == {
        "no_warehouse"
    }
    publish(built, warehouse)
    for file_uri in warehouse.table("monthly_revenue").inputFiles():
        Path(urlparse(file_uri).path).write_text(
            "made up for the test, and not Parquet"
        )

    (failed_check,) = check_warehouse(warehouse).filter("status != 'ok'").collect()
    assert failed_check[:3] == ("monthly-revenue", "storage_error", None)
    assert failed_check.message.startswith("monthly_revenue in the warehouse damaged")
    capsys.readouterr()
    assert (
        main(
            ["--lake", lake.root, "--database", "damaged", "report", "monthly-revenue"]
        )
        == 1
    )
    assert len(capsys.readouterr().err.splitlines()) == 1


def test_published_table_is_readable_without_catalog_entry(spark, warehouse):
    spark.sql(f"DROP TABLE {warehouse.full_name('monthly_revenue')}")
    assert warehouse.table("monthly_revenue").count() == 4


def test_cli_runs_end_to_end_from_exports_to_report(spark, tmp_path, capsys):
    # Both exports contain synthetic test data.
    (tmp_path / "a.csv").write_text(
        "order_id,order_date,product_name,category,quantity,unit_price_inr,region,payment_mode\n"
        "A-1,2023-06-05,Tea,Beverages,2,10.00,,Cash\n"
    )
    (tmp_path / "b.json").write_text(
        '[{"transactionId": "B-1", "txnDate": "07-06-2023", "qtySold": 1, "unitPriceUsd": 2}]'
    )

    def run_cli(*args) -> tuple[int, str]:
        exit_code = main(["--lake", str(tmp_path / "lake"), *map(str, args)])
        return exit_code, "".join(capsys.readouterr())

    exit_code, output = run_cli("report", "overview")
    assert exit_code == 1 and "not published" in output
    exit_code, output = run_cli(
        "refresh", "--exports", tmp_path / "a.csv", tmp_path / "b.json"
    )
    assert exit_code == 0 and "the warehouse salesweave serves release 1" in output
    exit_code, output = run_cli("report", "monthly-revenue", "--month", "2023-06")
    assert exit_code == 0 and "186.00" in output and "93.00" in output
    exit_code, output = run_cli("report", "monthly-revenue", "--month", "June")
    assert exit_code == 0 and "YYYY-MM" in output
    assert run_cli("report", "top-products", "--limit", "0")[0] == 1
    with pytest.raises(SystemExit):
        run_cli("report", "profits")
