"""Tests for quality checks and analyses, using injected patterns with known expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from salesweave.feeds import COMPANY_A, COMPANY_B
from salesweave.plans.analytics.promotions import compute_promotion_lift
from salesweave.plans.analytics.stockouts import detect_stockouts
from salesweave.plans.incremental.changes import diff_silver
from salesweave.plans.products.brands import compute_brand_concentration
from salesweave.plans.products.launches import build_launch_cohorts
from salesweave.plans.quality.drift import run_label_drift
from salesweave.plans.quality.repairs import list_repairs, apply_repairs
from salesweave.plans.silver.unify import unify
from salesweave.sources.tables import read_catalog, read_sales
from tests.support import (
    company_a_row,
    assert_same_rows,
    company_b_row,
    collect_rows,
    silver,
    write_tables,
)

MONDAY = date(2023, 1, 2)


def test_only_unambiguous_values_are_repaired(spark, tmp_path):
    # The corrupted values are synthetic. All rows land on 1 June 2023.
    expected_repairs = {
        "day": {
            "2023/5/4": "2023-05-04",
            "20230504": "2023-05-04",
            "2023-05-04 10:30": "2023-05-04",
            "05-30-2023": "2023-05-30",
            "12-05-2023": "2023-05-12",
            "12-07-2023": None,
            "2023-04-31": None,
        },
        "quantity": {
            "6 pcs": "6",
            "1,20,000": "120000",
            "१२": "12",
            "two": None,
            "3d": None,
        },
        "price": {
            "₹5": "5",
            "5,50": "5.50",
            "1,200.50": "1200.50",
            "0,125": None,
            "$5": None,
        },
    }
    cases = [
        (field, *case)
        for field, values in expected_repairs.items()
        for case in values.items()
    ]
    rows = [
        company_a_row(n, f"A-{n}", **{field: text})
        for n, (field, text, _) in enumerate(cases)
    ]
    raw = read_sales(spark, write_tables(tmp_path, company_a_sales=rows), COMPANY_A)
    repairs = list_repairs(raw, COMPANY_A).select("raw_value", "repaired_value")
    assert_same_rows(
        collect_rows(repairs),
        [(text, repaired) for _, text, repaired in cases if repaired],
    )


def test_silver_diff_reports_effect_of_repairs(spark, tmp_path):
    # The corrupted values are synthetic.
    rows = [
        company_b_row(1, "B-1"),
        company_b_row(2, None, day="05/04/2023", price="$2.00"),
        company_b_row(3, "B-3", quantity="3 pcs"),
    ]
    raw = read_sales(spark, write_tables(tmp_path, company_b_sales=rows), COMPANY_B)
    strict = unify({COMPANY_B: raw})
    repaired = unify({COMPANY_B: apply_repairs(raw, COMPANY_B)})
    assert {row.order_date for row in repaired.collect()} == {date(2023, 4, 5)}
    assert_same_rows(
        collect_rows(diff_silver(strict, repaired)),
        [
            (None, "changed", "order_date,unit_price_inr", 166),
            ("B-3", "added", None, 249),
        ],
    )
    assert ("B-3", "removed", None, -249) in collect_rows(diff_silver(repaired, strict))


def test_renamed_label_is_detected_as_drift(spark, tmp_path):
    def make_row(row_no: int, month: int, region: str) -> tuple:
        *fields, _, payment_mode, landed_at = company_a_row(row_no, f"A-{row_no}")
        return (*fields, region, payment_mode, landed_at.replace(month=month))

    regions = (
        [(6, "North")] * 3 + [(6, "South")] + [(7, "N"), (7, "South"), (9, "North")]
    )
    rows = [
        make_row(row_no, *month_region) for row_no, month_region in enumerate(regions)
    ]
    drift = run_label_drift(spark, write_tables(tmp_path, company_a_sales=rows))
    drifted = drift.filter("drift_pct > 0")
    assert collect_rows(drifted) == [
        ("Company A", "region", "2023-07", 2, 1, 1, 75, "North", -75)
    ]


def test_promotion_lift_uses_regular_weeks_as_baseline(spark):
    weeks = [(100, 10)] * 8 + [(80, 15)] * 2 + [(95, 10), (0, 500)]
    orders = [
        {
            "order_date": MONDAY + timedelta(weeks=week),
            "unit_price_inr": price,
            "quantity": units,
        }
        for week, (price, units) in enumerate(weeks)
    ]
    missing_decimal_order = {
        "order_date": MONDAY,
        "unit_price_inr": 10_000,
        "quantity": 10,
    }
    for outliers in ([], [missing_decimal_order]):
        (product,) = collect_rows(
            compute_promotion_lift(silver(spark, orders + outliers))
        )
        assert product[2:] == (
            9,
            2,
            Decimal("99.44"),
            80,
            50,
            Decimal("411.12"),
            len(outliers),
        )


def test_stockouts_are_detected_only_for_products_with_steady_sales(spark):
    selling_days = {
        "steady": [*range(28), *range(42, 121)],
        "short pause": [*range(28), *range(30, 121)],
        "rare": [0, 14, 60],
        "seasonal": [*range(28), *range(89, 121)],
        "gone": [-19_000, -19_000, *range(28), 28_000],
    }
    orders = [
        {"product_name": name, "order_date": MONDAY + timedelta(day)}
        for name, days in selling_days.items()
        for day in days
    ]
    gaps = {
        row.product_name: row
        for row in detect_stockouts(silver(spark, orders)).collect()
    }
    probability = pytest.approx((2 / 3) ** 28)
    assert gaps.pop("steady")[2:] == (
        MONDAY + timedelta(28),
        14,
        28,
        probability,
        140,
        "ended",
    )
    other_gaps = {name: (gap.silent_days, gap.kind) for name, gap in gaps.items()}
    assert other_gaps == {"seasonal": (61, "long"), "gone": (93, "open")}


def test_misspelled_or_returning_product_is_not_counted_as_launch(spark, tmp_path):
    orders = [
        ("Acme Green Tea", date(2022, 12, 5)),
        ("Acme Green Tea", date(1970, 1, 1)),
        ("Acme Green Tea", date(2023, 3, 5)),
        ("ACME Gren Tea", date(2023, 4, 5)),
        ("Zed Cola", date(2024, 9, 5)),
    ]
    sales = silver(
        spark, [{"product_name": name, "order_date": day} for name, day in orders]
    )
    listing = (1, "Company A", "Acme Green Tea", "Beverages", None, None)
    catalog = read_catalog(spark, write_tables(tmp_path, product_catalog=[listing]))
    cohorts = sorted(row[:3] for row in build_launch_cohorts(sales, catalog).collect())
    assert cohorts == [
        ("2022-12", 0, 1),
        ("2022-12", 3, 1),
        ("2022-12", 4, 1),
        ("2024-09", 0, 1),
    ]


def test_brands_are_normalized_across_companies(spark):
    orders = [
        {"product_name": "Acme Tea", "quantity": 2},
        {"product_name": "ACME Cola", "source_company": "Company B"},
        {"product_name": "Zed Tea"},
        {"product_name": "Orb Tea", "quantity": -1},
    ]
    concentration = compute_brand_concentration(silver(spark, orders))
    assert collect_rows(concentration) == [("Beverages", 2, 40, "acme", 75, 75, 6250)]
