"""Tests of job output against hand-calculated results and expected sort orders."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from salesweave.jobs import find_job
from tests.support import (
    DEFAULT_LANDED_AT,
    company_a_row,
    company_b_row,
    collect_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given input rows and collects ``columns``, sorted."""

    def run_job(job: str, columns: str, a_rows=(), b_rows=(), **tables) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, company_a_sales=a_rows, company_b_sales=b_rows, **tables
        )
        column_names = columns.split()
        return collect_rows(
            find_job(job)(spark, data_dir).select(*column_names).orderBy(*column_names)
        )

    return run_job


def orders(*overrides: dict) -> list[tuple]:
    return [
        company_a_row(row_no, f"A-{row_no}", **fields)
        for row_no, fields in enumerate(overrides)
    ]


def test_late_and_superseded_orders_restate_monthly_revenue(run):
    before_close = datetime(2023, 5, 31, 23, 59)
    at_close = datetime(2023, 6, 1)
    a_rows = [
        company_a_row(1, "A-1", landed=before_close),
        company_a_row(2, "A-2", quantity="2", landed=at_close),
        company_a_row(3, "shared", day="2023-06-02", landed=datetime(2023, 6, 3)),
    ]
    b_rows = [company_b_row(1, "shared", day="05-05-2023", landed=before_close)]
    columns = "month orders_at_close revenue_at_close_inr final_orders restated_inr"
    assert run("monthly_revenue_restatement", columns, a_rows, b_rows) == [
        ("2023-05", 2, 93, 2, -63),
        ("2023-06", 1, 10, 1, 0),
    ]


def test_reverting_to_earlier_values_creates_new_version(run):
    timestamps = [DEFAULT_LANDED_AT + timedelta(days) for days in range(4)]
    a_rows = [
        company_a_row(9 - n, "X", quantity=units, landed=timestamps[n])
        for n, units in enumerate("1121")
    ]
    assert run(
        "order_version_history", "version_no quantity valid_from valid_to", a_rows
    ) == [
        (1, 1, timestamps[0], timestamps[2]),
        (2, 2, timestamps[2], timestamps[3]),
        (3, 1, timestamps[3], None),
    ]


def test_latest_entry_sets_or_removes_label_mapping(run):
    mappings = [
        (1, "Company B", "category", "Cooking Oils", "Oils"),
        (2, "Company B", "category", "Cooking Oils", "Fats"),
        (3, "Company B", "region", "South", "Deccan"),
        (4, "Company B", "region", "South", None),
        (5, "Company C", "region", "South", "Coast"),
    ]
    actual = run(
        "remap_labels",
        "category region changed",
        b_rows=[company_b_row(1, "B")],
        label_maps=mappings,
    )
    assert actual == [("Fats", "Unknown", True)]


def test_price_volume_bridge_separates_volume_and_price_effects(run):
    a_rows = orders(
        {"quantity": "10"},
        {"day": "2024-02-01", "quantity": "12", "price": "11"},
        {"name": "Old", "price": "7"},
        {"day": "2024-06-30", "name": "New", "price": "5"},
        {"day": "2023-07-01", "quantity": "99"},
    )
    columns = "base_revenue_inr volume_effect_inr price_effect_inr new_revenue_inr lost_revenue_inr"
    actual = run("price_volume_bridge", f"{columns} current_revenue_inr", a_rows)
    assert actual == [(107, 20, 12, 5, 7, 137)]


def test_anomaly_baseline_uses_same_weekday_of_prior_weeks(run):
    prices = ["10", "100", "20", "30", "51", "15", "12"]
    days = [date(2023, 1, 2) + timedelta(weeks=week) for week in range(7)]
    a_rows = orders(
        *({"day": str(day), "price": price} for day, price in zip(days, prices))
    )
    assert run(
        "daily_revenue_anomalies", "order_date baseline_inr direction", a_rows
    ) == [
        (days[4], 25, "high"),
        (days[6], 25, "low"),
    ]


def test_rolling_sums_use_calendar_day_windows(run):
    a_rows = orders(
        *({"day": f"2023-03-{day}", "price": str(day)} for day in (1, 7, 8, 29))
    )
    columns = "revenue_inr revenue_7d_inr revenue_28d_inr days_since_previous"
    actual = run("rolling_daily_revenue", columns, a_rows)
    assert actual == [(1, 1, 1, None), (7, 8, 8, 6), (8, 15, 16, 1), (29, 29, 44, 21)]


def test_growth_is_null_when_comparison_month_is_missing(run):
    price_by_date = {
        "2023-01-09": "100",
        "2023-11-09": "160",
        "2023-12-09": "170",
        "2024-01-09": "85",
    }
    a_rows = orders(
        *({"day": day, "price": price} for day, price in price_by_date.items())
    )
    columns = "month mom_growth_pct yoy_growth_pct ytd_revenue_inr"
    assert run("month_over_month_growth", columns, a_rows) == [
        ("2023-01", None, None, 100),
        ("2023-11", None, None, 260),
        ("2023-12", Decimal("6.2"), None, 430),
        ("2024-01", -50, -15, 85),
    ]


def test_payment_mix_tracks_monthly_share_change(run):
    a_rows = orders({"price": "30"}, {}, {"day": "2023-06-05"})
    a_rows[0] = (*a_rows[0][:8], "UPI", DEFAULT_LANDED_AT)
    assert run(
        "payment_mix_trend", "month payment_mode share_pct share_change", a_rows
    ) == [
        ("2023-05", "Cash", 25, None),
        ("2023-05", "UPI", 75, None),
        ("2023-06", "Cash", 100, 75),
    ]


def test_abc_classes_end_exactly_at_cumulative_share_thresholds(run):
    price_by_product = {
        "a": "79",
        "b": "1",
        "c": "15",
        "d": "5",
        "free": "0",
        "e": "81",
        "f": "15",
        "g": "4",
    }
    a_rows = orders(
        *({"name": name, "price": price} for name, price in price_by_product.items())
    )
    actual = run(
        "product_abc_classes", "cumulative_revenue_inr product_name abc_class", a_rows
    )
    assert actual == list(zip([81, 160, 175, 190, 195, 199, 200], "eacfdgb", "AABBCCC"))


def test_arrival_delays_use_exact_percentiles(run):
    a_rows = orders(
        *({"landed": datetime(2023, 5, 5 + delay_days)} for delay_days in (0, 1, 7, 20))
    )
    columns = "sales_rows p50_days p95_days max_days late_rows late_revenue_inr"
    assert run("arrival_delays", columns, a_rows) == [(4, 1, 20, 20, 1, 10)]


def test_category_mismatch_requires_clear_majority(run):
    a_rows = orders(*[{}] * 5, *[{"name": "Split"}] * 5)
    for index in (0, 5, 6):
        a_rows[index] = (*a_rows[index][:4], "Snacks", *a_rows[index][5:])
    assert run("category_mismatches", "order_id usual_category", a_rows) == [
        ("A-0", "Beverages")
    ]


@pytest.mark.parametrize(
    "job, key",
    [
        ("distinct_values", lambda row: row.category),
        ("sort_by_revenue", lambda row: (-row.total_revenue_inr, *row[:3])),
        (
            "sort_chronological",
            lambda row: (
                row.order_date or date.max,
                row.order_id is None,
                row.order_id,
            ),
        ),
    ],
)
def test_jobs_return_rows_in_expected_order(spark, odd_dir, job, key):
    rows = find_job(job)(spark, odd_dir).collect()
    assert len(rows) > 5 and rows == sorted(rows, key=key)
