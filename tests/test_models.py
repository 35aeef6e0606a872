"""Test models and estimators against exact results or held-out accuracy."""

import math
import statistics
from datetime import date, timedelta

import numpy as np
import pytest

from salesweave.plans.models import (
    categories,
    forecast,
    price_index,
    quantities,
    seasons,
)
from salesweave.plans.models.elasticity import estimate_price_elasticity
from tests.support import company_a_row, collect_rows, silver, write_tables


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_price_index_covers_only_months_linked_by_shared_products(spark):
    prices = [
        ("tea", 1, 10),
        ("tea", 2, 20),
        ("oil", 2, 100),
        ("oil", 3, 150),
        ("rice", 4, 7),
        ("tea", 5, 0),
    ]
    sales_df = silver(
        spark,
        [
            {
                "product_name": name,
                "order_date": date(2023, month, 1),
                "unit_price_inr": price,
            }
            for name, month, price in prices
        ],
    )
    index = {
        row.month: row.price_index
        for row in price_index.price_index(sales_df).collect()
    }
    assert index == pytest.approx(
        {"2023-01": 50, "2023-02": 100, "2023-03": 150, "2023-04": None}
    )
    assert price_index.price_index(sales_df.limit(0)).isEmpty()


def test_price_index_handles_thousands_of_outlier_months(spark):
    prices = {date(1700 + n // 12, n % 12 + 1, 1): 10 + n % 7 for n in range(4000)}
    sales_df = silver(
        spark, [{"order_date": day, "unit_price_inr": prices[day]} for day in prices]
    )
    index = {
        row.month: row.price_index
        for row in price_index.price_index(sales_df).collect()
    }
    assert index == pytest.approx(
        {f"{day:%Y-%m}": 10 * price for day, price in prices.items()}
    )


def test_elasticity_ignores_price_differences_between_products(spark):
    observations = [
        ("tea", 10, 400),
        ("tea", 20, 100),
        ("oil", 1000, 4000),
        ("oil", 2000, 1000),
    ]
    orders = [
        {"product_name": name, "unit_price_inr": price, "quantity": units}
        for name, price, units in observations
    ]
    orders += [
        {"product_name": "soap", "category": "Home Care", "quantity": units}
        for units in (1, 9)
    ]
    elasticities = {
        row.category: row.elasticity
        for row in estimate_price_elasticity(silver(spark, orders)).collect()
    }
    assert elasticities == pytest.approx({"Beverages": -2, "Home Care": None})


def test_classifier_is_fitted_on_training_split_only(spark):
    def predict_categories(labels: dict) -> dict:
        sales_df = silver(
            spark,
            [
                {"product_name": name, "category": label}
                for name, label in labels.items()
            ],
        )
        return {
            row.product_name: row.predicted_category
            for row in categories.predict_unmapped_categories(sales_df).collect()
        }

    assert predict_categories({"chips": "Snacks", "tea": "Unmapped"}) == {
        "chips": None,
        "tea": None,
    }
    predictions = predict_categories(
        {
            "chips": "Snacks",
            "red tea": "Beverages",
            "green tea": "Beverages",
            "soap": "Home Care",
            "SOAP 2": None,
            "42": "",
        }
    )
    assert predictions["chips"] == predictions["42"] == "Beverages"
    assert predictions["SOAP 2"] == "Home Care"


def test_held_out_quantities_are_excluded_from_training(spark, tmp_path):
    scoring_rows = [
        company_a_row(10, "A-1", quantity="5000"),
        company_a_row(11, None, name=None, quantity="x", price=None),
    ]
    for case_name, training_rows, expected in (
        ("none", [], 1),
        (
            "some",
            [
                company_a_row(1, "A-2", quantity="4"),
                company_a_row(2, "A-3", quantity="-1"),
            ],
            4,
        ),
    ):
        data_dir = write_tables(
            tmp_path / case_name, company_a_sales=scoring_rows + training_rows
        )
        result_df = quantities.run_estimate_missing_quantities(spark, data_dir)
        assert sorted(
            collect_rows(result_df.select("split", "estimated_quantity"))
        ) == [
            ("predict", expected),
            ("test", expected),
        ]


def test_forecast_uses_only_historical_data(spark):
    start_date = date(2024, 1, 1)
    end_date = date(2024, 2, 25)
    past_orders = [
        {"order_date": start_date + timedelta(n), "quantity": 10} for n in range(56)
    ]
    past_orders += [
        {"order_date": end_date, "category": "Returns", "quantity": -5},
        {"order_date": None},
    ]
    future_orders = [
        {"order_date": end_date + timedelta(1), "quantity": 999, "category": category}
        for category in ("Beverages", "New")
    ]
    result_df = forecast.forecast_units(
        silver(spark, past_orders + future_orders), start_date, end_date, horizon=1
    )
    assert sorted(collect_rows(result_df.drop("forecast_date"))) == [
        ("Beverages", 999, 10.0),
        ("Returns", 0, 0.0),
    ]


@pytest.mark.parametrize("patterns", [0, 1, 3, 5])
def test_each_seasonal_profile_gets_its_own_segment_up_to_cluster_limit(
    spark, patterns
):
    months = [*range(1, patterns + 1), *[1] * (20 if patterns else 0)]
    sales_df = silver(
        spark,
        [
            {"product_name": f"p{n}", "order_date": date(2023, month, 1)}
            for n, month in enumerate(months)
        ],
    )
    assignments = seasons.cluster_by_seasonality(sales_df, min_rows=1).collect()
    assert {row.segment for row in assignments} == set(range(patterns))
