"""Tests for analyses with no SQL equivalent, using sketch error bounds and injected patterns."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit, when

from salesweave.plans.analytics import sketches
from salesweave.plans.analytics.explain_change import (
    DIMENSIONS,
    RESIDUAL_LABEL,
    SUSPECT_PRICES_LABEL,
    explain_revenue_change,
    run_explain_revenue_change,
)
from salesweave.plans.products.substitutes import (
    infer_listing_needs,
    build_substitute_groups,
)
from salesweave.sources.tables import read_catalog
from tests.support import raw_rows, collect_rows, silver, write_tables


def test_sketches_stay_within_error_bounds_above_capacity(spark):
    num_rows, row_id = 300_000, col("id")
    product_name = (
        when(row_id % 100 == 0, "common")
        .when(row_id % 125 == 1, "nearly")
        .otherwise(row_id.cast("string"))
    )
    sales = spark.range(num_rows).withColumns(
        {
            **dict.fromkeys(("source_company", "category", "region"), lit("all")),
            "order_date": lit(date(2023, 1, 1)),
            "product_name": product_name,
            "line_total_inr": (row_id + Decimal("8000000000000000.01")).cast(
                "decimal(18, 2)"
            ),
        }
    )
    (frequent,) = sketches.find_frequent_products(sales).collect()
    assert frequent.product_name == "common"
    assert abs(frequent.estimated_rows - num_rows / 100) <= num_rows / 1000
    _, distinct_count = sketches.distinct_products(
        sketches.product_sketches(sales)
    ).first()
    assert distinct_count == pytest.approx(num_rows * (1 - 1 / 100 - 1 / 125), rel=0.05)
    for row in sketches.estimate_order_value_quantiles(sales).collect():
        rank = row.order_value_inr - Decimal("8000000000000000.01")
        assert (
            rank == int(rank)
            and abs(int(rank) / num_rows * 100 - row.percentile) <= 0.5
        )


def test_revenue_change_is_attributed_to_injected_segments(spark):
    orders = []
    for category, region, mode in product(
        ("Snacks", "Staples", None), ("East", "West", "North"), ("Cash", "UPI")
    ):
        cell = {
            "category": category,
            "region": region,
            "payment_mode": mode,
            "product_name": f"{category} {mode}",
        }
        units = (
            500
            if (category, region) == ("Snacks", "West")
            else 60 if category is None else 110
        )
        orders += [
            {**cell, "order_date": date(2023, 12, 9), "quantity": 100},
            {**cell, "order_date": date(2024, 1, 9), "quantity": units},
        ]
    result = explain_revenue_change(
        silver(spark, [*orders, {"order_date": None}]), "2024-01"
    )
    assert collect_rows(result.select("position", "segment", "change_inr")) == [
        (1, "category = Snacks and region = West", 8000),
        (2, "category is missing", -2400),
        (3, RESIDUAL_LABEL, 1000),
    ]


def test_broad_decline_ranks_above_single_price_outlier(spark):
    orders = [
        {"order_date": date(2024, 1, 9), "product_name": "p0", "unit_price_inr": 9000}
    ]
    for region, product_id in product(("East", "West", "North"), range(20)):
        cell = {"region": region, "product_name": f"p{product_id}"}
        orders += [
            {**cell, "order_date": date(2024, 1, 9), "quantity": 100},
            {
                **cell,
                "order_date": date(2024, 2, 9),
                "quantity": 80 if region == "West" else 99,
            },
        ]
    result = explain_revenue_change(silver(spark, orders), "2024-02")
    assert collect_rows(result.select("segment", "change_inr")) == [
        ("region = West", -4000),
        (RESIDUAL_LABEL, -400),
        (SUSPECT_PRICES_LABEL, -9000),
    ]


def test_pruning_low_revenue_products_preserves_best_segments(spark):
    rng = random.Random(9)
    orders = [
        {
            "source_company": rng.choice("AB"),
            "category": rng.choice(["Snacks", "Staples", None]),
            "region": rng.choice("EW"),
            "payment_mode": rng.choice(["Cash", "UPI"]),
            "product_name": f"p{int(rng.paretovariate(0.4))}",
            "order_date": date(2024, rng.choice([1, 2]), 9),
            "quantity": int(rng.paretovariate(1.5) * 100) * rng.choice([1] * 9 + [-1]),
        }
        for _ in range(600)
    ]
    result = explain_revenue_change(
        silver(spark, orders), "2024-02", enough_pct=100
    ).collect()

    for actual in result[:-1]:
        cells, segments = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
        for order in orders:
            cell = tuple((name, order[name]) for name in DIMENSIONS)
            cells[cell][order["order_date"].month - 1] += order["quantity"] * 10
        for (cell, (before, after)), size in product(cells.items(), range(4)):
            for segment in combinations(cell, size):
                segments[segment][0] += after - before
                segments[segment][1] += abs(after) + abs(before)
        total_change, total_abs_revenue = segments.pop(())
        scores = {
            segment: 0.85 ** len(segment)
            * min(explained, 1) ** 2
            * (1 + (explained - share) ** 2 / (share * (1 - share)))
            for segment, (change, abs_revenue) in segments.items()
            if 0 < (explained := change / total_change) < 2
            and (share := abs_revenue / total_abs_revenue) < 1
        }
        best_segment = max(scores, key=scores.get)
        assert actual.change_inr == segments[best_segment][0]
        orders = [order for order in orders if not set(best_segment) <= order.items()]
    assert len(result) == 6 and any(row.product_name for row in result)


def test_substitutes_are_grouped_across_brands_and_name_variants(spark, tmp_path):
    product_types = [
        ("Red Lentils", "Split Lentils", "Staples"),
        ("Tooth Gel", "Tooth Gel", "Care"),
        ("Tea", "Tea", "Drinks"),
        ("Chips", "Chips", "Snacks"),
    ]
    listings = []
    for (term_a, term_b, category), brand, style in product(
        product_types, ("Acme", "Zed", "Orb"), ("Classic", "Bold")
    ):
        barcode = f"29{len(listings)}" if brand == "Acme" else None
        name_a = f"{brand} {style} {term_a} 1kg"
        name_b = f"{brand.upper()} {style} {term_b} 1000 GM"
        listings.append((len(listings), "Company A", name_a, category, barcode, None))
        listings.append(
            (len(listings), "Company B", name_b, f"B {category}", barcode, None)
        )
    listings += [
        (100, "Company A", None, None, "", None),
        (101, "Company A", "Orb Bold Red Lentils 50g", None, "0", None),
    ]
    catalog = read_catalog(spark, write_tables(tmp_path, product_catalog=listings))
    sales = silver(
        spark,
        [
            {"product_name": "Acme Classic Red Lentils 1kg", "quantity": 2},
            {
                "product_name": "ACME Bold Split Lentils 1000 GM",
                "source_company": "Company B",
                "quantity": 7,
            },
            {"product_name": "Orb Bold Red Lentils 50g"},
        ],
    )

    result = {
        row.listing_id: row for row in build_substitute_groups(sales, catalog).collect()
    }
    assert Counter(row.group_id for row in result.values()) == {
        0: 13,
        12: 12,
        24: 12,
        36: 12,
    }
    advice = {
        listing_id: (result[listing_id].advice, result[listing_id].keep_instead)
        for listing_id in (0, 1, 3, 12, 101)
    }
    assert advice == {
        0: ("review", 3),
        1: ("delist", 3),
        3: ("keep", None),
        12: ("delist", None),
        101: ("keep", None),
    }
    assert (result[3].share_of_group_pct, result[3].group_companies) == (70, 2)


def test_listings_sharing_masked_barcode_are_assigned_same_need(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids_by_barcode = defaultdict(list)
    for listing in raw_rows(data_dir, "product_catalog"):
        if (listing["barcode"] or "").endswith(("1", "2", "3")):
            ids_by_barcode[listing["barcode"]].append(listing["listing_id"])
    catalog = read_catalog(spark, data_dir).withColumn(
        "barcode", when(~col("barcode").rlike("[123]$"), col("barcode"))
    )

    needs = {row.listing_id: row.need for row in infer_listing_needs(catalog).collect()}
    barcode_groups = [
        ids
        for ids in ids_by_barcode.values()
        if len(ids) > 1 and set(ids) <= needs.keys()
    ]
    assert sum(
        len({needs[listing_id] for listing_id in ids}) == 1 for ids in barcode_groups
    ) > 0.95 * len(barcode_groups)
    assert max(Counter(needs.values()).values()) < 0.05 * len(needs)
