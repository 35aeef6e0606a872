"""Test that data mixing meets per-source targets using exponentially tilted sampling rates."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from salesweave.llm.mixing import apply_mix, measure_documents, plan_mix
from salesweave.llm.queries import plan_standard_mix
from salesweave.sources.tables import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents

SOURCES = ["B", "a", "hot", "src10", "src2", "é", None]


def expected_source_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, cap at twice each source's size and redistribute the excess."""
    scale = budget / sum(weights.values())
    capped = {
        name: 2 * sizes[name]
        for name in weights
        if weights[name] * scale > 2 * sizes[name]
    }
    uncapped_weights = {
        name: weight for name, weight in weights.items() if name not in capped
    }
    if not capped:
        return {name: weight * scale for name, weight in weights.items()}
    return capped | expected_source_targets(
        sizes, uncapped_weights, budget - sum(capped.values())
    )


def test_sampled_source_sizes_are_close_to_targets(spark, as_if_large):
    rng = random.Random(1)
    source_names = rng.choices(SOURCES, [1, 1, 6, 1, 2, 2, 1], k=800)
    rows = [
        (n, "w\t" * rng.randint(1, 60), name) for n, name in enumerate(source_names)
    ]
    rows += [(*row, "hot") for row in EDGE_CASE_ROWS]
    docs_df = documents(spark, rows, "source string")
    plan_df = plan_standard_mix(docs_df)
    plan_rows = plan_df.collect()

    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    mixed_df = apply_mix(docs_df, plan_df)
    for row in mixed_df.collect():
        sampled_sizes[row.source] += len(row.text.encode().split())
    targets = expected_source_targets(
        sizes, dict(zip(SOURCES, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )
    assert mixed_df.columns == docs_df.columns and sum(
        row.rows for row in plan_rows
    ) == len(rows)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert dict(sampled_sizes) == pytest.approx(targets, abs=30)
    assert all(abs(row.copies - row.rate) < 1 and row.copies <= 2 for row in plan_rows)

    rerun_rows = plan_standard_mix(docs_df.repartition(5)).collect()
    assert {row.key: row.copies for row in rerun_rows} == {
        row.key: row.copies for row in plan_rows
    }


def test_exponential_tilting_preserves_feature_means(spark):
    rng = random.Random(2)
    rows = [
        (n, "w " * rng.randint(5, 80), "short", rng.random() < 0.2) for n in range(600)
    ]
    rows += [
        (n, "w " * rng.randint(9, 120), "long", rng.random() < 0.5)
        for n in range(600, 999)
    ]
    docs_df = documents(spark, rows, "source string, is_code boolean")
    weights_df = create_small_dataframe(
        spark, [("short", 1.0), ("long", 2.0)], "source string, weight double"
    )
    plan_df = plan_mix(
        measure_documents(docs_df, [col("is_code")]), weights_df, most_copies=9
    )
    size, rate = np.array(plan_df.orderBy("doc_id").select("size", "rate").collect()).T

    is_long = np.array([row[2] == "long" for row in rows])
    features = np.stack([np.log1p(size), [row[3] for row in rows]], axis=1)
    before, after = (
        np.average(features, 0, weights=counts) for counts in (size, size * rate)
    )
    assert after == pytest.approx(before, abs=1e-3)
    assert (size * rate)[is_long].sum() == pytest.approx(size.sum() * 2 / 3, rel=1e-4)
    design_matrix = np.column_stack([is_long, ~is_long, features])
    coefficients, residual, *_ = np.linalg.lstsq(design_matrix, np.log(rate))
    assert residual < 1e-6 and (coefficients[2:] < -0.05).all()


@pytest.mark.parametrize(
    "rows, copies",
    [([], []), ([(1, None, None)], [0]), ([(1, "w " * 300_000, "a")], [2])],
)
def test_handles_empty_and_single_document_corpora(spark, rows, copies):
    plan_df = plan_standard_mix(documents(spark, rows, "source string"))
    assert [row.copies for row in plan_df.collect()] == copies
