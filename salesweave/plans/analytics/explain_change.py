"""Attribute a month-over-month revenue change to the few segments that best explain it."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    desc,
    grouping_id,
    isnotnull,
    least,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from salesweave.errors import require_positive
from salesweave.functions.dates import first_day
from salesweave.functions.measures import sum_money
from salesweave.functions.numbers import percentage
from salesweave.operators.aggregates import union_all
from salesweave.operators.joins import lookup_join
from salesweave.plans.quality.price_outliers import flag_price_outliers
from salesweave.plans.silver.unify import stage_silver_rows
from salesweave.schema import MONEY_TOTAL_TYPE
from salesweave.sources.scratch import stage

LABEL_COLUMNS = ("source_company", "category", "region", "payment_mode")
DIMENSIONS = (*LABEL_COLUMNS, "product_name")
RESIDUAL_LABEL = "everything else"
SUSPECT_PRICES_LABEL = "suspect prices"

# Each condition multiplies a segment's score by this, so that simpler segments are preferred.
_COMPLEXITY_DISCOUNT = 0.85

# Maps each dimension that a segment filters on to its required value.
_SegmentFilter = dict[str, str | None]


class _Segment(NamedTuple):
    score: float
    fixed: _SegmentFilter


class _ResidualTotals(NamedTuple):
    """Revenue ``change`` and two-month absolute revenue (``size``) of the unexplained sales."""

    change: float
    size: float


def explain_revenue_change(
    sales_df: DataFrame,
    month: str,
    max_segments: int = 5,
    max_conditions: int = 3,
    enough_pct: int = 80,
) -> DataFrame:
    """Return the segments that explain the month-over-month revenue change, plus the residual.

    A segment filters on at most ``max_conditions`` dimensions; the others are null in its row, and
    ``segment`` describes the filter. Segments are selected greedily from the remaining sales until
    there are ``max_segments`` of them or they explain ``enough_pct`` of the change. Each must
    reduce the unexplained change. Its score is the square of the share it explains, boosted by how
    far that share deviates from the share expected for its size. Price outliers get a separate row,
    so a missing decimal point is not mistaken for a trend. The rows sum exactly to the total
    change.

    Each selection step aggregates the totals of the two months and returns one row.
    """
    require_positive("segments", max_segments)
    require_positive("conditions", max_conditions)
    cells_df = stage(
        _with_product_weights(stage(_aggregate_monthly_cells(sales_df, month)))
    )

    selected_filters = []
    residual_df = cells_df.filter(~col("is_suspect"))
    totals = _compute_residual_totals(residual_df)
    tolerance = abs(totals.change) * (100 - enough_pct) / 100
    while len(selected_filters) < max_segments and abs(totals.change) > tolerance:
        if not (
            best_filter := _find_best_segment_filter(
                residual_df, max_conditions, totals
            )
        ):
            break
        selected_filters.append(best_filter)
        residual_df = residual_df.filter(~_matches_segment(best_filter))
        totals = _compute_residual_totals(residual_df)

    labels = [
        when(_matches_segment(segment_filter), _label(position, segment_filter))
        for position, segment_filter in enumerate(selected_filters, 1)
    ]
    labels.insert(
        0,
        when(
            col("is_suspect"),
            _label(len(selected_filters) + 2, {}, SUSPECT_PRICES_LABEL),
        ),
    )
    segments_df = cells_df.groupBy(
        coalesce(*labels, _label(len(selected_filters) + 1, {})).alias("label")
    ).agg(
        sum_money("previous").alias("previous_revenue_inr"),
        sum_money("current").alias("revenue_inr"),
    )
    change = (col("revenue_inr") - col("previous_revenue_inr")).cast(MONEY_TOTAL_TYPE)
    total_change = F.sum(change).over(Window.partitionBy()).cast(MONEY_TOTAL_TYPE)
    return segments_df.select(
        lit(month).alias("month"),
        "label.*",
        "previous_revenue_inr",
        "revenue_inr",
        change.alias("change_inr"),
        percentage(change, total_change).alias("share_of_change_pct"),
    ).orderBy("position")


def _aggregate_monthly_cells(sales_df: DataFrame, month: str) -> DataFrame:
    month_start = lit(first_day(month))
    order_month = trunc("order_date", "month")
    in_previous = order_month == add_months(month_start, -1)
    in_current = order_month == month_start
    revenue = col("line_total_inr")
    has_product_and_price = (
        col("product_name").isNotNull() & col("unit_price_inr").isNotNull()
    )
    orders_df = union_all(
        [flag_price_outliers(sales_df), sales_df.filter(~has_product_and_price)]
    ).filter(in_previous | in_current)
    cells_df = orders_df.groupBy(
        *DIMENSIONS, isnotnull("direction").alias("is_suspect")
    ).agg(
        sum_money(when(in_previous, revenue)).alias("previous"),
        sum_money(when(in_current, revenue)).alias("current"),
    )
    previous_revenue = col("previous")
    current_revenue = col("current")
    return cells_df.withColumns(
        {
            "change": current_revenue - previous_revenue,
            "size": F.abs(previous_revenue) + F.abs(current_revenue),
        }
    )


def _with_product_weights(cells_df: DataFrame) -> DataFrame:
    """Add each product's total absolute revenue as ``weight``, an upper bound for its segments."""
    weights_df = cells_df.groupBy("product_name").agg(
        F.sum("size").cast("double").alias("weight")
    )
    return lookup_join(cells_df, stage(weights_df), ["product_name"])


def _compute_residual_totals(cells_df: DataFrame) -> _ResidualTotals:
    return _ResidualTotals(
        *cells_df.agg(
            *(sum_money(name).cast("double") for name in _ResidualTotals._fields)
        ).first()
    )


def _find_best_segment_filter(
    cells_df: DataFrame, max_conditions: int, totals: _ResidualTotals
) -> _SegmentFilter:
    """Return the top-scoring segment's filter, or an empty filter if none reduces the residual.

    Nearly all candidate segments filter on a product. To prune the search, the best segment without
    a product is found first, and only products whose score upper bound reaches it are evaluated.
    The bound treats all of a product's revenue as change.
    """
    label_sets = [
        list(subset)
        for size in range(max_conditions + 1)
        for subset in combinations(LABEL_COLUMNS, size)
    ]
    label_totals_df = cells_df.groupBy(*LABEL_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _ResidualTotals._fields)
    )
    best_by_label = _find_best_segment(
        label_totals_df, LABEL_COLUMNS, label_sets[1:], totals
    )

    max_explained, max_expected = (col("weight") / abs(total) for total in totals)
    max_score = _score_segment(
        max_explained, max_expected, max_explained + max_expected
    )
    product_sets = [
        [*subset, "product_name"]
        for subset in label_sets
        if len(subset) < max_conditions
    ]
    candidates_df = cells_df.filter(
        max_score.isNull() | (max_score >= best_by_label.score)
    )
    best_by_product = _find_best_segment(
        candidates_df, DIMENSIONS, product_sets, totals
    )
    return (
        best_by_product.fixed
        if best_by_product.score > best_by_label.score
        else best_by_label.fixed
    )


def _find_best_segment(
    cells_df: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: list[list[str]],
    totals: _ResidualTotals,
) -> _Segment:
    """Return the top-scoring segment in ``grouping_sets``, or an empty one if none qualifies."""
    candidates_df = cells_df.groupingSets(grouping_sets, *dimensions).agg(
        grouping_id().alias("free"),
        (len(dimensions) - bit_count(grouping_id())).alias("conditions"),
        (F.sum("change").cast("double") / totals.change).alias("explained"),
        (F.sum("size").cast("double") / totals.size).alias("expected"),
    )
    explained = col("explained")
    expected = col("expected")
    score = _score_segment(explained, expected, explained - expected) * F.pow(
        _COMPLEXITY_DISCOUNT, "conditions"
    )
    eligible_df = candidates_df.filter(F.abs(1 - explained) < 1).withColumn(
        "score", score
    )
    best_row = (
        eligible_df.filter("score > 0")
        .orderBy(desc("score"), "free", *dimensions)
        .first()
    )
    if best_row is None:
        return _Segment(0.0, {})
    grouping_bits = format(best_row.free, f"0{len(dimensions)}b")
    segment_filter = {
        name: best_row[name]
        for name, bit in zip(dimensions, grouping_bits)
        if bit == "0"
    }
    return _Segment(best_row.score, segment_filter)


def _score_segment(explained: Column, expected: Column, excess: Column) -> Column:
    """Score a segment by its shares of change and revenue; null if it covers the whole residual."""
    chi_square = when(
        expected < 1, try_divide(F.pow(excess, 2), expected * (1 - expected))
    )
    return F.pow(least(explained, lit(1.0)), 2) * (1 + chi_square)


def _matches_segment(segment_filter: _SegmentFilter) -> Column:
    return reduce(
        and_, (col(name).eqNullSafe(value) for name, value in segment_filter.items())
    )


def _label(
    position: int, segment_filter: _SegmentFilter, default_label: str = RESIDUAL_LABEL
) -> Column:
    descriptions = [
        f"{name} is missing" if value is None else f"{name} = {value}"
        for name, value in segment_filter.items()
    ]
    return struct(
        lit(position).alias("position"),
        lit(" and ".join(descriptions) or default_label).alias("segment"),
        *(
            lit(segment_filter.get(name)).cast("string").alias(name)
            for name in DIMENSIONS
        ),
    )


def run_explain_revenue_change(
    spark: SparkSession, data_dir: str, month: str = "2024-06"
) -> DataFrame:
    """Identify the segments that drove both companies' revenue change in ``month``."""
    columns = (*DIMENSIONS, "order_date", "unit_price_inr", "line_total_inr")
    return explain_revenue_change(stage_silver_rows(spark, data_dir, *columns), month)
