"""Compute a like-for-like monthly price index that controls for changes in product mix.

Log price is modeled as a product fixed effect plus a month fixed effect. The product effects,
which are unbounded in number, are eliminated by demeaning in Spark. This leaves one equation per
month, solved with matrix-free conjugate gradients: each iteration makes one pass over the products
and collects one value per month.
"""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    log,
    struct,
)

from salesweave.functions.dates import month_number
from salesweave.operators.aggregates import summarize
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import PRODUCT_KEYS_NAME_FIRST, PRODUCT_KEYS
from salesweave.sources.scratch import stage
from salesweave.sources.tables import create_small_dataframe

_TOLERANCE = 1e-11


def price_index(sales: DataFrame) -> DataFrame:
    """Return each month's observation count and price index, with the most observed month as 100.

    The index is null for months not connected to that base month by a chain of shared products.
    """
    products = stage(_aggregate_product_months(sales))
    monthly_stats = (
        products.select(inline("cells"))
        .groupBy("month")
        .agg(F.sum("rows").alias("rows"), F.sum("excess").alias("excess"))
        .toArrow()
        .sort_by("month")
    )
    months, observations, demeaned_sums = (
        column.to_numpy() for column in monthly_stats.columns
    )

    effects = _solve_month_effects(
        partial(_sum_product_means, products, months), demeaned_sums, observations
    )

    rows = [
        (
            f"{month // 12:04}-{month % 12 + 1:02}",
            int(count),
            None if np.isnan(effect) else 100 * np.exp(effect),
        )
        for month, count, effect in zip(months, observations, effects)
    ]
    schema = "month string, observations long, price_index double"
    return create_small_dataframe(sales.sparkSession, rows, schema)


def _aggregate_product_months(sales: DataFrame) -> DataFrame:
    """Collect each product's monthly row counts and sums of demeaned log prices into ``cells``."""
    priced_sales = sales.filter(col("unit_price_inr") > 0)
    product_months = summarize(
        priced_sales.withColumn("month", month_number("order_date")),
        [*PRODUCT_KEYS, "month"],
        F.count("*").alias("rows"),
        F.sum(log("unit_price_inr")).alias("logs"),
    )
    product_window = Window.partitionBy(*PRODUCT_KEYS_NAME_FIRST)
    mean_log_price = F.sum("logs").over(product_window) / F.sum("rows").over(
        product_window
    )
    demeaned = product_months.withColumn(
        "excess", col("logs") - col("rows") * mean_log_price
    )
    return (
        demeaned.groupBy(*PRODUCT_KEYS_NAME_FIRST)
        .agg(collect_list(struct("month", "rows", "excess")).alias("cells"))
        .select("cells")
    )


def _sum_product_means(
    products: DataFrame, months: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Average monthly ``values`` per product, then sum the means by month, both row-weighted."""
    dense_values = np.zeros(months[-1] - months[0] + 1)
    dense_values[months - months[0]] = values
    values_col = from_json(lit(json.dumps(dense_values.tolist())), "array<double>")

    def sum_cells(value_fn: Callable[[Column], Column]) -> Column:
        return aggregate("cells", lit(0.0), lambda acc, cell: acc + value_fn(cell))

    weighted_sum = sum_cells(
        lambda cell: cell.rows * values_col[cell.month - int(months[0])]
    )
    product_means = products.withColumn(
        "mean", weighted_sum / sum_cells(lambda cell: cell.rows)
    )
    product_months = product_means.select("mean", inline("cells"))
    monthly_sums = product_months.groupBy("month").agg(F.sum(col("rows") * col("mean")))
    return np.array([value for _, value in sorted(monthly_sums.collect())])


def _solve_month_effects(
    sum_product_means: Callable[[np.ndarray], np.ndarray],
    demeaned_sums: np.ndarray,
    observations: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations, returning 0 for the base month and NaN for unconnected months."""
    if not len(demeaned_sums):
        return demeaned_sums
    base_idx = observations.argmax()
    connected = np.arange(len(demeaned_sums)) == base_idx
    while (reachable := sum_product_means(connected) > 0).sum() > connected.sum():
        connected = reachable

    # Precondition by observation count so that large and small months converge at a similar rate.
    effects = np.zeros(len(demeaned_sums))
    residual = np.where(connected, demeaned_sums, 0)
    direction = scaled_residual = residual / observations
    while np.abs(scaled_residual).max() > _TOLERANCE:
        matvec = observations * direction - sum_product_means(direction)
        residual_dot = residual @ scaled_residual
        step_size = residual_dot / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        scaled_residual = residual / observations
        direction = (
            scaled_residual + (residual @ scaled_residual) / residual_dot * direction
        )
    return np.where(connected, effects - effects[base_idx], np.nan)


def run_monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly price index across both companies' products."""
    return price_index(get_silver_rows(spark, data_dir))
