"""Impute quantities for rows dropped during cleaning, to estimate the sales missing from reports.

The estimate is the geometric mean of the product's quantities. Quantities are skewed, so this is
close to the median, which minimizes absolute error. Products with few orders are shrunk toward
their category mean, and categories with few orders toward the global mean.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, log, struct, when

from salesweave.operators.joins import lookup_join
from salesweave.plans.silver.unify import read_conformed_rows
from salesweave.schema import PRODUCT_KEYS
from salesweave.sources.scratch import stage

# Weight of the parent group's mean in a subgroup's mean, as a pseudocount of orders.
_PRIOR_ORDERS = 1
_HOLDOUT_MODULUS = 10


def estimate_quantities(conformed: DataFrame) -> DataFrame:
    """Estimate the quantity of rows that lack one (``predict``) and of holdout rows (``test``).

    Every tenth row number is held out so that the estimation error can be measured. Returns and
    zero-quantity orders say nothing about order size and are excluded from training.
    """
    quantity = col("quantity")
    is_holdout = col("row_no") % _HOLDOUT_MODULUS == 0
    split = when(quantity.isNull(), "predict").when(is_holdout, "test")
    rows = conformed.select(
        *PRODUCT_KEYS, "category", "row_no", split.alias("split"), quantity
    )

    training_rows = rows.filter(col("split").isNull() & (quantity > 0))
    group_stats = stage(
        training_rows.groupBy(*PRODUCT_KEYS, "category").agg(
            count("*").alias("orders"), F.sum(log(quantity)).alias("logs")
        )
    )
    sums = struct(F.sum("orders").alias("orders"), F.sum("logs").alias("logs"))
    scoring_rows = rows.filter(col("split").isNotNull())
    for level, keys in (("of_product", PRODUCT_KEYS), ("of_category", ["category"])):
        scoring_rows = lookup_join(
            scoring_rows, stage(group_stats.groupBy(*keys).agg(sums.alias(level))), keys
        )

    global_mean = group_stats.agg(
        coalesce(F.sum("logs") / F.sum("orders"), lit(0.0))
    ).scalar()
    estimate = exp(
        _shrink_toward_prior(
            _shrink_toward_prior(global_mean, col("of_category")), col("of_product")
        )
    )
    return scoring_rows.select(
        "source_company",
        "row_no",
        "split",
        quantity,
        F.round(estimate, 4).alias("estimated_quantity"),
    )


def _shrink_toward_prior(prior_mean: Column, stats: Column) -> Column:
    return coalesce(
        (stats["logs"] + prior_mean * _PRIOR_ORDERS)
        / (stats["orders"] + _PRIOR_ORDERS),
        prior_mean,
    )


def run_estimate_missing_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing quantities across all raw rows from both companies."""
    return estimate_quantities(read_conformed_rows(spark, data_dir))
