"""Estimate the price elasticity of demand from order quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_sxx, regr_sxy, try_divide, when

from salesweave.functions.measures import is_paid_sale
from salesweave.operators.aggregates import summarize
from salesweave.plans.quality.price_outliers import flag_price_outliers
from salesweave.plans.silver.unify import stage_silver_rows
from salesweave.schema import PRODUCT_RANKING_KEYS

_INPUT_COLUMNS = (*PRODUCT_RANKING_KEYS, "quantity", "unit_price_inr")


def estimate_price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate each category's slope of log quantity on log price, with product fixed effects.

    Only within-product price variation counts, so the slope is the ratio of within-product
    co-moments and needs no model fitting. Price outliers are excluded because they would dominate
    the estimate. The elasticity is null if no product was sold at more than one price.
    """
    flagged = flag_price_outliers(sales.select(*_INPUT_COLUMNS))
    log_quantity = log("quantity")
    log_price = log("unit_price_inr")
    price_varies = F.min("unit_price_inr") < F.max("unit_price_inr")
    product_stats = summarize(
        flagged.filter(is_paid_sale() & col("direction").isNull()),
        PRODUCT_RANKING_KEYS,
        count("*").alias("rows"),
        when(price_varies, regr_sxy(log_quantity, log_price)).alias("covariation"),
        when(price_varies, regr_sxx(log_quantity, log_price)).alias("variation"),
    )
    return product_stats.groupBy("category").agg(
        F.sum("rows").alias("observations"),
        count("*").alias("products"),
        try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
    )


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category across both companies."""
    return estimate_price_elasticity(
        stage_silver_rows(spark, data_dir, *_INPUT_COLUMNS)
    )
