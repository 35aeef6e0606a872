"""A deterministic stratified sample of orders, for auditing against the source systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, sha2

from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.ranking import top_k_per_key
from salesweave.plans.gold.tables import with_month
from salesweave.plans.silver.unify import stage_silver_rows

_STRATUM_KEYS = ["source_company", "month"]


def draw_audit_sample(sales_df: DataFrame, size: int = 25) -> DataFrame:
    """Sample ``size`` orders per company and month, and include each stratum's row count.

    Selects the orders whose IDs have the lowest SHA-256 digests. An auditor can reproduce this with
    any tool, and adding orders never causes a previously excluded order to be selected.
    """
    digest = sha2("order_id", 256)
    orders_df = with_month(drop_nulls(sales_df, "order_id")).withColumn(
        "digest", digest
    )
    sample_df = top_k_per_key(orders_df, _STRATUM_KEYS, ["digest"], size)
    stratum_counts_df = orders_df.groupBy(*_STRATUM_KEYS).agg(
        count("*").alias("stratum_rows")
    )
    return sample_df.join(stratum_counts_df, _STRATUM_KEYS).select(
        "order_id", *_STRATUM_KEYS, "line_total_inr", "stratum_rows"
    )


def run_audit_sample(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    """Draw the audit sample from both companies' orders."""
    columns = ("order_id", "order_date", "source_company", "line_total_inr")
    return draw_audit_sample(stage_silver_rows(spark, data_dir, *columns), size)
