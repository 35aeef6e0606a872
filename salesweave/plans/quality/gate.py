"""Validate each daily delivery to catch broken exports before they reach the reports."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from salesweave.plans.silver.unify import read_conformed_rows


def evaluate_quality_gate(
    conformed: DataFrame, limit_pct: int | Decimal = 10
) -> DataFrame:
    """Count invalid rows per company and landing day.

    A day passes if at most ``limit_pct`` percent of its rows are invalid.
    """
    null_flags = conformed.select(
        "source_company",
        col("landed_at").cast("date").alias("landed_on"),
        col("order_date").isNull().alias("no_date"),
        col("quantity").isNull().alias("no_quantity"),
        col("unit_price_inr").isNull().alias("no_price"),
    )
    daily_counts = null_flags.groupBy("source_company", "landed_on").agg(
        count("*").alias("raw_rows"),
        count_if("no_date").alias("unparseable_dates"),
        count_if("no_quantity").alias("missing_quantity"),
        count_if("no_price").alias("missing_price"),
        count_if(col("no_date") | col("no_quantity") | col("no_price")).alias(
            "bad_rows"
        ),
    )
    return daily_counts.withColumn(
        "passed", col("bad_rows") * 100 <= col("raw_rows") * limit_pct
    )


def run_feed_quality_gate(
    spark: SparkSession, data_dir: str, limit_pct: int = 10
) -> DataFrame:
    """Evaluate the quality gate for both companies' daily deliveries."""
    return evaluate_quality_gate(read_conformed_rows(spark, data_dir), limit_pct)
