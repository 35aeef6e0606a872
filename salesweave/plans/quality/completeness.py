"""Detect gaps in order ID sequences."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring, when

from salesweave.feeds import COMPANY_A, COMPANY_B
from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.gaps import find_gaps
from salesweave.plans.silver.unify import read_conformed_rows

# Prefix before the sequence number in each company's order IDs.
ID_PREFIXES = {COMPANY_A.company: "A-", COMPANY_B.company: "B-"}


def find_order_id_gaps(
    conformed: DataFrame, prefixes: Mapping[str, str] = ID_PREFIXES
) -> DataFrame:
    """Return the missing sequence number ranges per company, ignoring IDs in other formats."""
    order_id = col("raw_order_id")
    sequence_exprs = [
        when(
            (col("source_company") == company)
            & order_id.rlike(rf"\A{re.escape(prefix)}\d{{1,18}}\z"),
            substring(order_id, len(prefix) + 1, 18).cast("long"),
        )
        for company, prefix in prefixes.items()
    ]
    numbered_orders = drop_nulls(
        conformed.withColumn("number", coalesce(*sequence_exprs)), "number"
    )
    gaps = find_gaps(numbered_orders, ["source_company"], "number")
    return gaps.withColumn(
        "missing_count", col("last_missing") - col("first_missing") + 1
    )


def run_order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in both companies' order ID sequences across all raw rows."""
    return find_order_id_gaps(read_conformed_rows(spark, data_dir))
