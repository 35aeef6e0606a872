"""Compute a row-level diff between two versions of the silver table.

Use it to send only changed orders to a downstream system, or to preview the effect of new cleaning
rules before publishing.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from salesweave.plans.incremental.totals import split_by_landing_date
from salesweave.plans.silver.unify import read_conformed_rows, deduplicate_orders
from salesweave.schema import MONEY_TOTAL_TYPE, ORDER_VALUE_COLUMNS

_COMPARED_COLUMNS = (*ORDER_VALUE_COLUMNS, "source_company")


def diff_silver(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``added``, ``removed`` or ``changed`` order with its revenue delta.

    ``changed_columns`` lists the columns that differ in a changed order. Both tables have one row
    per id, so the join has no hot key.
    """
    values = struct(*_COMPARED_COLUMNS, "line_total_inr")
    old, new = col("old"), col("new")
    versions = before.select(col("order_id").alias("old_id"), values.alias("old")).join(
        after.select("order_id", values.alias("new")),
        col("old_id").eqNullSafe(col("order_id")),
        "full",
    )

    def get_revenue(version: Column) -> Column:
        return coalesce(version["line_total_inr"], lit(0))

    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = [
        when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_COLUMNS
    ]
    return versions.filter(~old.eqNullSafe(new)).select(
        coalesce("order_id", "old_id").alias("order_id"),
        change_type.alias("change"),
        when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        (get_revenue(new) - get_revenue(old))
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_change_inr"),
    )


def run_silver_changes(
    spark: SparkSession, data_dir: str, since: date = date(2024, 4, 1)
) -> DataFrame:
    """Diff the current silver rows against their state at the start of ``since``."""
    conformed = read_conformed_rows(spark, data_dir)
    baseline, _ = split_by_landing_date(conformed, since).values()
    return diff_silver(deduplicate_orders(baseline), deduplicate_orders(conformed))
