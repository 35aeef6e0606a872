"""Totals for every combination of the dimensions, for drilling down in a dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import grouping_id

from salesweave.functions.measures import rollup_totals
from salesweave.plans.gold.tables import DIMENSIONS, dimension_totals
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.sources.lake import Lake


def sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue over all 32 grouping sets of the dimensions.

    ``rolled_up`` is a bitmask of the aggregated dimensions, from 16 for month down to 1 for payment
    mode, which distinguishes subtotals from null dimension values. Sales are pre-aggregated at the
    finest grain, so the cube expands those totals 32 times rather than every order.
    """
    grouped = dimension_totals(sales).cube(*DIMENSIONS)
    cube = grouped.agg(grouping_id().cast("int").alias("rolled_up"), *rollup_totals())
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def run_sales_cube(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the cube of both companies' sales."""
    return Lake(spark, lake_dir).write(
        "gold/sales_cube", sales_cube(get_silver_rows(spark, data_dir))
    )
