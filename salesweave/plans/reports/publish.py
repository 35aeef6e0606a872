"""Publish the lake's silver and gold tables to the warehouse."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from salesweave.operators.aggregates import union_all
from salesweave.operators.concurrency import run_concurrently
from salesweave.plans.gold.build import build_gold
from salesweave.plans.gold.tables import GOLD_TABLES, REGION_PERFORMANCE
from salesweave.plans.silver.stored import (
    SILVER_TABLE,
    has_silver,
    get_publishable_silver,
)
from salesweave.plans.silver.unify import build_silver_lake
from salesweave.sources.lake import Lake
from salesweave.sources.tables import create_small_dataframe
from salesweave.sources.warehouse import Frozen, Warehouse

logger = logging.getLogger(__name__)

PUBLISHED_SILVER = "unified_sales"
_OUTCOME_SCHEMA = "table_name string, status string, row_count bigint"

# Maps each warehouse table name to its source table in the lake.
PUBLISHED_TABLES = {
    PUBLISHED_SILVER: SILVER_TABLE,
    **{table.name: table.stored_as for table in GOLD_TABLES},
}


def publish(
    lake: Lake, warehouse: Warehouse, inputs: Mapping[str, str] = PUBLISHED_TABLES
) -> DataFrame:
    """Replace the given tables in one release and return each one's ``status`` and ``row_count``.

    A missing input is skipped with a warning, and its previous table is unpublished so reports
    never mix stale and fresh data. Tables not in ``inputs`` are unaffected. Row counts are lazy
    and computed only when the result is read.
    """

    def resolve_input(name: str) -> DataFrame | Frozen | None:
        if inputs[name] == SILVER_TABLE and has_silver(lake):
            return get_publishable_silver(lake)
        if lake.has(inputs[name]):
            return lake.read(inputs[name])
        logger.warning(
            "skipping %s: there is no table at %s", name, lake.path(inputs[name])
        )
        return None

    def get_status(name: str) -> DataFrame:
        if name in release.tables:
            return warehouse.table(name).agg(
                lit(name).alias("table_name"),
                lit("loaded").alias("status"),
                count("*").alias("row_count"),
            )
        return create_small_dataframe(
            lake.spark, [(name, "skipped", None)], _OUTCOME_SCHEMA
        )

    release = warehouse.release(run_concurrently(lake.spark, resolve_input, inputs))
    return union_all(
        [
            create_small_dataframe(lake.spark, [], _OUTCOME_SCHEMA),
            *map(get_status, inputs),
        ]
    )


def build_lake_with_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> Lake:
    """Build the silver and gold tables and return their lake."""
    lake = build_silver_lake(spark, data_dir, lake_dir)
    build_gold(lake, export=False)
    return lake


def run_publish_tables(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and publish all seven tables."""
    lake = build_lake_with_gold(spark, data_dir, lake_dir)
    return publish(lake, Warehouse.of(lake))


def run_publish_warehouse(
    spark: SparkSession, data_dir: str, withheld: str = REGION_PERFORMANCE.name
) -> DataFrame:
    """Simulate a missing input in an isolated lake: publish all, then all but ``withheld``."""
    lake = build_lake_with_gold(spark, data_dir)
    warehouse = Warehouse.of(lake)
    full_df = publish(lake, warehouse)
    partial_df = publish(
        lake, warehouse, PUBLISHED_TABLES | {withheld: f"withheld/{withheld}"}
    )
    return full_df.select(lit(1).alias("run_no"), "*").union(
        partial_df.select(lit(2), "*")
    )
