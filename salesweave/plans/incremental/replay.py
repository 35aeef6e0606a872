"""Reprocess repaired raw rows to recover the orders and values that cleaning dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from salesweave.operators.aggregates import union_all
from salesweave.operators.joins import join_on, lookup_join
from salesweave.plans.quality.repairs import list_repairs, apply_repairs
from salesweave.plans.silver.clean import PRECEDENCE, conform_all
from salesweave.plans.silver.stored import (
    has_silver,
    read_silver_with_lineage,
    write_silver,
)
from salesweave.plans.silver.unify import deduplicate_orders
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage
from salesweave.sources.tables import RawFeeds, read_feeds

REPAIR_LOG_TABLE = "silver/repair_log"


def replay_repairs(feeds: RawFeeds, lake: Lake) -> DataFrame:
    """Upsert repaired rows into the silver table and return it with an ``outcome`` column.

    A repaired row keeps its original precedence. Its order is ``recovered`` if the ID was missing
    from silver, ``replaced`` if silver had a later row, and ``corrected`` if silver had this same
    row. All other orders are ``unchanged``. Repairs are logged with their raw values, and the
    source feeds are not modified.
    """
    repairs = union_all([list_repairs(raw, feed) for feed, raw in feeds.items()])
    repair_log = lake.write(REPAIR_LOG_TABLE, repairs)
    repaired_feeds = {}
    for feed, raw in feeds.items():
        repair_keys = repair_log.filter(col("source_company") == feed.company).select(
            "row_no"
        )
        repaired_feeds[feed] = apply_repairs(
            lookup_join(raw, repair_keys, ["row_no"], "semi"), feed
        )
    existing = read_silver_with_lineage(lake)
    candidates = stage(
        deduplicate_orders(conform_all(repaired_feeds)).select(*existing.columns)
    )

    precedence = struct(*PRECEDENCE)
    existing_precedence = col("held")
    lineage = existing.select("order_id", precedence.alias("held"))
    matched = lookup_join(lineage, candidates.select("order_id"), ["order_id"], "semi")
    outcome = when(existing_precedence.isNull(), "recovered").when(
        precedence < existing_precedence, "replaced"
    )
    classified = join_on(candidates, matched, ["order_id"], "left").select(
        *existing.columns,
        outcome.when(precedence == existing_precedence, "corrected").alias("outcome")
    )
    upserts = stage(classified.filter(col("outcome").isNotNull()))

    unchanged = lookup_join(existing, upserts.select("order_id"), ["order_id"], "anti")
    silver = write_silver(lake, unchanged.union(upserts.drop("outcome")))
    outcomes = lookup_join(silver, upserts.select("order_id", "outcome"), ["order_id"])
    return outcomes.fillna({"outcome": "unchanged"})


def run_replay_repaired_rows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay both companies' repairable rows, building the silver table first if it is missing."""
    lake = Lake(spark, lake_dir)
    feeds = read_feeds(spark, data_dir)
    if not has_silver(lake):
        write_silver(lake, deduplicate_orders(conform_all(feeds)))
    return replay_repairs(feeds, lake)
