"""Streaming updates to the silver table, monthly revenue and the product leaderboard.

Duplicates are resolved by precedence rather than arrival order, so each micro-batch is upserted
into a persisted table and replaced rows are retracted from the totals. A merge scans the batch's
keys before reading its rows, so the batch is staged to avoid repeating the cleaning on each pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from salesweave.operators.ranking import top_k_per_key
from salesweave.plans.gold.tables import MONTHLY_REVENUE, TOP_PRODUCTS, GoldTable
from salesweave.plans.incremental.silver_merge import select_merge_candidates
from salesweave.plans.incremental.totals import IncrementalTotals
from salesweave.plans.silver.clean import conform_all
from salesweave.plans.silver.stored import open_keyed_silver, read_silver
from salesweave.schema import PRODUCT_RANKING_KEYS, UNDATED_MONTH
from salesweave.sources.lake import Lake
from salesweave.sources.running_table import IncrementalAggregateTable
from salesweave.sources.scratch import stage
from salesweave.sources.tables import RawFeeds
from salesweave.streaming.runner import start_foreach_batch, stream_feeds

LIVE_REVENUE_TABLE = "live/monthly_revenue"
LEADERBOARD_TABLE = "live/top_products"

_COMPANY_MONTHS = GoldTable(
    "company_months", ("month", "source_company"), MONTHLY_REVENUE.measures
)


def start_unified_sales(
    feeds: RawFeeds, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the feeds into the lake's silver table."""
    open_keyed_silver(lake)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        open_keyed_silver(lake).merge(stage(batch_df), batch_id)

    return start_foreach_batch(
        select_merge_candidates(conform_all(feeds)),
        lake,
        "live/unified_sales",
        upsert_batch,
        trigger_interval,
    )


def start_monthly_revenue(
    feeds: RawFeeds, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each company's monthly revenue, correcting earlier months as late rows arrive."""
    return _start_gold_stream(
        feeds,
        lake,
        LIVE_REVENUE_TABLE,
        _COMPANY_MONTHS.keys,
        _COMPANY_MONTHS.finish,
        trigger_interval,
    )


def start_top_products(
    feeds: RawFeeds, lake: Lake, trigger_interval: str | None = None, limit: int = 15
) -> StreamingQuery:
    """Maintain the top ``limit`` products for each month.

    Totals are stored for all products, since a product can drop out of the ranking and re-enter it.
    """

    def rank_products(totals_df: DataFrame) -> DataFrame:
        dated_df = totals_df.filter(col("month") != UNDATED_MONTH)
        top_df = top_k_per_key(dated_df, ["month"], TOP_PRODUCTS.order(), limit)
        return top_df.select(
            "month", "position", *PRODUCT_RANKING_KEYS, *TOP_PRODUCTS.measures
        )

    group_keys = ["month", *PRODUCT_RANKING_KEYS]
    return _start_gold_stream(
        feeds, lake, LEADERBOARD_TABLE, group_keys, rank_products, trigger_interval
    )


def _start_gold_stream(
    feeds: RawFeeds,
    lake: Lake,
    name: str,
    group_keys: Sequence[str],
    finalize_fn: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None,
) -> StreamingQuery:
    totals = IncrementalTotals(lake, f"{name}_state", group_keys)
    results = IncrementalAggregateTable(lake, f"{name}_state/results")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        """Recompute only the changed months, carrying over the few result rows of the others."""
        totals.apply(stage(batch_df), batch_id)
        is_changed = col("month").isin(totals.totals.last_months())
        updates_df = finalize_fn(totals.read().filter(is_changed)).withColumn(
            "batch", lit(batch_id)
        )
        results.add(
            updates_df,
            batch_id,
            lambda df: df.filter(~is_changed | (col("batch") == batch_id)),
        )
        lake.write(name, results.read().drop("batch"))

    return start_foreach_batch(
        totals.narrow(select_merge_candidates(conform_all(feeds))),
        lake,
        name,
        process_batch,
        trigger_interval,
    )


def run_stream_unified_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream both companies' feeds, and return the resulting silver table."""
    lake = Lake(spark, lake_dir)
    start_unified_sales(stream_feeds(data_dir, lake), lake).awaitTermination()
    return read_silver(lake)


def run_stream_monthly_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream both companies' feeds, and return their revenue per month."""
    lake = Lake(spark, lake_dir)
    start_monthly_revenue(stream_feeds(data_dir, lake), lake).awaitTermination()
    return lake.read(LIVE_REVENUE_TABLE)


def run_stream_top_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream both companies' feeds, and return each month's leaderboard."""
    lake = Lake(spark, lake_dir)
    start_top_products(stream_feeds(data_dir, lake), lake).awaitTermination()
    return lake.read(LEADERBOARD_TABLE)
