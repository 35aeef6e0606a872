"""End-to-end pipeline entry point: consolidate, aggregate, publish."""

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from salesweave.errors import ParameterError
from salesweave.functions.measures import sum_money
from salesweave.operators.aggregates import union_all
from salesweave.plans.bronze.ingest import ingest_deliveries
from salesweave.plans.gold.build import build_gold
from salesweave.plans.reports.publish import PUBLISHED_SILVER, PUBLISHED_TABLES, publish
from salesweave.plans.silver.consolidate import consolidate
from salesweave.plans.silver.from_files import followed_by
from salesweave.sources import folders
from salesweave.sources.lake import Lake
from salesweave.sources.tables import RawFeeds, read_feeds
from salesweave.sources.warehouse import Warehouse

STAGES = ("consolidate", "aggregate", "publish")


def refresh(
    load_feeds: Callable[[], RawFeeds],
    lake: Lake,
    warehouse: Warehouse,
    run_id: str,
    stop_after: str | None = None,
) -> list[str]:
    """Run the pending stages for ``run_id`` and return their names.

    Each stage reads only the previous stage's stored output, overwrites its own, and then writes a
    completion marker. Rerunning with the same id resumes an interrupted run, while a new id
    rebuilds everything. ``load_feeds`` supplies the raw feeds and is called only if the
    consolidate stage is still pending.
    """
    if stop_after not in (None, *STAGES):
        raise ParameterError(
            f"there is no stage {stop_after!r}; choose from {', '.join(STAGES)}"
        )
    stage_actions = {
        "consolidate": lambda: consolidate(load_feeds(), lake),
        "aggregate": lambda: build_gold(lake),
        "publish": lambda: publish(lake, warehouse),
    }
    checkpoint_dir = lake.path(f"runs/{run_id}")
    completed_stages = folders.list_names(lake.spark, checkpoint_dir)
    requested_stages = STAGES[: STAGES.index(stop_after) + 1] if stop_after else STAGES
    pending_stages = [name for name in requested_stages if name not in completed_stages]
    for name in pending_stages:
        stage_actions[name]()
        folders.write_note(lake.spark, f"{checkpoint_dir}/{name}")
    return pending_stages


def load_everything(data_dir: str, lake: Lake) -> RawFeeds:
    """Ingest delivered files into bronze and return them appended to each company's raw feed."""
    return followed_by(
        read_feeds(lake.spark, data_dir), ingest_deliveries(data_dir, lake)
    )


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total revenue of each published table."""

    def summarize_table(name: str) -> DataFrame:
        revenue_column = (
            "line_total_inr" if name == PUBLISHED_SILVER else "total_revenue_inr"
        )
        return warehouse.table(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            sum_money(revenue_column).alias("total_revenue_inr"),
        )

    return union_all([summarize_table(name) for name in PUBLISHED_TABLES])


def run_full_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run a full refresh that stops after silver and resumes, then summarize the warehouse."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse.of(lake)
    load_feeds = partial(load_everything, data_dir, lake)
    run_id = uuid4().hex
    refresh(load_feeds, lake, warehouse, run_id, stop_after="consolidate")
    refresh(load_feeds, lake, warehouse, run_id)
    return describe_warehouse(warehouse)
