"""Incrementally merge batches and delivered files into silver, matching a full rebuild."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index, when

from salesweave.feeds import MERGED_FEEDS, Feed
from salesweave.functions.dates import month_key
from salesweave.operators.aggregates import union_all
from salesweave.operators.concurrency import run_concurrently
from salesweave.operators.ranking import keep_first
from salesweave.plans.bronze.ingest import (
    REJECTED_FILE_COLUMNS,
    IngestResult,
    ingest_files,
)
from salesweave.plans.silver.clean import PRECEDENCE, conform_all, filter_valid_rows
from salesweave.plans.silver.stored import merge_metadata_path, open_keyed_silver
from salesweave.plans.silver.unify import with_line_total
from salesweave.schema import SILVER_COLUMNS
from salesweave.sources.intake import (
    IncrementalLoad,
    feed_table_names,
    iter_pending_loads,
)
from salesweave.sources.keyed_table import KeyedTable
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage_partitioned, staging_scope

_RECORD_KEYS = ("source_company", "file_id", "row_no")


def select_merge_candidates(conformed: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the valid conformed rows with the silver, precedence and any extra columns."""
    return with_line_total(filter_valid_rows(conformed)).select(
        *SILVER_COLUMNS, *PRECEDENCE, *extra_columns
    )


def merge_new_records(data_dir: str, lake: Lake, by_month: bool = False) -> KeyedTable:
    """Merge the records from pending loads and return the silver table.

    With ``by_month``, each landing month is merged as its own batch, oldest first. New rows are
    cleaned and partitioned into batches in a single pass, and the matching silver rows are looked
    up once for all batches.
    """
    silver = open_keyed_silver(lake)
    for load in iter_pending_loads(
        lake, merge_metadata_path(lake, "records"), data_dir, feed_table_names()
    ):
        conformed = conform_all(load.feeds)
        with staging_scope():
            prefetched = {}
            if by_month:
                candidates = select_merge_candidates(
                    conformed, month_key("landed_at").alias("batch")
                )
                batches = stage_partitioned(candidates, "batch")
                batch_id_col = concat("batch", lit(f".{load.name}"))
                prefetched = silver.look_ahead(batches.whole, batch_id_col)
            else:
                batches = {"records": select_merge_candidates(conformed)}
            for name, rows in batches.items():
                batch_id = f"{name}.{load.name}"
                silver.merge(rows, batch_id, prefetched.get(batch_id))
    return silver


def merge_new_files(data_dir: str, lake: Lake) -> None:
    """Merge newly delivered files into silver and record the results in the merge log."""
    metadata_path = merge_metadata_path(lake, "deliveries")
    for load in iter_pending_loads(
        lake, metadata_path, data_dir, feed_table_names("files")
    ):
        ingested = _ingest(load, lake, metadata_path)
        conformed = conform_all(
            {feed: result.records for feed, result in ingested.items()}
        )
        actions = merge_files(conformed, open_keyed_silver(lake), f"files.{load.name}")
        rejected = [
            result.rejected_files.select(lit(feed.company).alias("source_company"), "*")
            for feed, result in ingested.items()
        ]
        lake.write(f"{metadata_path}/actions/load={load.name}", actions)
        lake.write(f"{metadata_path}/rejected/load={load.name}", union_all(rejected))


def read_merge_log(lake: Lake) -> IngestResult:
    """Return the action taken on each record's first delivery, and the rejected files."""
    metadata_path = lake.path(merge_metadata_path(lake, "deliveries"))
    actions, rejected = map(
        lake.spark.read.parquet,
        (f"{metadata_path}/actions", f"{metadata_path}/rejected"),
    )
    return IngestResult(
        keep_first(actions, ["record_no", "file_id", "source_company"], ["load"]).drop(
            "load"
        ),
        rejected.select("source_company", *REJECTED_FILE_COLUMNS).distinct(),
    )


def merge_files(conformed: DataFrame, silver: KeyedTable, batch_id: str) -> DataFrame:
    """Merge records from delivered files and return the ``action`` taken on each.

    The action is ``dropped`` (invalid quantity), ``inserted``, ``replaced`` (overwrote an existing
    row) or ``ignored``. Actions are derived from the changes that the merge persisted.
    """
    silver.merge(select_merge_candidates(conformed), batch_id)
    change_type = when(col("replaced").isNull(), "inserted").otherwise("replaced")
    changes = silver.changes(batch_id).select(
        *_RECORD_KEYS, change_type.alias("stored")
    )
    action = when(col("quantity").isNull(), "dropped").otherwise(
        coalesce("stored", lit("ignored"))
    )
    return conformed.join(changes, list(_RECORD_KEYS), "left").select(
        "source_company",
        "file_id",
        col("row_no").alias("record_no"),
        "order_id",
        action.alias("action"),
    )


def _ingest(
    load: IncrementalLoad, lake: Lake, metadata_path: str
) -> dict[Feed, IngestResult]:
    def ingest_feed(feed: Feed) -> IngestResult:
        return ingest_files(
            load.feeds[feed], feed, lake, f"{metadata_path}/bronze/{load.name}"
        )

    return run_concurrently(lake.spark, ingest_feed, MERGED_FEEDS)


def run_incremental_silver_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build silver month by month, tagging rows with the batches that inserted and updated them."""
    silver = merge_new_records(data_dir, Lake(spark, lake_dir), by_month=True).read()
    batch_months = {
        name: substring_index(name, ".", 1)
        for name in ("inserted_batch", "updated_batch")
    }
    return silver.withColumns(batch_months).select(*SILVER_COLUMNS, *batch_months)


def run_merge_new_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge both companies' loaded records, then their delivered files, into silver."""
    lake = Lake(spark, lake_dir)
    merge_new_records(data_dir, lake)
    merge_new_files(data_dir, lake)
    return read_merge_log(lake).records
