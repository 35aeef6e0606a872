"""Alert on order IDs that both companies send within a week of each other.

A stream-stream join that never drops late matches would keep every row in state indefinitely, and
would send all rows with a placeholder ID to a single task. Rows are instead stored in a narrow
state table partitioned by time bucket (the ``stretch`` column). Each micro-batch lists and reads
only the partitions that overlap its match window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from salesweave.errors import FeedError
from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.joins import grid_join
from salesweave.plans.silver.clean import conform_all, filter_valid_rows
from salesweave.plans.silver.unify import with_line_total
from salesweave.sources import folders
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage
from salesweave.sources.tables import RawFeeds
from salesweave.streaming.runner import start_foreach_batch, stream_feeds

ALERTS_TABLE = "live/id_collisions"
_STATE_TABLE = "live/id_collisions_state"
_DETAIL_COLUMNS = ("row_no", "landed_at", "line_total_inr")


def start_id_collisions(
    feeds: RawFeeds,
    lake: Lake,
    trigger_interval: str | None = None,
    max_gap: timedelta = timedelta(hours=168),
) -> StreamingQuery:
    """Append an alert when rows from both feeds share an ID and land at most ``max_gap`` apart.

    Each micro-batch overwrites its own partitions of the state and alert tables, so retries are
    idempotent.
    """
    if len(feeds) != 2:
        raise FeedError("collisions are looked for between exactly two feeds")
    orders_df = with_line_total(
        drop_nulls(filter_valid_rows(conform_all(feeds)), "order_id")
    )
    events_df = orders_df.select(
        "order_id",
        (col("source_rank") == 0).alias("is_a"),
        unix_date(col("landed_at").cast("date")).alias("day"),
        *_DETAIL_COLUMNS,
    )

    gap_days, day = max_gap.days + 1, col("day")
    bucket, min_bucket, max_bucket = (
        floor(d / (2 * gap_days)) for d in (day, day - gap_days, day + gap_days)
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_df = stage(batch_df)
        bucketed_df = new_df.select(
            "*", bucket.alias("stretch"), lit(batch_id).alias("batch")
        )
        lake.write_partitions(
            _STATE_TABLE, bucketed_df.hint("rebalance", "stretch"), ["stretch", "batch"]
        )
        probe_df = new_df.withColumn("stretch", explode(array(min_bucket, max_bucket)))
        partition_paths = [
            lake.path(f"{_STATE_TABLE}/stretch={row.stretch}")
            for row in probe_df.select("stretch").distinct().collect()
        ]
        existing_paths = [
            path for path in partition_paths if folders.exists(lake.spark, path)
        ]
        reader = lake.spark.read.schema(bucketed_df.schema).option(
            "basePath", lake.path(_STATE_TABLE)
        )
        state_df = reader.parquet(*existing_paths) if existing_paths else bucketed_df
        # A pair within this batch would match in both directions, so only the batch's feed A rows
        # are candidates.
        candidates_df = state_df.filter((col("batch") < batch_id) | col("is_a"))
        lake.write(
            f"{ALERTS_TABLE}/batch={batch_id}",
            _join_collision_pairs(probe_df, candidates_df, max_gap),
        )

    return start_foreach_batch(
        events_df, lake, ALERTS_TABLE, process_batch, trigger_interval
    )


def read_alerts(lake: Lake) -> DataFrame:
    """Read all collision alerts written so far."""
    return lake.spark.read.parquet(lake.path(ALERTS_TABLE)).drop("batch")


def _join_collision_pairs(
    probe_df: DataFrame, candidates_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Join new rows to the other feed's candidates on order ID and bucket, within ``max_gap``."""
    details = struct(*_DETAIL_COLUMNS)
    other_feed = (~col("is_a")).alias("is_a")
    left_df = probe_df.select("order_id", other_feed, "stretch", details.alias("new"))
    right_df = candidates_df.select(
        "order_id", "is_a", "stretch", details.alias("partner")
    )
    joined_df = grid_join(left_df, right_df, ["order_id", "is_a", "stretch"])

    is_within_gap = F.abs(col("new.landed_at") - col("partner.landed_at")) <= max_gap
    a = when(col("is_a"), col("partner")).otherwise(col("new"))
    b = when(col("is_a"), col("new")).otherwise(col("partner"))
    return joined_df.filter(is_within_gap).select(
        "order_id",
        a["row_no"].alias("a_row_no"),
        b["row_no"].alias("b_row_no"),
        a["landed_at"].alias("a_landed_at"),
        b["landed_at"].alias("b_landed_at"),
        b["line_total_inr"].alias("b_line_total_inr"),
    )


def run_stream_id_collisions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream both companies' feeds, and return the alerts."""
    lake = Lake(spark, lake_dir)
    start_id_collisions(stream_feeds(data_dir, lake), lake).awaitTermination()
    return read_alerts(lake)
