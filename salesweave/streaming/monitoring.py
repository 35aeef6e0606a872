"""Streaming feed monitoring: data quality over a 24-hour sliding window, and delivery sessions.

Both queries keep one state row per company and time window, regardless of input volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, window
from pyspark.sql.streaming import StreamingQuery

from salesweave.plans.silver.clean import conform_all
from salesweave.plans.silver.report import quality_counts
from salesweave.sources.lake import Lake
from salesweave.sources.tables import RawFeeds
from salesweave.streaming.runner import start_aggregate, stream_feeds

FEED_QUALITY_TABLE = "live/feed_quality"
DELIVERY_SESSIONS_TABLE = "live/delivery_sessions"


def start_feed_quality(
    feeds: RawFeeds, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each feed's data quality counts over 24-hour windows that slide every 6 hours.

    Rows are pre-aggregated into 6-hour tumbling panes, so only the pane counts are expanded into
    the four overlapping windows.
    """
    pane = window("landed_at", "6 hours").alias("pane")
    panes = conform_all(feeds).groupBy("source_company", pane)

    def roll_up_panes(counts_df: DataFrame) -> DataFrame:
        window_start = window("pane.start", "24 hours", "6 hours")["start"].alias(
            "window_start"
        )
        metrics = counts_df.drop("source_company", "pane").columns
        return counts_df.groupBy("source_company", window_start).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    return start_aggregate(
        panes.agg(*quality_counts()),
        lake,
        FEED_QUALITY_TABLE,
        roll_up_panes,
        trigger_interval,
    )


def start_delivery_sessions(
    feeds: RawFeeds,
    lake: Lake,
    trigger_interval: str | None = None,
    session_gap: timedelta = timedelta(hours=2),
    late_after_days: int = 7,
) -> StreamingQuery:
    """Sessionize each feed's deliveries, splitting on gaps longer than ``session_gap``.

    Spark's session window would shuffle all of a company's rows to one task. Rows are instead
    pre-aggregated into tumbling windows no longer than the gap. A session boundary cannot fall
    between rows of the same window, so merging the windows gives exact sessions, and a
    late-arriving row can still bridge two sessions.
    """
    is_late = datediff(col("landed_at").cast("date"), "order_date") > late_after_days
    tumbling_window = window("landed_at", f"{int(session_gap.total_seconds())} seconds")
    windowed_df = (
        conform_all(feeds)
        .groupBy("source_company", tumbling_window)
        .agg(
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
            count("*").alias("rows"),
            count_if(is_late).alias("late"),
        )
    )

    def sessionize(counts_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("source_company").orderBy("first")
        is_session_start = col("first") > lag("last").over(window_spec) + session_gap
        numbered_df = counts_df.withColumn("opens", is_session_start).withColumn(
            "session", count_if("opens").over(window_spec)
        )
        sessions_df = numbered_df.groupBy("source_company", "session").agg(
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
            F.sum("rows").alias("raw_rows"),
            F.sum("late").alias("late_rows"),
        )
        return sessions_df.drop("session")

    return start_aggregate(
        windowed_df, lake, DELIVERY_SESSIONS_TABLE, sessionize, trigger_interval
    )


def run_stream_feed_quality(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream both companies' feeds, and return the quality counts of every window."""
    lake = Lake(spark, lake_dir)
    start_feed_quality(stream_feeds(data_dir, lake), lake).awaitTermination()
    return lake.read(FEED_QUALITY_TABLE)


def run_stream_delivery_sessions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream both companies' feeds, and return their delivery sessions."""
    lake = Lake(spark, lake_dir)
    start_delivery_sessions(stream_feeds(data_dir, lake), lake).awaitTermination()
    return lake.read(DELIVERY_SESSIONS_TABLE)
