"""Read raw tables as streams and start checkpointed streaming queries."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesweave.feeds import MERGED_FEEDS, Feed
from salesweave.operators.concurrency import run_concurrently
from salesweave.sources import folders
from salesweave.sources.intake import iter_pending_loads
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import staging_scope
from salesweave.sources.tables import RawFeeds, read_table, table_path

# Maximum bytes read from a directory per micro-batch. A larger file gets its own batch.
BATCH_BYTES_SETTING = "spark.salesweave.streamBatchBytes"
_DEFAULT_BATCH_BYTES = 64 * 1024**3

_REPLAY_BATCHES = 3
_MIN_ROWS_PER_TASK = 25_000


def stream_table_folder(data_dir: str, name: str, lake: Lake) -> DataFrame:
    """Stream existing and newly arriving files from a raw table's directory."""
    reader = lake.spark.readStream.schema(read_table(lake.spark, data_dir, name).schema)
    batch_bytes = lake.spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        table_path(data_dir, name)
    )


def replay_file(data_dir: str, name: str, lake: Lake) -> DataFrame:
    """Replay a single-file raw table as a stream.

    Spark's file source requires a directory, so rows missing from the lake's landing directory are
    appended to it, split into enough files for a few micro-batches. If the source file is replaced
    by a longer one, only the new rows are streamed on the next start.
    """
    spark = lake.spark
    df = read_table(lake.spark, data_dir, name)
    landing_dir = lake.path(f"landing/{name}/rows")
    folders.create_folder(spark, landing_dir)
    for _ in iter_pending_loads(lake, f"landing/{name}", data_dir, [name]):
        landed_df = spark.read.schema(df.schema).parquet(landing_dir)
        new_df = df.exceptAll(landed_df) if landed_df.inputFiles() else df
        writer = new_df.write.option(
            "maxRecordsPerFile", _rows_per_file(df, _REPLAY_BATCHES)
        )
        writer.parquet(landing_dir, mode="append")
    num_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(num_files / _REPLAY_BATCHES)
    ).parquet(landing_dir)


def stream_table(data_dir: str, name: str, lake: Lake) -> DataFrame:
    """Stream a raw table in place if it is a directory, or replay it if it is a single file.

    A checkpoint is tied to its source path, so a table that was replayed once is always replayed.
    """
    was_replayed = folders.exists(lake.spark, lake.path(f"landing/{name}"))
    if was_replayed or not folders.is_folder(lake.spark, table_path(data_dir, name)):
        return replay_file(data_dir, name, lake)
    return stream_table_folder(data_dir, name, lake)


def stream_feeds(data_dir: str, lake: Lake, kind: str = "sales") -> RawFeeds:
    """Stream both companies' raw records (``sales``) or delivered files (``files``)."""

    def stream_feed(feed: Feed) -> DataFrame:
        return stream_table(data_dir, f"{feed.name}_{kind}", lake)

    return run_concurrently(lake.spark, stream_feed, MERGED_FEEDS)


def create_checkpointed_writer(
    stream_df: DataFrame, lake: Lake, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint in the lake, next to its output tables."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = lake.path(f"checkpoints/{name}")
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def start_foreach_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    batch_fn: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` on each micro-batch with a batch ID that is stable across retries."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with staging_scope():
            batch_fn(batch_df, f"stream-{epoch_id:010}")

    return (
        create_checkpointed_writer(stream_df, lake, name, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def start_aggregate(
    aggregate_df: DataFrame,
    lake: Lake,
    name: str,
    finalize_fn: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run a small streaming aggregation in complete output mode.

    After each micro-batch, apply ``finalize_fn`` to the aggregate and overwrite the table ``name``.
    """
    writer = create_checkpointed_writer(
        aggregate_df, lake, name, trigger_interval
    ).outputMode("complete")
    return writer.foreachBatch(
        lambda batch_df, _: lake.write(name, finalize_fn(batch_df))
    ).start()


def _rows_per_file(df: DataFrame, num_batches: int) -> int:
    """Return the rows per file that give each core one file per batch, if there are enough rows."""
    rows_per_batch = math.ceil(df.count() / num_batches)
    rows_per_core = math.ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    return max(rows_per_core, min(rows_per_batch, _MIN_ROWS_PER_TASK))
