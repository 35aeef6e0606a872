"""Profile raw columns to compare feeds before writing their definitions."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from salesweave.functions.measures import sum_count
from salesweave.functions.text import strip
from salesweave.operators.aggregates import union_all
from salesweave.sources.tables import RawFeeds, read_feeds, create_small_dataframe

# Pickle the mapInArrow function by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROFILE_KEYS = ("source_company", "column_name")
_VALUE_COUNTS_SCHEMA = "column_name string, value string, count long"
_CELLS_PER_TASK = 2_000_000


def profile_columns(spark: SparkSession, feeds: RawFeeds) -> DataFrame:
    """Compute counts, maximum length and most frequent value for each uncleaned source column.

    Value counts for all columns take one scan and one shuffle, and all metrics are exact. Values
    are pre-aggregated per batch before the shuffle, and the shuffle partition count scales with
    the row count, so per-task memory does not grow with feed size.
    """
    feed_counts, cell_count = [], 0
    for feed, raw in feeds.items():
        feed.require_columns(raw)
        string_values = raw.select(
            *(col(f"`{name}`").cast("string") for name in feed.raw_columns)
        )
        batch_counts = string_values.toDF(*feed.raw_columns).mapInArrow(
            _count_values, _VALUE_COUNTS_SCHEMA
        )
        feed_counts.append(batch_counts.withColumn("source_company", lit(feed.company)))
        cell_count += raw.count() * len(feed.raw_columns)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, cell_count // _CELLS_PER_TASK + 1
    )
    repartitioned = union_all(feed_counts).repartition(
        num_partitions, *_PROFILE_KEYS, "value"
    )
    value_counts = repartitioned.groupBy(*_PROFILE_KEYS, "value").agg(
        F.sum("count").alias("count")
    )

    # Add a zero count for each column so that an empty feed's columns still appear in the result.
    zero_count_rows = [
        (feed.company, name, 0) for feed in feeds for name in feed.raw_columns
    ]
    zero_counts = create_small_dataframe(
        spark, zero_count_rows, "source_company string, column_name string, count long"
    )

    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy(*_PROFILE_KEYS)
        .agg(
            F.sum(count).alias("total_rows"),
            sum_count(when(value.isNull(), count)).alias("null_values"),
            sum_count(when(strip(value) == "", count)).alias("blank_values"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, column in zip(batch.column_names, batch.columns):
            values, counts = column.value_counts().flatten()
            names = pa.repeat(name, len(values))
            yield pa.record_batch(
                {"column_name": names, "value": values, "count": counts}
            )


def run_feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both companies' raw columns."""
    return profile_columns(spark, read_feeds(spark, data_dir))
