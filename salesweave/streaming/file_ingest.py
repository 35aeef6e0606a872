"""Ingest CSV and JSON files as they land, and append their cleaned records exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from salesweave.feeds import Feed
from salesweave.operators.aggregates import union_all
from salesweave.plans.bronze.ingest import (
    OUTCOME,
    REJECTED_FILE_COLUMNS,
    IngestResult,
    outcome,
)
from salesweave.plans.silver.clean import conform
from salesweave.schema import CLEAN_COLUMNS, SILVER_SCHEMA
from salesweave.sources.feed_files import explode_records
from salesweave.sources.json_files import small_file_batches
from salesweave.sources.lake import Lake
from salesweave.streaming.runner import create_checkpointed_writer, stream_feeds

CLEANED_FILES_TABLE = "live/cleaned_files"
_INGEST_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("record_no", LongType()),
        *(SILVER_SCHEMA[name] for name in CLEAN_COLUMNS),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("rejection", StringType()),
        StructField(OUTCOME, StringType()),
    ]
)


def start_file_ingest(
    file_streams: dict[Feed, DataFrame], lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Parse and clean streams of delivered files, from tables or ``stream_delivery_folder``.

    The query is stateless. Spark's file sink logs committed files, so no record is read twice.
    """
    conformed_dfs = [
        conform(
            explode_records(df, feed),
            feed,
            keep=["record_no", "file_name", "rejection"],
        )
        for feed, df in file_streams.items()
    ]
    should_write = col("quantity").isNotNull() | col("rejection").isNotNull()
    output_df = (
        union_all(conformed_dfs)
        .filter(should_write)
        .select("*", outcome())
        .select(*_INGEST_SCHEMA.fieldNames())
    )
    writer = create_checkpointed_writer(
        output_df, lake, CLEANED_FILES_TABLE, trigger_interval
    )
    with small_file_batches(lake.spark):
        return writer.start(
            lake.path(CLEANED_FILES_TABLE), format="parquet", partitionBy=OUTCOME
        )


def read_ingested(lake: Lake) -> IngestResult:
    """Read the cleaned records and rejected files written so far."""
    df = lake.spark.read.schema(_INGEST_SCHEMA).parquet(lake.path(CLEANED_FILES_TABLE))
    return IngestResult(
        df.filter(col(OUTCOME) == "accepted").select(
            "file_id", "record_no", *CLEAN_COLUMNS
        ),
        df.filter(col(OUTCOME) == "rejected").select(
            "source_company", *REJECTED_FILE_COLUMNS
        ),
    )


def run_stream_file_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream both companies' delivered files, and return their cleaned records."""
    lake = Lake(spark, lake_dir)
    start_file_ingest(stream_feeds(data_dir, lake, "files"), lake).awaitTermination()
    return read_ingested(lake).records
