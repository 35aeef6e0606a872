"""Load delivered CSV and JSON files into bronze tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from salesweave.feeds import COMPANY_A, COMPANY_B, MERGED_FEEDS, Feed
from salesweave.operators.concurrency import run_concurrently
from salesweave.sources.feed_files import explode_records, read_delivery_folder
from salesweave.sources.json_files import small_file_batches
from salesweave.sources.lake import Lake
from salesweave.sources.tables import RawFeeds, read_files

OUTCOME = "outcome"
REJECTED_FILE_COLUMNS = ("file_id", "file_name", "landed_at", "rejection")


class IngestResult(NamedTuple):
    """Records from accepted files, and rejected files with their rejection reasons."""

    records: DataFrame
    rejected_files: DataFrame


def outcome() -> Column:
    """Return the partition value for a parsed row: ``accepted`` or ``rejected``."""
    return (
        when(col("rejection").isNull(), "accepted").otherwise("rejected").alias(OUTCOME)
    )


def ingest_files(
    files: DataFrame, feed: Feed, lake: Lake, layer: str = "bronze"
) -> IngestResult:
    """Parse each delivered file once and write the result to the feed's table in ``layer``."""
    parsed = explode_records(files, feed).select("*", outcome())
    with small_file_batches(lake.spark):
        stored = lake.write(f"{layer}/{feed.name}", parsed, partition_by=[OUTCOME])
    is_accepted = col(OUTCOME) == "accepted"
    return IngestResult(
        stored.filter(is_accepted).select("file_id", "record_no", *feed.raw_columns),
        stored.filter(~is_accepted).select(*REJECTED_FILE_COLUMNS),
    )


def ingest_folder(
    folder: str, feed: Feed, lake: Lake, first_file_id: int = 1
) -> IngestResult:
    """Ingest the files in a folder, assigning file ids in path order."""
    return ingest_files(
        read_delivery_folder(lake.spark, folder, first_file_id), feed, lake
    )


def ingest_deliveries(data_dir: str, lake: Lake) -> RawFeeds:
    """Load both companies' delivered files, and return their records as raw feeds."""

    def ingest(feed: Feed) -> DataFrame:
        return ingest_files(read_files(lake.spark, data_dir, feed), feed, lake).records

    return run_concurrently(lake.spark, ingest, MERGED_FEEDS)


def run_ingest_csv_exports(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest Company A's CSV files into bronze, matching columns by name."""
    files = read_files(spark, data_dir, COMPANY_A)
    return ingest_files(files, COMPANY_A, Lake(spark, lake_dir)).records


def run_ingest_json_pulls(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest Company B's JSON arrays into bronze, preserving the original number formatting."""
    files = read_files(spark, data_dir, COMPANY_B)
    return ingest_files(files, COMPANY_B, Lake(spark, lake_dir)).records
