"""Audit delivered files for malformed content, schema drift and duplicates before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    lit,
    sha2,
    sort_array,
    when,
)

from salesweave.feeds import MERGED_FEEDS, Feed
from salesweave.functions.numbers import parse_quantity
from salesweave.operators.aggregates import summarize, union_all
from salesweave.operators.joins import lookup_join
from salesweave.schema import FEED_FIELDS
from salesweave.sources.feed_files import parse_files
from salesweave.sources.json_files import small_file_batches
from salesweave.sources.scratch import stage
from salesweave.sources.tables import read_files

_CONTENT_KEYS = ("source_company", "digest")


def audit_files(deliveries: dict[Feed, DataFrame]) -> DataFrame:
    """Return one row per file with its status, content summary and any earlier file it duplicates.

    Files are compared by SHA-256 digest, so their content is never shuffled.
    """
    summaries = union_all(
        [_summarize_files(files, feed) for feed, files in deliveries.items()]
    )
    with small_file_batches(summaries.sparkSession):
        files = stage(summaries)
    digest_counts = summarize(
        files,
        _CONTENT_KEYS,
        F.min("file_id").alias("original"),
        count("*").alias("copies"),
    )
    with_original = lookup_join(
        files, digest_counts.filter(col("copies") > 1), _CONTENT_KEYS
    )
    copy_of = when(col("original") < col("file_id"), col("original"))
    return with_original.select(*files.drop("digest").columns, copy_of.alias("copy_of"))


def _summarize_files(files: DataFrame, feed: Feed) -> DataFrame:
    quantity_index = FEED_FIELDS.index("quantity")
    usable = F.filter(
        "records", lambda record: parse_quantity(record[quantity_index]).isNotNull()
    )
    extra_fields = array_join(sort_array("extra_fields"), ",")
    return parse_files(files.withColumn("digest", sha2("content", 256)), feed).select(
        lit(feed.company).alias("source_company"),
        "file_id",
        col("rejection").isNull().alias("accepted"),
        coalesce(array_size("records"), lit(0)).cast("long").alias("records"),
        coalesce(array_size(usable), lit(0)).cast("long").alias("usable_records"),
        coalesce(extra_fields, lit("")).alias("extra_fields"),
        "digest",
    )


def run_raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both companies' delivered files."""
    return audit_files(
        {feed: read_files(spark, data_dir, feed) for feed in MERGED_FEEDS}
    )
