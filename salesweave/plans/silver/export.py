"""Export the silver table as date-sorted CSV for tools that cannot read Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from salesweave.operators.joins import lookup_join
from salesweave.operators.ordered_groups import with_running_sums
from salesweave.operators.ranking import nulls_last
from salesweave.plans.silver.stored import read_silver
from salesweave.plans.silver.unify import build_silver_lake
from salesweave.schema import SILVER_COLUMNS, SILVER_SCHEMA
from salesweave.sources import folders
from salesweave.sources.csv_export import read_csv, write_csv
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage

SILVER_EXPORT = "export/unified_sales"

# Estimated size of one lookup row: a file's offset plus a name of up to 255 bytes.
_BYTES_PER_OFFSET = 300


def chronological_order() -> list[Column]:
    """Return ascending sort keys with nulls last: order date, then order id as a tiebreaker."""
    return nulls_last("order_date", "order_id")


def export_silver(lake: Lake) -> None:
    """Overwrite the silver CSV export. Rows are sorted and range-partitioned across files."""
    write_csv(read_silver(lake), lake.path(SILVER_EXPORT), chronological_order())


def read_silver_export(lake: Lake) -> DataFrame:
    """Read the export with the silver schema and each row's ``position``, ordering files by name.

    Positions reflect the row order on disk without re-sorting, so they match what other tools see.
    """
    export_dir = lake.path(SILVER_EXPORT)
    records_df = stage(
        read_csv(lake.spark, export_dir, SILVER_SCHEMA).select(
            "*",
            col("_metadata.file_name").alias("file"),
            monotonically_increasing_id().alias("serial"),
        ),
        compression="zstd",
    )
    file_stats_df = records_df.groupBy("file").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    cumulative_df = with_running_sums(
        file_stats_df, ["file"], {"last_position": col("size")}
    )
    offsets_df = cumulative_df.select(
        "file", (col("last_position") - col("last_serial")).alias("offset")
    )
    position = (col("serial") + col("offset")).alias("position")
    lookup_bytes = (
        folders.get_content_summary(lake.spark, export_dir).files * _BYTES_PER_OFFSET
    )
    return lookup_join(records_df, offsets_df, ["file"], size=lookup_bytes).select(
        position, *SILVER_COLUMNS
    )


def run_export_silver_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export both companies' silver rows to CSV and read the export back."""
    lake = build_silver_lake(spark, data_dir, lake_dir)
    export_silver(lake)
    return read_silver_export(lake)
