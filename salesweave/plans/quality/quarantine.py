"""Quarantine raw rows excluded from silver, recording the reason and the row retained instead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from salesweave.operators.joins import selective_join
from salesweave.plans.silver.clean import PRECEDENCE, RAW_FIELDS
from salesweave.plans.silver.unify import read_conformed_rows
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage

QUARANTINE_TABLE = "quality/quarantine"
_SUMMARY_COLUMNS = (
    "source_company",
    "row_no",
    "order_id",
    "raw_quantity",
    "reason",
    "kept_company",
    "kept_row_no",
)


def find_dropped_rows(conformed: DataFrame) -> DataFrame:
    """Return dropped rows with all raw fields, a ``reason`` and the origin of the retained row.

    A first pass over a few columns finds the small set of IDs with dropped rows. Only their retained
    rows are joined back to the full-width rows, which avoids shuffling those of other IDs.
    """
    has_quantity = col("quantity").isNotNull()
    origin = struct(*PRECEDENCE, "source_company")
    id_summary = conformed.groupBy("order_id").agg(
        F.min(when(has_quantity, origin)).alias("kept"), count("*").alias("rows")
    )
    affected_ids = stage(
        id_summary.filter((col("rows") > 1) | col("kept").isNull()).drop("rows")
    )

    reason = when(has_quantity, "duplicate_order_id").otherwise("missing_quantity")
    candidates = conformed.select(
        "source_company",
        *PRECEDENCE,
        "landed_at",
        "order_id",
        *RAW_FIELDS,
        reason.alias("reason"),
    )
    dropped = selective_join(candidates, affected_ids, ["order_id"]).filter(
        ~origin.eqNullSafe(col("kept"))
    )
    return dropped.select(
        *candidates.drop("source_rank").columns,
        col("kept.source_company").alias("kept_company"),
        col("kept.file_id").alias("kept_file_id"),
        col("kept.row_no").alias("kept_row_no"),
    )


def run_quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write both companies' dropped rows to the quarantine table and return its summary columns."""
    dropped = find_dropped_rows(read_conformed_rows(spark, data_dir))
    return (
        Lake(spark, lake_dir).write(QUARANTINE_TABLE, dropped).select(*_SUMMARY_COLUMNS)
    )
