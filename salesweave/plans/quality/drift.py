"""Measure label distribution drift to detect source system changes before they show in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import DecimalType

from salesweave.feeds import LABEL_FIELDS
from salesweave.functions.dates import month_key
from salesweave.functions.measures import sum_count
from salesweave.functions.numbers import percentage
from salesweave.operators.joins import lookup_join
from salesweave.plans.silver.unify import read_conformed_rows
from salesweave.sources.scratch import stage

_DELIVERY_KEYS = ("source_company", "field_name", "start")
# Multiplying two row counts can overflow a long.
_COUNT_TYPE = DecimalType(15, 0)


def compute_label_drift(conformed: DataFrame) -> DataFrame:
    """Compute month-over-month drift in raw labels per company, label field and landing month.

    ``drift_pct`` is the total variation distance: the share of rows that would need relabelling to
    match the previous distribution. ``moved_most`` is the label whose share changed most, by
    ``moved_pct`` percentage points; null counts as a distinct label. A month is omitted if no rows
    landed in the previous month.
    """
    label_counts = stage(_count_labels_with_previous_month(conformed))
    totals = label_counts.groupBy(*_DELIVERY_KEYS).agg(
        F.sum("now").cast(_COUNT_TYPE).alias("all_now"),
        F.sum("before").cast(_COUNT_TYPE).alias("all_before"),
    )
    nonzero_totals = totals.filter(least("all_now", "all_before") > 0)

    # Compare shares over a common denominator to defer rounding until the end.
    delta = col("now") * col("all_before") - col("before") * col("all_now")
    denominator = F.max(col("all_now") * col("all_before"))
    largest_change = F.min(struct(-F.abs(delta), "label", delta.alias("move")))
    counts_with_totals = lookup_join(
        label_counts, nonzero_totals, _DELIVERY_KEYS, "inner"
    )
    month = month_key("start").alias("landed_month")
    return counts_with_totals.groupBy("source_company", "field_name", month).agg(
        F.sum("now").alias("raw_rows"),
        count_if(col("before") == 0).alias("new_labels"),
        count_if(col("now") == 0).alias("vanished_labels"),
        percentage(F.sum(F.abs(delta)), denominator * 2).alias("drift_pct"),
        largest_change["label"].alias("moved_most"),
        percentage(largest_change["move"], denominator).alias("moved_pct"),
    )


def _count_labels_with_previous_month(conformed: DataFrame) -> DataFrame:
    """Count current (``now``) and previous (``before``) month rows for labels present in either."""
    unpivoted = conformed.unpivot(
        [
            "source_company",
            trunc(col("landed_at").cast("date"), "month").alias("start"),
        ],
        [col(f"raw_{name}").alias(name) for name in LABEL_FIELDS],
        "field_name",
        "label",
    )
    month_offset = col("months_later")
    return (
        unpivoted.groupBy(*_DELIVERY_KEYS, "label")
        .count()
        .withColumn("months_later", explode(lit([0, 1])))
        .withColumn("start", add_months("start", month_offset))
        .groupBy(*_DELIVERY_KEYS, "label")
        .agg(
            sum_count(when(month_offset == 0, col("count"))).alias("now"),
            sum_count(when(month_offset == 1, col("count"))).alias("before"),
        )
    )


def run_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's category, region and payment mode drift between landing months."""
    return compute_label_drift(read_conformed_rows(spark, data_dir))
