"""Report labels missing from a feed's vocabulary and the revenue affected by each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from salesweave.errors import FeedError
from salesweave.feeds import COMPANY_B, Feed
from salesweave.functions.measures import sum_money
from salesweave.functions.money import line_total
from salesweave.plans.silver.clean import FALLBACK_LABELS, conform, filter_valid_rows
from salesweave.sources.tables import read_sales


def find_unmapped_labels(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return row count, revenue and first and last landing time per field and unmapped label."""
    if not feed.vocabularies:
        raise FeedError(f"{feed.company} translates no labels")
    label_structs = [
        struct(
            lit(feed.fields[name].lower()).alias("field_name"),
            col(f"raw_{name}").alias("raw_label"),
            col(name).eqNullSafe(FALLBACK_LABELS[name]).alias("missed"),
        )
        for name in feed.vocabularies
    ]
    labels = filter_valid_rows(conform(raw, feed)).select(
        "landed_at", "quantity", "unit_price_inr", inline(array(*label_structs))
    )
    return (
        labels.filter("missed")
        .groupBy("field_name", "raw_label")
        .agg(
            count("*").alias("row_count"),
            sum_money(line_total()).alias("revenue_inr"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def run_unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the acquired company's unmapped departments and sales regions."""
    return find_unmapped_labels(read_sales(spark, data_dir, COMPANY_B), COMPANY_B)
