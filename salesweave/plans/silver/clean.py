"""Conform a raw feed to the shared schema according to its feed definition.

Cleaning is one projection and one filter, so it needs no shuffle and also works on streams.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from salesweave.errors import FeedError
from salesweave.feeds import COMPANY_A, COMPANY_B, TEXT_FIELDS, Feed
from salesweave.functions.dates import parse_date
from salesweave.functions.money import price_in_inr
from salesweave.functions.numbers import parse_quantity
from salesweave.functions.text import fill_missing, markers_to_null, strip, map_label
from salesweave.operators.aggregates import drop_nulls, union_all
from salesweave.operators.joins import lookup_join
from salesweave.schema import (
    CLEAN_COLUMNS,
    FEED_FIELDS,
    UNKNOWN_REGION,
    UNMAPPED_CATEGORY,
)
from salesweave.sources.tables import RawFeeds, read_sales

# Lineage columns, also used as the deduplication order (ascending, nulls first): earlier feeds
# take precedence, then loaded records over delivered files, then lower row numbers.
PRECEDENCE = ("source_rank", "file_id", "row_no")
RAW_FIELDS = tuple(f"raw_{column}" for column in FEED_FIELDS)

FALLBACK_LABELS = {
    "category": UNMAPPED_CATEGORY,
    "region": UNKNOWN_REGION,
    "payment_mode": None,
}


def rename_fields(raw_df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Select the feed's unmodified fields as ``raw_<shared column>``, with lineage columns.

    Loaded records have a ``row_no`` and a null ``file_id``. Records from delivered files have both,
    with ``record_no`` used as ``row_no``. ``landed_at`` is null when unknown. All other columns are
    dropped unless listed in ``keep``.
    """
    row_no_column = "record_no" if "record_no" in raw_df.columns else "row_no"
    feed.require_columns(raw_df, row_no_column)

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            (col(name) if name in raw_df.columns else lit(None))
            .cast(data_type)
            .alias(name)
        )

    return raw_df.select(
        column_or_null("file_id", "long"),
        col(row_no_column).cast("long").alias("row_no"),
        column_or_null("landed_at", "timestamp_ntz"),
        *(
            col(f"`{source}`").alias(name)
            for source, name in zip(feed.raw_columns, RAW_FIELDS)
        ),
        *keep,
    )


def tag_source(df: DataFrame, feed: Feed, rank: int = 0) -> DataFrame:
    """Add the feed's ``source_company`` and ``source_rank`` columns."""
    return df.withColumns(
        {"source_company": lit(feed.company), "source_rank": lit(rank)}
    )


def map_labels_by_lookup(
    df: DataFrame, column: str, mapping_df: DataFrame
) -> DataFrame:
    """Replace ``column`` with its ``unified_label`` in ``mapping_df``, or a fallback label."""
    lookup_df = drop_nulls(mapping_df, "source_label").select(
        col("source_label").alias(column), "unified_label"
    )
    label = fill_missing(col("unified_label"), FALLBACK_LABELS[column])
    return (
        lookup_join(df, lookup_df, [column])
        .withColumn(column, label)
        .drop("unified_label")
    )


def conform(
    raw_df: DataFrame, feed: Feed, rank: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """Return every raw row with the typed shared columns, lineage columns and raw fields.

    No rows are dropped; unparseable values become null. ``missing_region`` and
    ``unmapped_category`` flag fallback labels. Spark prunes any columns not used downstream.
    """
    df = tag_source(rename_fields(raw_df, feed, keep), feed, rank).withColumns(
        _build_conform_expressions(feed)
    )
    for name, label_mapping in feed.vocabularies.items():
        if isinstance(label_mapping, DataFrame):
            df = map_labels_by_lookup(df, name, label_mapping)
    has_category_mapping = "category" in feed.vocabularies
    is_unmapped = (
        col("category") == UNMAPPED_CATEGORY if has_category_mapping else lit(False)
    )
    return df.withColumn("unmapped_category", is_unmapped)


@lru_cache(maxsize=32)
def _build_conform_expressions(feed: Feed) -> dict[str, Column]:
    """Build a feed's cleaning expressions. Cached because a job may reuse them across batches."""
    text_columns = {name: _text_column(feed, name) for name in TEXT_FIELDS}
    return text_columns | {
        "region": fill_missing(text_columns["region"], UNKNOWN_REGION),
        "order_date": parse_date(col("raw_order_date"), feed.date_layout),
        "quantity": parse_quantity(col("raw_quantity")),
        "unit_price_inr": price_in_inr(col("raw_unit_price_inr"), feed.inr_per_unit),
        "missing_region": markers_to_null(
            col("raw_region"), feed.missing_markers
        ).isNull(),
    }


def _text_column(feed: Feed, name: str) -> Column:
    raw_text = col(f"raw_{name}")
    text = strip(raw_text) if name in feed.stripped else raw_text
    if feed.missing_markers:
        text = when(~raw_text.isin(*feed.missing_markers), text)
    label_mapping = feed.vocabularies.get(name)
    if isinstance(label_mapping, Mapping):
        text = fill_missing(map_label(text, label_mapping), FALLBACK_LABELS[name])
    return text


def conform_all(feeds: RawFeeds) -> DataFrame:
    """Conform and union all feeds, assigning ``source_rank`` in the order they are given."""
    if not feeds:
        raise FeedError("there is no feed to consolidate")
    return union_all(
        [conform(df, feed, rank) for rank, (feed, df) in enumerate(feeds.items())]
    )


def filter_valid_rows(conformed_df: DataFrame) -> DataFrame:
    """Drop rows with a missing or unparseable quantity. No other field invalidates a row."""
    return drop_nulls(conformed_df, "quantity")


def clean(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid rows in the shared schema, without deduplicating orders."""
    return filter_valid_rows(conform(raw_df, feed)).select("row_no", *CLEAN_COLUMNS)


def run_clean_company_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the original company's feed and conform it to the shared schema."""
    return clean(read_sales(spark, data_dir, COMPANY_A), COMPANY_A)


def run_clean_company_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the acquired company's feed and conform its schema, currency and labels."""
    return clean(read_sales(spark, data_dir, COMPANY_B), COMPANY_B)
