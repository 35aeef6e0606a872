"""Run each cleaning rule in isolation, showing its input and output for every raw row."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from salesweave.feeds import COMPANY_A, COMPANY_B, Feed
from salesweave.functions.dates import month_key
from salesweave.functions.money import price_in_inr
from salesweave.functions.numbers import parse_number, parse_quantity
from salesweave.functions.text import fill_missing, markers_to_null, strip
from salesweave.plans.silver.clean import (
    RAW_FIELDS,
    conform,
    rename_fields,
    filter_valid_rows,
)
from salesweave.plans.silver.unify import (
    read_conformed_rows,
    deduplicate_orders,
    with_line_total,
)
from salesweave.schema import CLEAN_COLUMNS, UNKNOWN_REGION
from salesweave.sources.tables import read_sales

CleaningRule = Callable[[Column], Column]

_ROW_KEY_COLUMNS = ("source_company", "row_no")


def trace_rule(
    raw_df: DataFrame, feed: Feed, column: str, rule: CleaningRule | None = None
) -> DataFrame:
    """Return the raw and cleaned values of ``column``, using ``rule`` or the default cleaning."""
    text = col(f"raw_{column}")
    return conform(raw_df, feed).select(
        "row_no", text, rule(text).alias(column) if rule else column
    )


def _read_and_trace_rule(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    column: str,
    rule: CleaningRule | None = None,
) -> DataFrame:
    return trace_rule(read_sales(spark, data_dir, feed), feed, column, rule)


def run_conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and reorder the acquired company's raw fields to match the shared schema."""
    raw_df = read_sales(spark, data_dir, COMPANY_B)
    return rename_fields(raw_df, COMPANY_B).select("row_no", *RAW_FIELDS)


def run_tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's order id with its source company and feed rank."""
    return read_conformed_rows(spark, data_dir).select(
        *_ROW_KEY_COLUMNS, "source_rank", "raw_order_id"
    )


def run_parse_date_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse year-first dates. Invalid dates become null."""
    return _read_and_trace_rule(spark, data_dir, COMPANY_A, "order_date")


def run_parse_date_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse day-first dates. Invalid dates become null."""
    return _read_and_trace_rule(spark, data_dir, COMPANY_B, "order_date")


def run_coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantities as decimals. Non-numeric values become null."""
    return _read_and_trace_rule(
        spark, data_dir, COMPANY_A, "quantity", partial(parse_number, places=10)
    )


def run_truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantities as integers, truncating toward zero."""
    return _read_and_trace_rule(spark, data_dir, COMPANY_A, "quantity", parse_quantity)


def run_strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from product names."""
    return _read_and_trace_rule(spark, data_dir, COMPANY_B, "product_name", strip)


def run_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty region strings to null. Whitespace-only values are preserved."""
    return _read_and_trace_rule(spark, data_dir, COMPANY_A, "region", markers_to_null)


def run_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing regions with a placeholder so their rows are still counted."""
    rule = partial(fill_missing, stand_in=UNKNOWN_REGION)
    return _read_and_trace_rule(spark, data_dir, COMPANY_B, "region", rule)


def run_map_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the acquired company's departments to shared categories."""
    return _read_and_trace_rule(spark, data_dir, COMPANY_B, "category")


def run_map_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the acquired company's sales regions to shared zones."""
    return _read_and_trace_rule(spark, data_dir, COMPANY_B, "region")


def run_round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round INR prices to two decimal places using half-even rounding."""
    return _read_and_trace_rule(
        spark, data_dir, COMPANY_A, "unit_price_inr", price_in_inr
    )


def run_convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert USD prices to INR at the accounting exchange rate, rounding only once."""
    return _read_and_trace_rule(spark, data_dir, COMPANY_B, "unit_price_inr")


def run_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's reporting month from its order date."""
    month = month_key("order_date").alias("month")
    return read_conformed_rows(spark, data_dir).select(
        *_ROW_KEY_COLUMNS, "order_date", month
    )


def run_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows with their raw and parsed quantities."""
    return filter_valid_rows(read_conformed_rows(spark, data_dir)).select(
        *_ROW_KEY_COLUMNS, "raw_quantity", "quantity"
    )


def run_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid row's line total as quantity times rounded unit price."""
    line_totals_df = with_line_total(
        filter_valid_rows(read_conformed_rows(spark, data_dir))
    )
    return line_totals_df.select(
        *_ROW_KEY_COLUMNS, "quantity", "unit_price_inr", "line_total_inr"
    )


def run_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both cleaned feeds before deduplication."""
    return filter_valid_rows(read_conformed_rows(spark, data_dir)).select(
        "row_no", *CLEAN_COLUMNS
    )


def run_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the source row that deduplication keeps for each order id."""
    return deduplicate_orders(read_conformed_rows(spark, data_dir)).select(
        "order_id", *_ROW_KEY_COLUMNS
    )
