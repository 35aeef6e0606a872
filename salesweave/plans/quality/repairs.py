"""Suggest repairs for malformed but recoverable dates and numbers that cleaning cannot parse.

Cleaning stays strict so that financial figures never depend on inferred values. Repairs are opt-in:
review the suggestions, then pass a feed through ``apply_repairs`` to apply them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    lit,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from salesweave.feeds import Feed
from salesweave.functions.dates import DateLayout, format_date, parse_date
from salesweave.functions.numbers import parse_number
from salesweave.functions.text import strip
from salesweave.operators.aggregates import drop_nulls, union_all
from salesweave.plans.silver.clean import conform
from salesweave.schema import FEED_FIELDS
from salesweave.sources.tables import read_feeds

_DEVANAGARI_DIGITS = "०१२३४५६७८९"
_TIME_OF_DAY_PATTERN = r"[ T]\d\d?:\d\d(:\d\d)?\z"
_COMPACT_DATE_PATTERN = r"\A(\d{4})(\d\d)(\d\d)\z"
_UNIT_SUFFIX_PATTERN = r" ?(pcs|units?)\z"
# Matches Western (1,234,567) and Indian lakh (12,34,567) digit grouping.
_GROUPED_DIGITS_PATTERN = r"\A-?[1-9]\d{0,2}(,\d{2,3})?,\d{3}(\.\d+)?\z"
_DECIMAL_COMMA_PATTERN = r"\A(-?\d+),(\d\d?)\z"


def list_repairs(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per repairable value, with its replacement in the feed's expected format."""
    repair_exprs = _build_repair_expressions(feed)
    repair_structs = [
        struct(
            lit(feed.fields[name].lower()).alias("field_name"),
            col(f"raw_{name}").alias("raw_value"),
            expr.alias("repaired_value"),
        )
        for name, expr in repair_exprs.items()
    ]
    invalid_rows = conform(raw, feed).filter(greatest(*map(isnull, repair_exprs)))
    candidates = invalid_rows.select(
        "source_company", "row_no", "order_id", inline(array(*repair_structs))
    )
    return drop_nulls(candidates, "repaired_value")


def apply_repairs(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the repaired raw feed to consolidate instead of the original. No rows are dropped."""
    exprs = {name: col(f"raw_{name}") for name in FEED_FIELDS}
    exprs |= {
        name: coalesce(expr, exprs[name])
        for name, expr in _build_repair_expressions(feed).items()
    }
    columns = [
        expr.alias(raw_name) for expr, raw_name in zip(exprs.values(), feed.raw_columns)
    ]
    return conform(raw, feed).select("file_id", "row_no", *columns, "landed_at")


def _build_repair_expressions(feed: Feed) -> dict[str, Column]:
    """Map each typed column to its repaired raw text, or null if already valid or unrepairable."""
    price = replace(col("raw_unit_price_inr"), lit(feed.currency_sign))
    exprs = {
        "order_date": _normalize_date_text(col("raw_order_date"), feed.date_layout),
        "quantity": _normalize_number_text(
            regexp_replace("raw_quantity", _UNIT_SUFFIX_PATTERN, "")
        ),
        "unit_price_inr": _normalize_number_text(price),
    }
    return {name: when(isnull(name), expr) for name, expr in exprs.items()}


def _normalize_date_text(raw: Column, layout: DateLayout) -> Column:
    """Reformat a date to the feed's layout, trying the feed's own field order first.

    Falls back to the latest valid interpretation on or before the landing date.
    """
    date_text = regexp_replace(strip(raw), _TIME_OF_DAY_PATTERN, "")
    hyphenated = translate(
        regexp_replace(date_text, _COMPACT_DATE_PATTERN, "$1-$2-$3"), "/.", "--"
    )

    def parse_as(field_order: str) -> Column:
        return parse_date(hyphenated, DateLayout(field_order, "-"))

    candidates = array(parse_as("ymd"), parse_as("dmy"), parse_as("mdy"))
    valid_dates = F.filter(
        candidates, lambda date: date <= col("landed_at").cast("date")
    )
    return format_date(coalesce(parse_as(layout.order), array_max(valid_dates)), layout)


def _normalize_number_text(raw: Column) -> Column:
    """Normalize a number to ASCII digits with a decimal point and no grouping separators."""
    text = translate(strip(raw), _DEVANAGARI_DIGITS, "0123456789")
    ungrouped = when(
        text.rlike(_GROUPED_DIGITS_PATTERN), replace(text, lit(","))
    ).otherwise(text)
    normalized = regexp_replace(ungrouped, _DECIMAL_COMMA_PATTERN, "$1.$2")
    return when(parse_number(normalized).isNotNull(), normalized)


def run_repairable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List both companies' unparseable dates, quantities and prices that can be repaired."""
    return union_all(
        [list_repairs(raw, feed) for feed, raw in read_feeds(spark, data_dir).items()]
    )
