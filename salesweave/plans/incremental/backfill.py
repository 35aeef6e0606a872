"""Backfill one month with a corrected exchange rate without rewriting other partitions."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from salesweave.feeds import COMPANY_B, Feed
from salesweave.functions.dates import first_day, month_key
from salesweave.functions.money import price_in_inr
from salesweave.operators.joins import join_on
from salesweave.plans.silver.clean import conform
from salesweave.plans.silver.stored import (
    MONTHLY_SCHEMA,
    has_silver,
    open_partitioned_silver,
    overwrite_month_partitions,
    write_silver,
)
from salesweave.plans.silver.unify import (
    read_conformed_rows,
    deduplicate_orders,
    with_line_total,
)
from salesweave.schema import SILVER_COLUMNS
from salesweave.sources.lake import Lake
from salesweave.sources.tables import read_sales

_RAW_ROW_KEYS = ("source_company", "file_id", "row_no")


def read_by_month(lake: Lake) -> DataFrame:
    """Read silver, migrating it to monthly partitions if needed so ``month`` filters can prune."""
    return (
        open_partitioned_silver(lake)
        .read(MONTHLY_SCHEMA)
        .select(*SILVER_COLUMNS, "month")
    )


def backfill_month(
    lake: Lake, raw: DataFrame, feed: Feed, month: str, rate: Decimal
) -> None:
    """Reprice the stored orders in ``month`` that came from ``raw``, using exchange rate ``rate``.

    Only that month is shuffled and written, and the other feeds are not read. Prices are recomputed
    from the raw values, so the backfill is idempotent.
    """
    first_day(month)
    silver = open_partitioned_silver(lake)
    if month not in silver.turns:
        return
    month_rows = conform(raw, feed).filter(month_key("order_date") == month)
    price = price_in_inr(col("raw_unit_price_inr"), rate).alias("price")
    stored = silver.read(MONTHLY_SCHEMA).filter(col("month") == month)
    joined = join_on(
        stored,
        month_rows.select(*_RAW_ROW_KEYS, price).distinct(),
        _RAW_ROW_KEYS,
        "left",
    )
    repriced = joined.withColumn("unit_price_inr", coalesce("price", "unit_price_inr"))
    overwrite_month_partitions(lake, with_line_total(repriced), [month])


def run_backfill_month(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    month: str = "2023-06",
    rate: Decimal = Decimal("82.25"),
) -> DataFrame:
    """Backfill one month with a corrected USD rate, writing silver first if it does not exist."""
    lake = Lake(spark, lake_dir)
    if not has_silver(lake):
        write_silver(lake, deduplicate_orders(read_conformed_rows(spark, data_dir)))
    backfill_month(lake, read_sales(spark, data_dir, COMPANY_B), COMPANY_B, month, rate)
    return read_by_month(lake)
