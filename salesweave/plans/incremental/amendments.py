"""Track the latest state and version history of orders that are resent as corrections.

Unlike silver, these tables include the company in the key and give the latest row precedence.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.versions import build_version_history
from salesweave.plans.incremental.totals import split_by_landing_date
from salesweave.plans.silver.clean import conform_all, filter_valid_rows
from salesweave.plans.silver.unify import read_conformed_rows, with_line_total
from salesweave.schema import CLEAN_COLUMNS, ORDER_VALUE_COLUMNS, SILVER_COLUMNS
from salesweave.sources.intake import feed_table_names, iter_pending_loads
from salesweave.sources.keyed_table import KeyedTable
from salesweave.sources.lake import Lake

LATEST_ORDERS_TABLE = "silver/latest_orders"

# order_id comes first because Spark sorts fastest with a high-cardinality leading column.
_ORDER_KEYS = ("order_id", "source_company")
_ARRIVAL_ORDER = ("landed_at", "row_no")
_STATE_COLUMNS = (*SILVER_COLUMNS, "row_no", "landed_at")


def select_order_states(conformed: DataFrame) -> DataFrame:
    """Return rows that can insert or update an order: those with an id and a valid quantity."""
    return with_line_total(drop_nulls(filter_valid_rows(conformed), "order_id")).select(
        *_STATE_COLUMNS
    )


def latest_orders(lake: Lake) -> KeyedTable:
    """Return the table of latest order states, the upsert target for ``select_order_states``."""
    return KeyedTable(
        lake.spark,
        lake.path(LATEST_ORDERS_TABLE),
        _ORDER_KEYS,
        _ARRIVAL_ORDER,
        highest_wins=True,
    )


def build_order_versions(conformed: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 history. Consecutive duplicates do not create a new version."""
    history = build_version_history(
        select_order_states(conformed), _ORDER_KEYS, ORDER_VALUE_COLUMNS, _ARRIVAL_ORDER
    )
    return history.select(*CLEAN_COLUMNS, "version_no", "valid_from", "valid_to")


def run_upsert_latest_orders(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    since: date = date(2024, 4, 1),
) -> DataFrame:
    """Load the orders landed before ``since``, upsert the rest, and return the table."""
    lake = Lake(spark, lake_dir)
    table = latest_orders(lake)
    for load in iter_pending_loads(
        lake, f"{LATEST_ORDERS_TABLE}/records", data_dir, feed_table_names()
    ):
        for name, batch in split_by_landing_date(
            select_order_states(conform_all(load.feeds)), since
        ).items():
            table.merge(batch, f"{name}.{load.name}")
    return table.read().select(*_STATE_COLUMNS)


def run_order_version_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the history of both companies' orders."""
    history = build_order_versions(read_conformed_rows(spark, data_dir))
    return Lake(spark, lake_dir).write("silver/order_history", history)
