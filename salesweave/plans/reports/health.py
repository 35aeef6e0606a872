"""Warehouse health check: run each report and summarize any failure in one line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from salesweave.errors import (
    SPARK_ERRORS,
    NotPublishedError,
    NoWarehouseError,
    summarize_error,
)
from salesweave.operators.concurrency import run_concurrently
from salesweave.plans.gold.tables import TOP_PRODUCTS
from salesweave.plans.reports.publish import PUBLISHED_SILVER
from salesweave.plans.reports.reports import LISTINGS, report
from salesweave.sources.tables import create_small_dataframe
from salesweave.sources.warehouse import Warehouse

_TABLE_BY_REPORT = {
    "overview": PUBLISHED_SILVER,
    **{name: table.name for name, table in LISTINGS.items()},
    "top-products": TOP_PRODUCTS.name,
}


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return each report's ``status``, with a ``row_count`` if ``ok`` or a ``message`` otherwise.

    The status is ``no_warehouse`` if nothing is published, and ``storage_error`` if the report's
    table is missing or unreadable. Each report is read independently and in full. Nothing is
    written.
    """

    def check_report(name: str) -> tuple[str, str, int | None, str | None]:
        try:
            # Hash all columns to force a full read; a count alone would let Spark prune them.
            row_count, _ = (
                report(warehouse, name).agg(count("*"), F.max(xxhash64("*"))).first()
            )
        except NoWarehouseError as error:
            return name, "no_warehouse", None, summarize_error(error)
        except (NotPublishedError, *SPARK_ERRORS) as error:
            table_label = (
                f"{_TABLE_BY_REPORT[name]} in the warehouse {warehouse.database}"
            )
            return (
                name,
                "storage_error",
                None,
                f"{table_label} cannot be read: {summarize_error(error)}",
            )
        return name, "ok", row_count, None

    results = list(
        run_concurrently(warehouse.spark, check_report, _TABLE_BY_REPORT).values()
    )
    schema = "report string, status string, row_count bigint, message string"
    return create_small_dataframe(warehouse.spark, results, schema)
