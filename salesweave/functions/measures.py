"""Shared business measures that keep aggregations consistent across tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from salesweave.schema import MONEY_TOTAL_TYPE


def is_paid_sale() -> Column:
    """Match silver rows that are paid sales, excluding returns, free goods and unpriced orders."""
    return (col("quantity") > 0) & (col("unit_price_inr") > 0)


def when_company(company: str, column: str) -> Column:
    """Return ``column`` for rows from ``company``, and null otherwise."""
    return when(col("source_company") == company, col(column))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_count(count: Column | str) -> Column:
    """Sum integer counts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(count), lit(0))


def total_orders() -> Column:
    """Count orders with a non-null id, including unpriced orders."""
    return F.count("order_id").alias("total_orders")


def total_units_sold() -> Column:
    """Sum units sold, net of returns."""
    return F.sum("quantity").alias("total_units_sold")


def total_revenue_inr() -> Column:
    """Sum revenue, net of refunds."""
    return sum_money("line_total_inr").alias("total_revenue_inr")


def sales_totals() -> list[Column]:
    """Return the order, unit and revenue aggregates for a group of silver rows."""
    return [total_orders(), total_units_sold(), total_revenue_inr()]


def rollup_totals() -> list[Column]:
    """Roll up order, unit and revenue totals from rows pre-aggregated at a finer grain."""
    return [
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_units_sold").alias("total_units_sold"),
        sum_money("total_revenue_inr").alias("total_revenue_inr"),
    ]
