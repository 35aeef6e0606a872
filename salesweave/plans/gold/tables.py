"""Definitions of the six gold tables: grouping keys, measures and sort order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from salesweave.functions.dates import month_key
from salesweave.functions.measures import rollup_totals, sales_totals
from salesweave.functions.money import average_amount
from salesweave.operators.aggregates import summarize, with_share_of_total
from salesweave.operators.ranking import desc_with_tie_breakers, nulls_last, top_k
from salesweave.schema import PRODUCT_RANKING_KEYS

DIMENSIONS = ("month", "category", "region", "source_company", "payment_mode")


@dataclass(frozen=True)
class GoldTable:
    """An aggregate table built from silver. Rows with a null in any of ``keys`` are excluded.

    Attributes:
        measures: The columns after the keys, in order.
        by_revenue: Whether to sort by descending revenue rather than by the keys.
        limit: Maximum number of rows to keep in that order, or None for no limit.
    """

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    by_revenue: bool = True
    limit: int | None = None

    @property
    def stored_as(self) -> str:
        """The table's name in the lake."""
        return f"gold/{self.name}"

    @property
    def orders_column(self) -> str | None:
        """The name of the order count column, or None if there is none."""
        return next((name for name in self.measures if name.endswith("_orders")), None)

    def order(self) -> list[Column]:
        """Return the sort order used by exports and reports."""
        if self.by_revenue:
            return desc_with_tie_breakers("total_revenue_inr", *self.keys)
        return nulls_last(*self.keys)

    def from_sales(self, sales: DataFrame) -> DataFrame:
        """Build the table from silver rows."""
        return self.finish(summarize(with_month(sales), self.keys, *sales_totals()))

    def from_totals(self, totals: DataFrame) -> DataFrame:
        """Build the table by rolling up finer-grained totals, such as ``dimension_totals``."""
        return self.finish(summarize(totals, self.keys, *rollup_totals()))

    def finish(self, totals: DataFrame) -> DataFrame:
        """Add derived measures to ``totals`` (one row per key) and apply the row limit."""
        average = average_amount(col("total_revenue_inr"), col("total_orders"))
        df = totals.withColumns(
            {"num_orders": col("total_orders"), "avg_order_value_inr": average}
        )
        if "pct_of_total_revenue" in self.measures:
            df = with_share_of_total(df, "total_revenue_inr", "pct_of_total_revenue")
        if self.limit is not None:
            df = top_k(df, self.order(), self.limit)
        return df.select(*self.keys, *self.measures)


MONTHLY_REVENUE = GoldTable(
    "monthly_revenue",
    keys=("month",),
    measures=("total_orders", "total_revenue_inr", "avg_order_value_inr"),
    by_revenue=False,
)
CATEGORY_PERFORMANCE = GoldTable(
    "category_performance",
    keys=("category",),
    measures=(
        "total_units_sold",
        "total_revenue_inr",
        "num_orders",
        "avg_order_value_inr",
    ),
)
REGION_PERFORMANCE = GoldTable(
    "region_performance",
    keys=("region",),
    measures=("total_orders", "total_revenue_inr"),
)
COMPANY_COMPARISON = GoldTable(
    "company_comparison",
    keys=("source_company",),
    measures=(
        "total_orders",
        "total_units_sold",
        "total_revenue_inr",
        "avg_order_value_inr",
    ),
    by_revenue=False,
)
PAYMENT_MODE_SUMMARY = GoldTable(
    "payment_mode_summary",
    keys=("payment_mode",),
    measures=("total_orders", "total_revenue_inr", "pct_of_total_revenue"),
)
TOP_PRODUCTS = GoldTable(
    "top_products",
    keys=PRODUCT_RANKING_KEYS,
    measures=("total_units_sold", "total_revenue_inr"),
    limit=15,
)
GOLD_TABLES = (
    MONTHLY_REVENUE,
    CATEGORY_PERFORMANCE,
    REGION_PERFORMANCE,
    COMPANY_COMPARISON,
    PAYMENT_MODE_SUMMARY,
    TOP_PRODUCTS,
)


def with_month(sales: DataFrame) -> DataFrame:
    """Add the ``month`` of each order."""
    return sales.withColumn("month", month_key("order_date"))


def dimension_totals(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by all five dimensions, including null keys."""
    return with_month(sales).groupBy(*DIMENSIONS).agg(*sales_totals())


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue per product, without the ``top_products`` row limit."""
    return summarize(sales, PRODUCT_RANKING_KEYS, *sales_totals()).drop("total_orders")
