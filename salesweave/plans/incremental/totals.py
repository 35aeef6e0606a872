"""Incrementally maintain totals over merged silver rows, retracting rows that are replaced."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from salesweave.functions.measures import rollup_totals, sum_money
from salesweave.operators.aggregates import drop_nulls
from salesweave.plans.gold.tables import product_totals, with_month
from salesweave.plans.incremental.silver_merge import select_merge_candidates
from salesweave.plans.silver.clean import PRECEDENCE, conform_all
from salesweave.plans.silver.unify import read_conformed_rows, deduplicate_orders
from salesweave.schema import MONEY_TOTAL_TYPE, PRODUCT_RANKING_KEYS
from salesweave.sources.intake import feed_table_names, iter_pending_loads
from salesweave.sources.keyed_table import KeyedTable
from salesweave.sources.lake import Lake
from salesweave.sources.running_table import (
    MonthlyAggregateTable,
    IncrementalAggregateTable,
)

PRODUCT_TOTALS_TABLE = "gold/product_totals"


class IncrementalTotals:
    """Order, unit and revenue totals by ``keys`` that match a full rebuild after every batch.

    A separate copy of the orders, pruned to the required columns, is also stored under ``name``,
    so no merge can bypass the totals. Each key is a silver column or ``month``.
    """

    def __init__(self, lake: Lake, name: str, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self._counted = [*keys, "quantity", "line_total_inr"]
        self.orders = KeyedTable(
            lake.spark,
            lake.path(f"{name}/orders"),
            ["order_id"],
            PRECEDENCE,
            recall=self._counted,
        )
        table_cls = (
            MonthlyAggregateTable if "month" in keys else IncrementalAggregateTable
        )
        self.totals = table_cls(lake, f"{name}/totals")

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Project merge candidates to the columns that ``apply`` expects."""
        return with_month(rows).select("order_id", *PRECEDENCE, *self._counted)

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        """Merge a batch of projected candidates and apply its delta. Both steps are idempotent."""
        self.orders.merge(rows, batch_id)
        self.totals.add(
            self.effect(batch_id),
            batch_id,
            lambda partials: merge_totals(partials, self.keys),
        )

    def read(self) -> DataFrame:
        """Return the totals for every group with at least one silver row."""
        return self.totals.read().filter(col("sales_rows") > 0).drop("sales_rows")

    def effect(self, batch_id: str) -> DataFrame:
        """Return a merged batch's net delta per group: its new rows minus those they replaced."""
        addition = struct(lit(1).alias("sign"), *self._counted)
        old_values = (col("replaced")[name].alias(name) for name in self._counted)
        retraction = when(
            col("replaced").isNotNull(), struct(lit(-1).alias("sign"), *old_values)
        )
        signed_rows = self.orders.changes(batch_id).select(
            "order_id", inline(array(addition, retraction))
        )
        return compute_signed_totals(
            drop_nulls(signed_rows, "sign", *self.keys), self.keys
        )


def compute_signed_totals(signed_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate silver rows by ``keys``, weighting each row by its ``sign`` (1 or -1)."""
    sign = col("sign")
    return signed_rows.groupBy(*keys).agg(
        F.sum(sign).alias("sales_rows"),
        F.sum(when(col("order_id").isNull(), 0).otherwise(sign)).alias("total_orders"),
        F.sum(sign * col("quantity")).alias("total_units_sold"),
        sum_money(sign * col("line_total_inr")).alias("total_revenue_inr"),
    )


def merge_totals(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial ``compute_signed_totals`` results. Emptied groups are kept with zero totals."""
    return partials.groupBy(*keys).agg(
        F.sum("sales_rows").alias("sales_rows"), *rollup_totals()
    )


def split_by_landing_date(rows: DataFrame, cutoff: date) -> dict[str, DataFrame]:
    """Split rows into two named batches: landed before ``cutoff``, and landed on or after it."""
    is_before_cutoff = col("landed_at") < lit(cutoff).cast("timestamp_ntz")
    return {
        f"before-{cutoff}": rows.filter(is_before_cutoff),
        f"from-{cutoff}": rows.filter(~is_before_cutoff),
    }


def run_incremental_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    since: date = date(2024, 4, 1),
) -> DataFrame:
    """Snapshot product totals as of ``since``, apply later rows, and report the revenue change."""
    lake = Lake(spark, lake_dir)
    totals = IncrementalTotals(lake, PRODUCT_TOTALS_TABLE, PRODUCT_RANKING_KEYS)
    baseline_table = f"{PRODUCT_TOTALS_TABLE}/before-{since}"

    def write_baseline_totals() -> None:
        baseline_rows, _ = split_by_landing_date(
            read_conformed_rows(spark, data_dir), since
        ).values()
        lake.write(baseline_table, product_totals(deduplicate_orders(baseline_rows)))

    for load in iter_pending_loads(
        lake, f"{PRODUCT_TOTALS_TABLE}/records", data_dir, feed_table_names()
    ):
        batches = split_by_landing_date(conform_all(load.feeds), since)
        if not batches[f"before-{since}"].isEmpty():
            write_baseline_totals()
        for name, rows in batches.items():
            totals.apply(
                totals.narrow(select_merge_candidates(rows)), f"{name}.{load.name}"
            )
    if not lake.has(baseline_table):
        write_baseline_totals()

    baseline = lake.read(baseline_table).select(
        *PRODUCT_RANKING_KEYS, col("total_revenue_inr").alias("before")
    )
    revenue_change = (col("total_revenue_inr") - coalesce("before", lit(0))).cast(
        MONEY_TOTAL_TYPE
    )
    refreshed = totals.read().join(baseline, list(PRODUCT_RANKING_KEYS), "left")
    return refreshed.select(
        *PRODUCT_RANKING_KEYS,
        "total_units_sold",
        "total_revenue_inr",
        revenue_change.alias("revenue_change_inr"),
    )
