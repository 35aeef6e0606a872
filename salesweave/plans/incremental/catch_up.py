"""Incrementally load newly landed rows and files through silver and gold into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from salesweave.operators.concurrency import run_concurrently
from salesweave.plans.gold.tables import DIMENSIONS, GOLD_TABLES, GoldTable, with_month
from salesweave.plans.incremental.silver_merge import merge_new_files, merge_new_records
from salesweave.plans.incremental.totals import merge_totals, compute_signed_totals
from salesweave.plans.reports.publish import publish
from salesweave.schema import PRODUCT_RANKING_KEYS
from salesweave.sources.journal import Journal
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage, staging_scope
from salesweave.sources.warehouse import Warehouse

# Grains of the running totals that the six gold tables are rolled up from.
_GRAINS = {"by_dimension": DIMENSIONS, "by_product": PRODUCT_RANKING_KEYS}
_RUNNING_TOTALS_TABLE = "gold/running_totals"


def catch_up(data_dir: str, lake: Lake, warehouse: Warehouse) -> bool:
    """Ingest unprocessed data, update gold, publish, and return whether anything was new.

    Gold is updated with the deltas of unapplied merges, regardless of which job ran them. Totals
    are fully recomputed only after silver is rebuilt or compacted. The checkpoint is written last,
    so an interrupted run can safely be retried. ``read_merge_log`` lists the rejected files.
    """
    silver = merge_new_records(data_dir, lake)
    merge_new_files(data_dir, lake)

    journal = Journal(lake.spark, lake.path(f"{_RUNNING_TOTALS_TABLE}/runs"))
    previous = journal.latest() or {"silver": None, "batches": [], "turn": 1}
    current = {
        "silver": [silver.folder, silver.generation()],
        "batches": silver.merged_batches(),
        "turn": 1 - previous["turn"],
    }
    is_incremental = current["silver"] == previous["silver"]
    new_batches = set(current["batches"]) - set(previous["batches"])
    if is_incremental and not new_batches:
        return False
    with staging_scope():
        if is_incremental:
            _update_gold(
                lake,
                stage(silver.effect(sorted(new_batches))),
                current["turn"],
                previous["turn"],
            )
        else:
            _update_gold(
                lake, silver.read().withColumn("sign", lit(1)), current["turn"], None
            )
    publish(lake, warehouse)
    journal.add(current)
    return True


def _update_gold(
    lake: Lake, signed_rows: DataFrame, slot: int, previous_slot: int | None
) -> None:
    def update_totals(grain: str) -> DataFrame:
        keys = _GRAINS[grain]
        totals = compute_signed_totals(with_month(signed_rows), keys)
        if previous_slot is not None:
            totals = merge_totals(
                totals.union(
                    lake.read(f"{_RUNNING_TOTALS_TABLE}/{previous_slot}/{grain}")
                ),
                keys,
            )
        return lake.write(
            f"{_RUNNING_TOTALS_TABLE}/{slot}/{grain}",
            totals.filter(col("sales_rows") > 0),
        )

    def roll_up(table: GoldTable) -> None:
        grain = next(
            name for name, keys in _GRAINS.items() if set(table.keys) <= set(keys)
        )
        lake.write(table.stored_as, table.from_totals(totals_by_grain[grain]))

    totals_by_grain = run_concurrently(lake.spark, update_totals, _GRAINS)
    run_concurrently(lake.spark, roll_up, GOLD_TABLES)
