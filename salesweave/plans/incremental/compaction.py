"""Compact silver month partitions that have many small files or oversized ones."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, pmod, xxhash64

from salesweave.errors import require_positive
from salesweave.functions.measures import total_revenue_inr
from salesweave.plans.silver.stored import (
    MONTHLY_SCHEMA,
    concatenate_month_partitions,
    open_partitioned_silver,
    overwrite_month_partitions,
)
from salesweave.sources import folders
from salesweave.sources.lake import Lake
from salesweave.sources.tables import create_small_dataframe

# Partitions below this fraction of the target file size share one shuffle, saving a job for each.
_JOB_THRESHOLD_RATIO = 1 / 128


def compact_silver(lake: Lake, target_bytes: int = 128 * 1024**2) -> DataFrame:
    """Compact silver and return each month's resulting row count, revenue, file counts and size.

    A partition is skipped if it has at most one file per half of ``target_bytes``, rounded up,
    and no file larger than twice ``target_bytes``. New files are written alongside the old ones
    and swapped in atomically, so an interrupted run cannot lose or duplicate rows.
    """
    require_positive("target_bytes", target_bytes)
    sizes_before = sizes_after = _list_file_sizes(lake)
    if fragmented := _plan_concatenation(sizes_before, target_bytes):
        concatenate_month_partitions(lake, fragmented)
        sizes_after = _list_file_sizes(lake)
    # Rows compress better once combined, which can leave a partition with too many files again.
    attempted = set()
    while pending := _plan_file_counts(sizes_after, target_bytes).items() - attempted:
        _rewrite_partitions(lake, dict(sorted(pending)))
        sizes_after, attempted = _list_file_sizes(lake), attempted | pending

    file_stats = [
        (month, len(sizes_before[month]), len(sizes), sum(sizes))
        for month, sizes in sizes_after.items()
    ]
    schema = "month string, files_before long, files_after long, bytes_after long"
    by_month = open_partitioned_silver(lake).read(MONTHLY_SCHEMA).groupBy("month")
    monthly_totals = by_month.agg(count("*").alias("row_count"), total_revenue_inr())
    return monthly_totals.join(
        broadcast(create_small_dataframe(lake.spark, file_stats, schema)), "month"
    )


def _list_file_sizes(lake: Lake) -> dict[str, list[int]]:
    silver = open_partitioned_silver(lake)
    files_by_month = {
        month: folders.list_files(lake.spark, silver.folder(month))
        for month in silver.turns
    }
    return {
        month: [file.size for file in files if file.name.endswith(".parquet")]
        for month, files in files_by_month.items()
    }


def _plan_file_counts(
    sizes_by_month: dict[str, list[int]], target_bytes: int
) -> dict[str, int]:
    return {
        month: math.ceil(sum(sizes) / target_bytes)
        for month, sizes in sizes_by_month.items()
        if len(sizes) > math.ceil(2 * sum(sizes) / target_bytes)
        or max(sizes) > 2 * target_bytes
    }


def _plan_concatenation(
    sizes_by_month: dict[str, list[int]], target_bytes: int
) -> dict[str, int]:
    """Return target file counts for partitions whose small files only need concatenating."""
    eligible = {
        month: sizes
        for month, sizes in sizes_by_month.items()
        if max(sizes) <= target_bytes
        and sum(sizes) >= target_bytes * _JOB_THRESHOLD_RATIO
    }
    return _plan_file_counts(eligible, target_bytes)


def _rewrite_partitions(lake: Lake, file_counts: dict[str, int]) -> None:
    """Rewrite partitions with one task per output file, so large months are written in parallel."""
    plan = list(
        zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        )
    )
    task_ranges = create_small_dataframe(
        lake.spark, plan, "month string, files int, first_task int"
    )
    rows = (
        open_partitioned_silver(lake)
        .read(MONTHLY_SCHEMA)
        .filter(col("month").isin(*file_counts))
    )
    partition_id = (col("first_task") + pmod(xxhash64("order_id"), "files")).cast("int")
    repartitioned = rows.join(broadcast(task_ranges), "month").repartitionById(
        sum(file_counts.values()), partition_id
    )
    overwrite_month_partitions(lake, repartitioned, list(file_counts))
