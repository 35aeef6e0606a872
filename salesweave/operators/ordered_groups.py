"""Window functions for groups that are too large for one task.

A regular window shuffles an entire group to one task. These functions first range-partition the
rows into equally sized slices. Each slice is processed independently, and values needed from other
slices come from a boundary table. Only groups that span slices appear in that table, so it has at
most two rows per slice and is safe to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from salesweave.operators.joins import join_on
from salesweave.operators.ranking import Order
from salesweave.sources.scratch import stage

_SLICE = "_slice"


def with_slice_id(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition ``df`` and add a slice ID column, unless it already has one.

    The functions below call this automatically. Call it first when several share a sort order.
    Range boundaries are sampled, so the result is staged to keep the slice IDs stable.
    """
    if _SLICE in df.columns:
        return df
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return stage(partitioned_df.withColumn(_SLICE, spark_partition_id()))


def with_running_sums(
    df: DataFrame,
    order_by: Order,
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum and a group total for each named expression in ``measures``.

    ``<name>`` is the running sum through the current row, and ``<name>_in_all`` is the group total.
    Without ``keys`` the table is one group. ``order_by`` must be unique within each group.
    """
    sliced_df = with_slice_id(df, keys, order_by)
    partition_keys = [*keys, _SLICE]

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = sliced_df.groupBy(*partition_keys).agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    boundaries_df = subtotals_df.select(
        *partition_keys,
        count("*").over(group_window).alias("_slices"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in measures),
    ).filter(col("_slices") > 1)

    slice_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_columns = []
    for name, measure in measures.items():
        offset = coalesce(f"_before_{name}", lit(0))
        sum_columns.append((offset + F.sum(measure).over(running_window)).alias(name))
        sum_columns.append(
            coalesce(f"_all_{name}", F.sum(measure).over(full_window)).alias(
                f"{name}_in_all"
            )
        )
    return join_on(sliced_df, broadcast(boundaries_df), partition_keys, "left").select(
        *df.columns, *sum_columns
    )


def with_position(
    df: DataFrame, order_by: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Prepend a ``position`` column with the 1-based row number within each group."""
    numbered_df = with_running_sums(df, order_by, {"position": lit(1)}, keys)
    return numbered_df.select("position", *df.columns)


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    step: int,
) -> DataFrame:
    """Add the per-group lead (``step=1``) or lag (``step=-1``) of ``value_col`` as ``output_col``.

    ``value_col`` must not contain nulls, because null marks the end of the group.
    """
    sliced_df = with_slice_id(df, keys, order_by)
    partition_keys = [*keys, _SLICE]
    boundary_agg = min_by if step > 0 else max_by
    adjacent_slice_value = lead("_edge", step).over(
        Window.partitionBy(*keys).orderBy(_SLICE)
    )
    boundaries_df = (
        sliced_df.groupBy(*partition_keys)
        .agg(boundary_agg(value_col, struct(*order_by)).alias("_edge"))
        .select(*partition_keys, adjacent_slice_value.alias("_across"))
        .filter(col("_across").isNotNull())
    )
    same_slice_value = lead(value_col, step).over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    joined_df = join_on(sliced_df, broadcast(boundaries_df), partition_keys, "left")
    return joined_df.select(
        *df.columns, coalesce(same_slice_value, "_across").alias(output_col)
    )
