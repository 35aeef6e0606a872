"""Exact medians of decimals, without holding a group's values in memory."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    row_number,
    shiftright,
    sort_array,
    when,
)

from salesweave.operators.aggregates import drop_nulls
from salesweave.operators.joins import join_on, split_hot_keys
from salesweave.operators.ordered_groups import with_running_sums

_HALF = Decimal("0.5")


def with_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Drop rows with a null ``value_col`` and add each key's count (``values``) and ``median``.

    Regular keys need one shuffle. Rows with hot keys, such as a best seller, are not shuffled;
    their few medians are added with a broadcast join. ``df`` is read several times.
    """
    regular_df, hot_df = split_hot_keys(drop_nulls(df, value_col), keys)
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_value = when(
        _contains_median_rank(col("_rank"), lit(1), col("values")), col(value_col)
    )
    rank_columns = {
        "_rank": row_number().over(window),
        "values": F.count("*").over(full_window),
    }
    median = (
        F.min(middle_value).over(full_window) + F.max(middle_value).over(full_window)
    ) * _HALF
    result_df = (
        regular_df.withColumns(rank_columns).withColumn("median", median).drop("_rank")
    )
    if hot_df is None:
        return result_df
    return result_df.unionByName(
        join_on(hot_df, broadcast(exact_median(hot_df, keys, value_col)), keys)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the non-null count (``values``) and exact ``median`` of ``value_col`` per key.

    Equal values are counted before the shuffle, and the median is located from cumulative counts,
    so no group has to fit in one task even if all its values are distinct.
    """
    counts_df = drop_nulls(df, value_col).groupBy(*keys, value_col).count()
    ranked_df = with_running_sums(counts_df, [value_col], {"rank": col("count")}, keys)
    group_size = col("rank_in_all")
    return (
        ranked_df.filter(_contains_median_rank(col("rank"), col("count"), group_size))
        .groupBy(*keys)
        .agg(
            F.max(group_size).alias("values"),
            ((F.min(value_col) + F.max(value_col)) * _HALF).alias("median"),
        )
    )


def array_median(values: Column) -> Column:
    """Return the median of a small array of decimals, or null if it is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower = get(sorted_values, shiftright(size - 1, 1))
    upper = get(sorted_values, shiftright(size, 1))
    return (lower + upper) * _HALF


def _contains_median_rank(
    last_rank: Column, count: Column, group_size: Column
) -> Column:
    """Check whether the ``count`` ranks up to ``last_rank`` include a median rank of the group."""
    return (last_rank * 2 >= group_size) & ((last_rank - count) * 2 <= group_size)
