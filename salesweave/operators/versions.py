"""Version history (SCD Type 2) of keyed records, with a validity interval for each version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from salesweave.operators.joins import split_hot_keys
from salesweave.operators.ordered_groups import (
    with_slice_id,
    with_adjacent_value,
    with_position,
)
from salesweave.sources.scratch import stage


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return one row per change in ``tracked_columns`` for each key.

    Adds ``version_no``, ``valid_from`` and ``valid_to``. ``order_by`` must start with the row's
    timestamp and be unique within each key. Regular keys need one shuffle. Hot keys, such as a
    placeholder ID, are range-partitioned into slices.
    """
    states_df = df.select(*keys, *order_by, struct(*tracked_columns).alias("state"))
    regular_df, hot_df = split_hot_keys(states_df, keys)
    history_df = _build_versions_windowed(regular_df, keys, order_by)
    if hot_df is not None:
        history_df = history_df.unionByName(
            _build_versions_sliced(hot_df, keys, order_by)
        )
    valid_from = col(order_by[0]).alias("valid_from")
    return history_df.select(*keys, "state.*", "version_no", valid_from, "valid_to")


def _build_versions_windowed(
    states_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    changes_df = _filter_state_changes(
        states_df.withColumn("before", lag("state").over(window))
    )
    return changes_df.select(
        "*",
        row_number().over(window).cast("long").alias("version_no"),
        lead(order_by[0]).over(window).alias("valid_to"),
    )


def _build_versions_sliced(
    states_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sliced_df = with_slice_id(states_df, keys, order_by)
    changes_df = stage(
        _filter_state_changes(
            with_adjacent_value(sliced_df, keys, order_by, "state", "before", step=-1)
        )
    )
    numbered_df = with_position(changes_df, order_by, keys).withColumnRenamed(
        "position", "version_no"
    )
    versions_df = with_adjacent_value(
        numbered_df, keys, order_by, order_by[0], "valid_to", step=1
    )
    return versions_df.select(*states_df.columns, "version_no", "valid_to")


def _filter_state_changes(states_df: DataFrame) -> DataFrame:
    return states_df.filter(~col("state").eqNullSafe(col("before"))).drop("before")
