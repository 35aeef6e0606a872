"""Joins that handle data skew, where one join key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from salesweave.operators.sieve import bloom_filter_predicate
from salesweave.sources.scratch import stage

# Maximum in-memory size of a lookup table that can be broadcast.
BROADCAST_BYTES_SETTING = "spark.salesweave.broadcastBytes"
_BROADCAST_BYTES = 64 * 1024**2

# Minimum row count of a hot key. Smaller keys fit in one task, whatever their share of the table.
HOT_KEY_ROWS_SETTING = "spark.salesweave.hotKeyRows"
_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe equality.

    A small ``lookup_df`` is broadcast. Its size is measured unless the caller passes an upper bound
    in bytes as ``size``. Otherwise both sides are shuffled and the hot keys of ``rows`` are salted.
    Either side may be read twice, so stage expensive inputs first.
    """
    if _can_broadcast(
        rows.sparkSession, measure_size_bytes(lookup_df) if size is None else size
    ):
        return join_on(rows, broadcast(lookup_df), keys, how)
    return salted_join(rows, lookup_df, keys, how)


def selective_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or semi ``lookup_join`` where most of ``rows`` have no match.

    If the lookup is too large to broadcast, ``bloom_filter_predicate`` pre-filters unmatched rows
    before the shuffle.
    """
    size = measure_size_bytes(lookup_df)
    if not _can_broadcast(rows.sparkSession, size):
        rows = rows.filter(bloom_filter_predicate(lookup_df, keys))
    return lookup_join(rows, lookup_df, keys, how, size)


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_on``, salting each hot key of ``rows`` in proportion to its row count.

    Only the rows of ``other`` that have a hot key are replicated, once per salt value.
    """
    hot_keys_df = find_hot_keys(rows, keys)
    if hot_keys_df is None:
        return join_on(rows, other, keys, how)
    num_shards = coalesce("shards", lit(1))
    salted_df = join_on(rows, hot_keys_df, keys, "left").select(
        *rows.columns, _salt(rows, num_shards).alias("_salt")
    )
    replicated_df = join_on(other, hot_keys_df, keys, "left").select(
        *other.columns, explode(sequence(lit(0), num_shards - 1)).alias("_salt")
    )
    return join_on(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block: int = 2000
) -> DataFrame:
    """Perform an inner join whose keys may be heavily skewed on both sides. Null keys never match.

    Small inputs can produce very many pairs, so splitting tasks by input bytes is not enough. Each
    side of a key is split into blocks of about ``block`` rows, and each pair of blocks is joined
    independently. Keys present on only one side are dropped before the shuffle. Both sides are read
    twice.
    """
    # Hash collisions are harmless: the colliding keys just share a grid.
    key_hash = xxhash64(*keys).alias("_digest")
    is_left = col("_is_left")
    key_hashes_df = left.select(key_hash, lit(True).alias("_is_left")).union(
        right.select(key_hash, lit(False))
    )
    grids_df = stage(
        key_hashes_df.groupBy("_digest")
        .agg(
            ceil(count_if(is_left) / block).alias("_down"),
            ceil(count_if(~is_left) / block).alias("_across"),
        )
        .filter(least("_down", "_across") > 0)
    )
    size = measure_size_bytes(grids_df)
    join_keys = [*keys, "_down", "_across"]

    def salt_and_replicate(rows: DataFrame, salt_axis: str, other: str) -> DataFrame:
        salted_df = lookup_join(
            rows.select("*", key_hash), grids_df, ["_digest"], "inner", size
        ).select(
            *rows.columns,
            _salt(rows, col(salt_axis)).alias(salt_axis),
            explode(sequence(lit(0), col(other) - 1)).alias(other),
        )
        return salted_df.repartition(
            _get_shuffle_partitions(rows.sparkSession), *join_keys
        )

    joined_df = salt_and_replicate(left, "_down", "_across").join(
        salt_and_replicate(right, "_across", "_down").hint("merge"), join_keys
    )
    return joined_df.drop("_down", "_across")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys larger than half an average shuffle partition, or None if there are none.

    The ``shards`` column holds each key's number of salt values. Counts are estimated from a
    sample, which affects work distribution but never results. There are fewer than two hot keys per
    partition, so the result is broadcast.
    """
    num_partitions = _get_shuffle_partitions(rows.sparkSession)
    min_rows = _get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)

    counts_df = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    partitions_filled = (
        col("count") * num_partitions / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys_df = stage(
        counts_df.filter(col("count") >= min_rows * fraction)
        .select(*keys, partitions_filled.alias("tasks_filled"))
        .filter(col("tasks_filled") > 0.5)
        # Size each shard at a quarter of a partition, which it shares with other keys and shards.
        .select(*keys, ceil(col("tasks_filled") * 4).alias("shards"))
    )
    return None if hot_keys_df.isEmpty() else broadcast(hot_keys_df)


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those safe for a regular window and those with hot keys (or None).

    Pass ``row_count``, if known, to skip hot key detection for small tables.
    """
    below_threshold = row_count is not None and row_count < _get_hot_key_threshold(
        rows.sparkSession
    )
    hot_keys_df = None if below_threshold else find_hot_keys(rows, keys)
    if hot_keys_df is None:
        return rows, None
    return join_on(rows, hot_keys_df, keys, "anti"), join_on(
        rows, hot_keys_df, keys, "semi"
    )


def count_with_max_key_frequency(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, int]:
    """Return the row count and a sampled estimate of the maximum rows per key, in a single pass.

    Pass the estimate to ``split_hot_keys`` as ``row_count`` to skip hot key detection even for a
    large table, unless it has a hot key.
    """
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(rows.sparkSession)
    )
    sampled_hash = when(rand(seed=0) < fraction, xxhash64(*keys))
    counts_df = rows.select(sampled_hash.alias("digest")).groupBy("digest").count()
    sampled_count = when(col("digest").isNotNull(), col("count"))
    row_count, max_sampled_count = counts_df.agg(
        F.sum("count"), F.max(sampled_count)
    ).first()
    return row_count or 0, min(
        row_count or 0, round((max_sampled_count or 0) / fraction)
    )


def measure_size_bytes(rows: DataFrame) -> int:
    """Return the uncompressed size of ``rows`` in bytes using a full scan, or 0 if empty."""
    row_bytes = lit(8 + 16 * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += coalesce(octet_length(to_json(field.name)), lit(0))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _salt(rows: DataFrame, num_shards: Column) -> Column:
    """Compute a salt by hashing the row and its partition ID, so even identical rows spread out.

    The salt is independent of row order, so a retried task assigns the same values.
    """
    return pmod(xxhash64(*rows.columns, spark_partition_id()), num_shards)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_HOT_KEY_ROWS)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _can_broadcast(spark: SparkSession, size: int) -> bool:
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    max_bytes = int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES)))
    return not broadcast_disabled and size <= max_bytes
