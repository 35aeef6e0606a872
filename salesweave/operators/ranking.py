"""Deduplication and top-k selection, overall and per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, pmod, xxhash64

from salesweave.errors import require_positive

Order = Sequence[Column | str]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Nulls count as one key.

    Spark applies a window group limit before the shuffle, so even a heavily skewed key shuffles
    only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``position``, pruning before the shuffle."""
    require_positive("limit", k)

    def select_top_k(input_df: DataFrame, *partition_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn("position", row_number).filter(col("position") <= k)

    conf, candidates_df = df.sparkSession.conf, df
    # Spark skips the pre-shuffle group limit for large k, so take the top k per shard first.
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_shards = lit(int(conf.get("spark.sql.shuffle.partitions")))
        candidates_df = select_top_k(df, *keys, pmod(xxhash64(*df.columns), num_shards))
    return select_top_k(candidates_df, *keys).select(
        col("position").cast("long"), *df.columns
    )


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task keeps only its own top ``k``."""
    require_positive("limit", k)
    position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def desc_with_tie_breakers(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a deterministic sort order: ``measure`` descending, then ``tie_breakers``."""
    return [desc(measure), *nulls_last(*tie_breakers)]


def nulls_last(*columns: str) -> list[Column]:
    """Return an ascending sort order with nulls last. Spark defaults to nulls first."""
    return [asc_nulls_last(name) for name in columns]
