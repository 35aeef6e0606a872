"""Aggregation helpers shared by the summary tables."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesweave.functions.numbers import percentage
from salesweave.sources.scratch import stage


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def summarize(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate ``measures`` by ``keys``, excluding rows with a null key."""
    return drop_nulls(df, *keys).groupBy(*keys).agg(*measures)


def with_share_of_total(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Add each row's ``amount_col`` as a percentage of the total, or null if the total is 0.

    The total is a scalar subquery over the staged input, so the input is computed only once and no
    single-partition window is needed.
    """
    df = stage(df)
    total = df.agg(F.sum(amount_col)).scalar()
    share = percentage(col(amount_col), col("_total"))
    return (
        df.select("*", total.alias("_total"))
        .withColumn(output_col, share)
        .drop("_total")
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
