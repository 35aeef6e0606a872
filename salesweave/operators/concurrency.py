"""Helpers that increase parallelism for work that would otherwise underutilize the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def repartition_if_few_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` across all cores by a unique ``key`` if it has fewer files than cores.

    Use this before work that costs far more than the shuffle, such as parsing. A large table has
    enough files and is returned unchanged. A micro-batch rarely does, so streams are always
    repartitioned.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Count the files in the JVM to avoid transferring their paths to Python.
    if not df.isStreaming and len(df._jdf.inputFiles()) >= num_cores:
        return df
    return df.repartition(num_cores, key)
