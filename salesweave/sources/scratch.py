"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salesweave.errors import ParameterError
from salesweave.sources import folders

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/salesweave-{purpose}-{uuid4().hex}"
    )


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` to a temporary table that lasts for the application, and read it back.

    Use this to reuse a result or to truncate lineage in a loop. Unlike a cache, the table survives
    executor loss, supports column pruning and gives the optimizer accurate size statistics.
    ``options`` are passed to Spark's Parquet writer.
    """
    path = _write_temp_table(rows, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class StagedPartitions(dict[str, DataFrame]):
    """A staged table's partitions, keyed by value. ``whole`` reads all of them in a single scan."""

    def __init__(self, partitions: dict[str, DataFrame], full_df: DataFrame) -> None:
        super().__init__(partitions)
        self.whole = full_df


def stage_partitioned(rows: DataFrame, column: str) -> StagedPartitions:
    """Stage ``rows`` partitioned by ``column`` and return the partitions in ascending order.

    ``column`` should have low cardinality and values that need no escaping in a path.
    """
    spark, prefix = rows.sparkSession, f"{column}="
    path = _write_temp_table(rows, column)
    reader = spark.read.schema(rows.drop(column).schema)
    subdirs = [
        name for name in folders.list_names(spark, path) if name.startswith(prefix)
    ]
    partitions = {
        name.removeprefix(prefix): reader.parquet(f"{path}/{name}") for name in subdirs
    }
    return StagedPartitions(partitions, spark.read.schema(rows.schema).parquet(path))


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the tables that the current thread staged inside the block.

    A streaming application runs indefinitely, so each micro-batch runs in its own scope.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def _write_temp_table(rows: DataFrame, *partition_by: str, **options: str) -> str:
    path = new_scratch_path(rows.sparkSession, "stage")
    cleanup = folders.create_temp_folder(rows.sparkSession, path)
    if scope := _current_scope.get():
        scope.callback(cleanup)
    rows.write.options(**options).parquet(
        path, mode="append", partitionBy=list(partition_by)
    )
    return path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ParameterError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesweave-"))
    return sc.getCheckpointDir()
