"""Read and write Parquet tables in the data lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesweave.errors import MissingInputError
from salesweave.sources import folders
from salesweave.sources.scratch import new_scratch_path

# Have Spark write this marker after each successful write, regardless of the cluster default.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Lake:
    """Tables under one root path, named by layer and purpose, e.g. ``gold/monthly_revenue``.

    The root defaults to a new scratch folder in the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.is_scratch = not root
        self.root = str(root or new_scratch_path(spark, "lake")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a table has a success marker. Partial writes are treated as missing."""
        return folders.exists(self.spark, f"{self.path(name)}/{SUCCESS_MARKER}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, inferring the schema from its files unless ``schema`` is given."""
        if not self.has(name):
            raise MissingInputError(
                f"{name} has not been written to the lake at {self.root}"
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str | int,
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back.

        ``options`` are passed to Spark's Parquet writer.
        """
        writer = rows.write.options(
            partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS, **options
        )
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        stored_df = self.read(name, rows.schema)
        return (
            stored_df.select(*(f"`{column}`" for column in rows.columns))
            if partition_by
            else stored_df
        )

    def write_partitions(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        writer = rows.write.options(partitionOverwriteMode="dynamic")
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
