"""A merge-on-read table that supports batch upserts and exposes one current row per key."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    first,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from salesweave.errors import MissingInputError
from salesweave.operators.joins import count_with_max_key_frequency, split_hot_keys
from salesweave.operators.ranking import keep_first
from salesweave.operators.sieve import bloom_filter_predicate
from salesweave.sources import folders
from salesweave.sources.journal import Journal
from salesweave.sources.scratch import stage, stage_partitioned, staging_scope
from salesweave.sources.warehouse import catalog_name_for_path, location_clause

# The range predicate runs on every stored row, so its generated code must be small enough to compile.
_NUM_KEY_RANGES = 16
# Range and Bloom filters shuffle the batch keys several times, so they need a far larger table to pay off.
_MIN_STORED_BYTES_PER_KEY = 4096
# Lookahead scans the stored keys twice in total, versus once per merge without it.
_MIN_BATCHES_FOR_LOOKAHEAD = 3


class TableLayout(NamedTuple):
    """The table's physical layout. Each compaction starts a new generation."""

    generation: int
    buckets: int
    columns: str


class BatchProfile(NamedTuple):
    """Pre-merge statistics for a batch: its row count and maximum rows per key.

    ``held`` describes the current row of each batch key that will already exist at merge time.
    """

    rows: int | None = None
    largest_key: int | None = None
    held: DataFrame | None = None


class KeyedTable:
    """A bucketed Parquet table that supports upserts without rewriting or shuffling stored data.

    A merge shuffles only the batch, joins it to the stored rows by bucket, and appends the rows
    that take precedence, each with a ``replaced`` struct describing the previous version. Ties keep
    the stored row, so merges are idempotent: retrying an interrupted merge appends only the missing
    rows. Files are sorted by key, so Parquet statistics can skip files and pages outside the
    batch's key ranges.

    Args:
        keys: String or numeric columns that identify a row. Comparison is null-safe.
        precedence: Columns that rank rows with the same key. The lowest value wins.
        highest_wins: Prefer the highest value instead.
        recall: Extra columns to record from a replaced row. Merges read no other stored columns.
        buckets: Initial bucket count, which bounds parallelism. Derived from the first batch by
            default.
        files_per_bucket: Compaction threshold for files per bucket. Each merge adds a file to a
            bucket; above this count, the next merge compacts the table first.
        bytes_per_bucket: Compaction threshold for bucket size.
        rows_per_bucket: Target rows per bucket for the first batch; one task sorts each bucket. A
            later batch with over twice this many triggers compaction into more buckets.
        skip_above_bytes: Table size above which data skipping is used. For smaller tables, a full
            scan is cheaper than computing key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        precedence: Sequence[str],
        *,
        highest_wins: bool = False,
        recall: Sequence[str] = (),
        buckets: int | None = None,
        files_per_bucket: int = 64,
        bytes_per_bucket: int = 1024**3,
        rows_per_bucket: int = 500_000,
        skip_above_bytes: int = 64 * 1024**2,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.highest_wins = highest_wins
        self.files_per_bucket = files_per_bucket
        self.bytes_per_bucket = bytes_per_bucket
        self.rows_per_bucket = rows_per_bucket
        self.skip_above_bytes = skip_above_bytes
        self._layouts = Journal(spark, f"{folder}/layouts")
        self._noted = [*precedence, *recall]
        self._first_buckets = buckets
        self._null_flags = {key: f"{key}_is_null" for key in keys}
        self._identity = [*keys, *self._null_flags.values()]

    def merged_batches(self) -> list[str]:
        """Return the IDs of all fully merged batches."""
        return folders.list_names(self.spark, f"{self.folder}/merged")

    def create(self, template_df: DataFrame) -> TableLayout:
        """Create an empty table with the columns of ``template_df`` if it does not exist."""
        if layout := self._find_layout():
            return layout
        audit_columns = {
            "inserted_batch": lit(""),
            "updated_batch": lit(""),
            "replaced": struct(*self._noted),
        }
        dtypes = self._without_null_keys(template_df).withColumns(audit_columns).dtypes
        num_buckets = self._first_buckets or _choose_bucket_count(template_df)
        return self._record(
            TableLayout(1, num_buckets, ", ".join(map(" ".join, dtypes)))
        )

    def look_ahead(self, df: DataFrame, batch_col: Column) -> dict[str, BatchProfile]:
        """Profile the pending batches in ``df``, assuming they are merged next in batch ID order.

        Without a profile, each merge scans everything written by earlier merges. This finds
        duplicate keys across all batches at once and tracks only those from batch to batch. ``df``
        is read three times, so stage it first. Returns no profiles if there are too few batches or
        if ``recall`` is set, since its values depend on how a merge breaks ties.
        """
        tagged_df = df.withColumns({"_batch": batch_col, "inserted_batch": batch_col})
        pending_df = self._without_null_keys(
            tagged_df.filter(~col("_batch").isin(self.merged_batches()))
        )
        row_counts = dict(pending_df.groupBy("_batch").count().collect())
        if (
            len(row_counts) < _MIN_BATCHES_FOR_LOOKAHEAD
            or self._noted != self.precedence
        ):
            return {}
        columns = [*self._identity, *self.precedence, "_batch", "inserted_batch"]
        candidates_df = pending_df.select(columns)
        if layout := self._find_layout():
            stored_df = self._stored_near(pending_df, layout).withColumn(
                "_batch", lit(None)
            )
            candidates_df = candidates_df.union(stored_df.select(columns))
        duplicates_df = stage_partitioned(self._repeats(candidates_df), "_batch").whole
        max_rows_per_key = dict(duplicates_df.groupBy("_batch").max("_rows").collect())

        def build_profile(batch_id: str) -> BatchProfile:
            existing_df = duplicates_df.filter(col("_batch") == batch_id).drop(
                "_batch", "_rows"
            )
            return BatchProfile(
                row_counts[batch_id], max_rows_per_key.get(batch_id, 1), existing_df
            )

        return {batch_id: build_profile(batch_id) for batch_id in row_counts}

    def merge(
        self, batch_df: DataFrame, batch_id: str, profile: BatchProfile | None = None
    ) -> None:
        """Upsert ``batch_df``: insert new keys and replace the stored rows it takes precedence over.

        Given a ``profile`` from ``look_ahead``, the batch is read once and the table is not scanned.
        """
        marker_path = f"{self.folder}/merged/{batch_id}"
        if folders.exists(self.spark, marker_path):
            return
        layout = self.create(batch_df)
        profile = profile or BatchProfile(
            *count_with_max_key_frequency(batch_df, self.keys)
        )
        num_files, size_bytes = folders.get_content_summary(
            self.spark, self._rows_folder(layout)
        )
        min_buckets = math.ceil(profile.rows / self.rows_per_bucket)
        required_buckets = max(
            num_files / self.files_per_bucket,
            size_bytes / self.bytes_per_bucket,
            min_buckets / 2,
        )
        if not num_files:
            num_buckets = self._first_buckets or max(
                min_buckets, _choose_bucket_count(batch_df)
            )
            if num_buckets > layout.buckets:
                layout = self._record(layout._replace(buckets=num_buckets))
        elif required_buckets > layout.buckets:
            layout = self.compact(min_buckets)
        with staging_scope():
            self.winners(batch_df, batch_id, profile).write.insertInto(
                self._table_name(layout)
            )
        folders.write_note(self.spark, marker_path)

    def winners(
        self, batch_df: DataFrame, batch_id: str, profile: BatchProfile = BatchProfile()
    ) -> DataFrame:
        """Return the rows that merging ``batch_df`` would append, without modifying the table."""
        layout, row_count = self._layout(), profile.rows
        keyed_df = self._without_null_keys(batch_df)
        num_files, size_bytes = folders.get_content_summary(
            self.spark, self._rows_folder(layout)
        )
        # A per-bucket hash join with the batch as build side needs no Bloom filter or sort of stored rows.
        is_large_batch = (
            self.skip_above_bytes
            < size_bytes
            <= (row_count or 0) * _MIN_STORED_BYTES_PER_KEY
        )
        has_lookahead = profile.held is not None
        use_hash_join = (
            not has_lookahead
            and is_large_batch
            and self._fits_in_memory(row_count, layout)
        )
        if has_lookahead or use_hash_join:
            stored_df = self._stored(batch_df.sparkSession, layout)
        else:
            stored_df = self._stored_near(keyed_df, layout)
        # Shuffle rows directly to their buckets. Only hot keys justify an extra sort and shuffle first.
        regular_df, hot_df = split_hot_keys(
            keyed_df, self._identity, profile.largest_key
        )
        reduced_df = (
            regular_df if hot_df is None else regular_df.unionByName(self._best(hot_df))
        )
        candidates_df = self._best(
            reduced_df.repartition(layout.buckets, *self._identity)
        )
        replaced_type = stored_df.schema["replaced"].dataType
        if not num_files:
            audit_columns = dict.fromkeys(
                ("inserted_batch", "updated_batch"), lit(batch_id)
            )
            inserted_df = candidates_df.withColumns(
                {**audit_columns, "replaced": lit(None).cast(replaced_type)}
            )
            return inserted_df.select(*stored_df.columns)
        replaced = col("replaced")
        if has_lookahead:
            existing_df = profile.held
            current_version = replaced
        else:
            stored_version = struct(*replaced_type.fieldNames())
            existing_df = stored_df.select(
                *self._identity, "inserted_batch", stored_version.alias("replaced")
            )
            # Resolve the current version after the join, so only keys in the batch are evaluated.
            current_version = self._best_note(replaced).over(
                Window.partitionBy(*self._identity)
            )
        should_upsert = replaced.isNull() | (
            (replaced == col("_current")) & self._beats(replaced)
        )
        batch_columns = {
            "inserted_batch": coalesce("inserted_batch", lit(batch_id)),
            "updated_batch": lit(batch_id),
        }
        return (
            candidates_df.hint("shuffle_hash" if use_hash_join else "merge")
            .join(existing_df, self._identity, "left")
            .withColumns({"_current": current_version, **batch_columns})
            .filter(should_upsert)
            .select(*stored_df.columns)
        )

    def read(self) -> DataFrame:
        """Return each key's current row, with the batches that inserted and last updated it."""
        return self._with_null_keys(self._current(self._layout()).drop("replaced"))

    def changes(self, batch_id: str) -> DataFrame:
        """Return the rows written by a batch, with any previous version in ``replaced``.

        Call this before the next merge, since compaction drops rows superseded by later batches.
        """
        stored_df = self._stored(self.spark, self._layout())
        return self._with_null_keys(stored_df.filter(col("updated_batch") == batch_id))

    def effect(self, batch_ids: Sequence[str]) -> DataFrame:
        """Return the batches' changelog: ``sign`` is 1 for written rows and -1 for replaced rows.

        The batches must have been merged since the table's ``generation`` last changed.
        """
        layout = self._layout()
        added_df = self._stored(self.spark, layout).filter(
            col("updated_batch").isin(*batch_ids)
        )
        replaced_version = struct(
            *(col("replaced")[name].alias(name) for name in self.precedence)
        )
        updates_df = added_df.filter(self._has_replaced()).withColumn(
            "_row", replaced_version
        )
        stored_df = self._stored_near(updates_df, layout).withColumn(
            "_row", struct(*self.precedence)
        )
        versions_df = updates_df.groupBy(*self._identity).agg(
            collect_list("_row").alias("_rows")
        )
        replaced_df = stored_df.join(versions_df, self._identity).filter(
            "array_contains(_rows, _row)"
        )
        changelog_df = added_df.withColumn("sign", lit(1)).unionByName(
            replaced_df.drop("_row", "_rows").withColumn("sign", lit(-1))
        )
        return self._with_null_keys(changelog_df.drop("replaced"))

    def generation(self) -> int:
        """Return the generation number, which increments with each compaction."""
        return self._layout().generation

    def compact(self, min_buckets: int = 1) -> TableLayout:
        """Rewrite only the current rows, one file per bucket, with headroom to double in size.

        Compaction alternates between two folders, so readers and restarted jobs see the old one
        until the new one is fully written and committed. Rows are shuffled only if the bucket count
        increases.
        """
        old_layout = self._layout()
        size_bytes = folders.get_content_summary(
            self.spark, self._rows_folder(old_layout)
        ).size
        num_buckets = max(
            old_layout.buckets,
            min_buckets,
            math.ceil(2 * size_bytes / self.bytes_per_bucket),
        )
        new_layout = TableLayout(
            old_layout.generation + 1, num_buckets, old_layout.columns
        )

        current_df = self._best(self._stored(self.spark, old_layout))
        if new_layout.buckets != old_layout.buckets:
            current_df = current_df.repartition(new_layout.buckets, *self._identity)
        current_df.write.insertInto(
            self._register(self.spark, new_layout), overwrite=True
        )
        return self._record(new_layout)

    def _current(self, layout: TableLayout) -> DataFrame:
        """Return the current row for each key.

        Every superseded row is recorded by the row that replaced it. Large tables therefore avoid a
        sort by using a per-bucket hash anti join against those records, provided they fit in memory.
        """
        stored_df = self._stored(self.spark, layout)
        replaced_df = stored_df.filter(self._has_replaced()).select(
            *self._identity, col("replaced").alias("_noted")
        )
        size_bytes = folders.get_content_summary(
            self.spark, self._rows_folder(layout)
        ).size
        if size_bytes <= self.skip_above_bytes or not self._fits_in_memory(
            replaced_df.count(), layout
        ):
            return self._best(stored_df)
        key_aliases = {name: f"_noted_{name}" for name in self._identity}
        key_conditions = [
            col(name) == col(alias) for name, alias in key_aliases.items()
        ]
        lookup_df = replaced_df.withColumnsRenamed(key_aliases).hint("shuffle_hash")
        return stored_df.join(
            lookup_df, [*key_conditions, ~self._beats(col("_noted"))], "anti"
        )

    def _has_replaced(self) -> Column:
        """Build a predicate matching stored rows that replaced an earlier version.

        Parquet can skip files and pages on a struct's fields, but not on the struct itself. Nulls
        sort lowest, so a replaced row can have all-null precedence only with ``highest_wins``.
        """
        replaced = col("replaced")
        if self.highest_wins:
            return replaced.isNotNull()
        return reduce(or_, (replaced[name].isNotNull() for name in self.precedence))

    def _fits_in_memory(self, row_count: int, layout: TableLayout) -> bool:
        return row_count <= self.rows_per_bucket * layout.buckets

    def _stored_near(self, df: DataFrame, layout: TableLayout) -> DataFrame:
        """Return the stored rows that may match a key in ``df``.

        Range predicates on the first key column skip files and pages. They prune little when keys
        are scattered, so a Bloom filter also drops non-matching rows before the join's sort.
        """
        stored_df = self._stored(df.sparkSession, layout)
        key = col(self.keys[0])
        if (
            folders.get_content_summary(self.spark, self._rows_folder(layout)).size
            <= self.skip_above_bytes
        ):
            return stored_df
        keys_df = stage(df.select(*self._identity))
        partitioned_df = (
            keys_df.select(key).distinct().repartitionByRange(_NUM_KEY_RANGES, key)
        )
        ranges = (
            partitioned_df.groupBy(spark_partition_id())
            .agg(F.min(key), F.max(key))
            .collect()
        )
        in_range = reduce(
            or_, (key.between(lower, upper) for _, lower, upper in ranges), lit(False)
        )
        return stored_df.filter(
            bloom_filter_predicate(keys_df, self._identity) & in_range
        )

    def _repeats(self, candidates_df: DataFrame) -> DataFrame:
        """Return the row count (``_rows``) and prior version of each duplicate key per ``_batch``.

        Stored rows have a null batch, so they sort first. For unique keys, usually only a hash is
        shuffled. Hot keys are pre-aggregated to one row per batch before the window.
        """
        hashed_df = candidates_df.withColumn("_digest", xxhash64(*self.keys))
        duplicate_hashes_df = (
            hashed_df.groupBy("_digest").count().filter(col("count") > 1)
        )
        filtered_df = hashed_df.filter(
            bloom_filter_predicate(
                stage(duplicate_hashes_df.select("_digest")), ["_digest"]
            )
        )
        per_batch_df = filtered_df.groupBy(*self._identity, "_batch").agg(
            count("*").alias("_rows"),
            F.min("inserted_batch").alias("inserted_batch"),
            self._best_note(struct(*self.precedence)).alias("_note"),
        )
        batch_window = Window.partitionBy(*self._identity).orderBy("_batch")
        preceding_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
        history_df = per_batch_df.select(
            *self._identity,
            "_batch",
            "_rows",
            first("inserted_batch").over(preceding_window).alias("inserted_batch"),
            self._best_note(col("_note")).over(preceding_window).alias("replaced"),
        )
        is_duplicate = col("replaced").isNotNull() | (col("_rows") > 1)
        return history_df.filter(col("_batch").isNotNull() & is_duplicate)

    def _best_note(self, version: Column) -> Column:
        return F.max(version) if self.highest_wins else F.min(version)

    def _best(self, df: DataFrame) -> DataFrame:
        direction = desc if self.highest_wins else asc
        return keep_first(
            df, self._identity, [direction(name) for name in self.precedence]
        )

    def _beats(self, existing_version: Column) -> Column:
        candidate = struct(*self.precedence)
        existing = struct(
            *(existing_version[name].alias(name) for name in self.precedence)
        )
        return candidate > existing if self.highest_wins else candidate < existing

    def _without_null_keys(self, df: DataFrame) -> DataFrame:
        """Encode null keys as zero plus a flag, since a null-safe join cannot use the bucketing."""
        columns = {}
        for key, flag in self._null_flags.items():
            columns[key] = coalesce(key, lit(0).cast(df.schema[key].dataType))
            # Spark would constant-fold a plain isNull on a non-nullable key and drop the flag from
            # the join keys. They would then no longer match the bucketing, shuffling both sides.
            columns[flag] = exists(array(key), lambda value: value.isNull())
        return df.withColumns(columns)

    def _with_null_keys(self, df: DataFrame) -> DataFrame:
        decoded_keys = {
            key: when(~col(flag), col(key)) for key, flag in self._null_flags.items()
        }
        return df.withColumns(decoded_keys).drop(*self._null_flags.values())

    def _stored(self, spark: SparkSession, layout: TableLayout) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return spark.table(self._register(spark, layout))

    def _register(self, spark: SparkSession, layout: TableLayout) -> str:
        """Register or refresh the table and return its name. Bucketing requires a catalog entry."""
        table_name = self._table_name(layout)
        folder = self._rows_folder(layout)
        if spark.catalog.tableExists(table_name):
            spark.catalog.refreshTable(table_name)
        else:
            folders.create_folder(spark, folder)
            bucket_keys = ", ".join(self._identity)
            spark.sql(
                f"CREATE TABLE {table_name} ({layout.columns}) USING parquet"
                f" CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {layout.buckets} BUCKETS"
                f" {location_clause(folder)}"
            )
        return table_name

    def _table_name(self, layout: TableLayout) -> str:
        return f"default.{catalog_name_for_path(self._rows_folder(layout))}_{layout.buckets}"

    def _rows_folder(self, layout: TableLayout) -> str:
        return f"{self.folder}/{'rows' if layout.generation % 2 else 'other_rows'}"

    def _record(self, layout: TableLayout) -> TableLayout:
        self._layouts.add(layout._asdict())
        return layout

    def _find_layout(self) -> TableLayout | None:
        entry = self._layouts.latest()
        return entry and TableLayout(**entry)

    def _layout(self) -> TableLayout:
        layout = self._find_layout()
        if layout is None:
            raise MissingInputError(
                f"nothing has been merged into the table at {self.folder}"
            )
        return layout


def _choose_bucket_count(df: DataFrame) -> int:
    """Choose one bucket per core or input partition, capped at the shuffle partition count."""
    spark = df.sparkSession
    parallelism = max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    return min(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
