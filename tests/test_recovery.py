"""Test that stored tables and streams recover from crashes at critical points."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesweave.errors import MissingInputError
from salesweave.plans.incremental.backfill import run_backfill_month
from salesweave.plans.incremental.silver_merge import run_incremental_silver_merge
from salesweave.plans.incremental.totals import run_incremental_gold_refresh
from salesweave.sources import folders
from salesweave.sources.keyed_table import KeyedTable
from salesweave.sources.running_table import IncrementalAggregateTable
from salesweave.sources.scratch import CHECKPOINT_DIR_SETTING, stage, staging_scope
from salesweave.sources.tables import create_small_dataframe
from tests.support import (
    company_a_row,
    assert_matches_sql,
    assert_same_rows,
    company_b_row,
    collect_rows,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def stop_before_marker(monkeypatch):
    """Return a function that injects one crash between writing a batch and its commit marker."""

    def inject_crash(path_fragment: str) -> None:
        original_write_note = folders.write_note

        def write_or_crash(spark, path, text=""):
            if path_fragment in path:
                monkeypatch.undo()
                raise SimulatedCrash(path)
            original_write_note(spark, path, text)

        monkeypatch.setattr(folders, "write_note", write_or_crash)

    return inject_crash


def test_partial_merge_is_retried_without_duplicates(
    spark, tmp_path, stop_before_marker
):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], ["version"], highest_wins=True, buckets=3
    )
    with pytest.raises(MissingInputError):
        table.read()
    table.merge(spark.range(40).withColumn("version", lit(1)), "first")
    files_before = set(tmp_path.glob("rows/*.parquet"))
    second_batch_df = spark.range(20, 60).withColumn("version", lit(2))

    stop_before_marker("merged/second")
    with pytest.raises(SimulatedCrash):
        table.merge(second_batch_df, "second")
    min(set(tmp_path.glob("rows/*.parquet")) - files_before).unlink()
    assert table.merged_batches() == ["first"]

    table.merge(second_batch_df, "second")
    assert sorted(collect_rows(table.read().select("id", "version"))) == [
        (n, 1 + (n >= 20)) for n in range(60)
    ]
    changes_df = table.changes("second").select("id", "replaced.version")
    assert sorted(collect_rows(changes_df)) == [
        (n, 1 if n < 40 else None) for n in range(20, 60)
    ]


def test_compaction_limits_file_count_and_recovers_from_crash(
    spark, tmp_path, stop_before_marker
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["id"],
        ["version"],
        highest_wins=True,
        buckets=2,
        files_per_bucket=2,
    )
    ids = [None, "0", "", *"abcdefgh"]

    def merge_batch(version: int) -> None:
        batch_df = create_small_dataframe(
            spark, [(key, version) for key in ids], "id string, version int"
        )
        table.merge(batch_df, f"batch-{version}")

    stop_before_marker("layouts/000003")
    with pytest.raises(SimulatedCrash):
        for version in range(6):
            merge_batch(version)
    for version in range(6):
        merge_batch(version)
        assert len(table.read().inputFiles()) <= 6
    assert_same_rows(
        collect_rows(table.read()), [(key, 5, "batch-0", "batch-5") for key in ids]
    )
    assert collect_rows(table.changes("batch-5").select("replaced.version")) == [
        (4,)
    ] * len(ids)


def test_growing_table_is_rebucketed_and_still_matches_existing_keys(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], ["place"], buckets=1, bytes_per_bucket=10_000
    )
    table.merge(spark.range(4000).withColumn("place", lit(2)), "first")
    # A crash while committing a compaction leaves an empty marker file.
    (tmp_path / "layouts" / "000002").touch()
    table.merge(spark.range(3000, 5000).withColumn("place", lit(1)), "second")

    assert table.read().rdd.getNumPartitions() > 1
    assert sorted(
        collect_rows(table.read().groupBy("inserted_batch", "place").count())
    ) == [
        ("first", 1, 1000),
        ("first", 2, 3000),
        ("second", 1, 1000),
    ]


def test_incremental_aggregate_applies_each_batch_exactly_once(
    spark, lake, stop_before_marker
):
    table = IncrementalAggregateTable(lake, "total")

    def add_batch(batch_id: str) -> None:
        table.add(spark.range(5), batch_id, lambda df: df.agg(F.sum("id").alias("id")))

    add_batch("one")
    stop_before_marker("applied/two")
    with pytest.raises(SimulatedCrash):
        add_batch("two")
    assert collect_rows(table.read()) == [(10,)]
    for batch_id in ("two", "one", "three", "two"):
        add_batch(batch_id)
    assert collect_rows(table.read()) == [(30,)]


def test_intermediate_results_are_staged_in_checkpoint_dir(spark, tmp_path):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in stage(spark.range(3)).inputFiles()
    )
    with pytest.raises(FileExistsError):
        folders.create_temp_folder(spark, str(tmp_path))


def test_staging_scope_deletes_only_its_own_files(spark):
    def file_exists(path: str) -> bool:
        return folders.exists(spark, path)

    files_before = stage(spark.range(1)).inputFiles()
    with staging_scope():
        scoped_files = stage(spark.range(1)).inputFiles()
        assert all(map(file_exists, scoped_files))
    files_after = stage(spark.range(1)).inputFiles()
    assert all(map(file_exists, files_before + files_after)) and not any(
        map(file_exists, scoped_files)
    )
