"""Tests that merging, publishing and exporting avoid redundant scans."""

import re

import pytest
from pyspark.sql.functions import asc, col, desc, expr, lit

from salesweave.operators.ranking import keep_first
from salesweave.plans.incremental.silver_merge import run_incremental_silver_merge
from salesweave.plans.reports.publish import publish
from salesweave.plans.silver.export import (
    chronological_order,
    export_silver,
    read_silver_export,
)
from salesweave.plans.silver.stored import write_silver
from salesweave.sources.keyed_table import KeyedTable
from salesweave.sources.scratch import stage
from salesweave.sources.tables import create_small_dataframe
from salesweave.sources.warehouse import Warehouse
from tests import support
from tests.support import assert_same_rows, plans_run, collect_rows, rows_read


def test_large_batch_without_hot_key_is_scanned_twice(spark, tmp_path):
    batch_df = stage(spark.range(60_000).withColumn("at", lit(1)))
    with rows_read(spark) as read_counts:
        KeyedTable(spark, str(tmp_path), ["id"], ["at"]).merge(batch_df, "first")
    assert read_counts == [60_000, 60_000]


def test_replaced_key_lookup_skips_insert_only_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["file", "at"], skip_above_bytes=0)
    source_df = spark.range(5000).withColumn("file", lit(None).cast("long"))
    table.merge(source_df.withColumn("at", lit(1)), "first")
    table.merge(source_df.filter("id < 100").withColumn("at", lit(0)), "second")
    with rows_read(spark) as read_counts:
        assert dict(table.read().groupBy("at").count().collect()) == {0: 100, 1: 4900}
    assert sum(read_counts) == 5100 + 2 * 100


@pytest.mark.parametrize("direction", [asc, desc])
def test_merge_handles_null_keys_null_ranks_duplicates_and_empty_batch(
    spark, tmp_path, direction
):
    options = {"highest_wins": direction is desc, "buckets": 2, "skip_above_bytes": 0}
    table = KeyedTable(spark, str(tmp_path), ["key"], ["file", "at"], **options)
    first_batch = [
        (None, None, None),
        ("0", 1, None),
        ("", None, 2),
        ("", None, 2),
        ("a", 1, 1),
    ]
    second_batch = [(None, None, 1), ("0", None, None), ("", None, 1), ("a", 1, 1)]
    schema = "key string, file int, at int"
    for batch_index, rows in enumerate([[], first_batch, second_batch]):
        table.merge(create_small_dataframe(spark, rows, schema), f"batch-{batch_index}")
    source_df = create_small_dataframe(spark, first_batch + second_batch, schema)
    expected_df = keep_first(source_df, ["key"], [direction("file"), direction("at")])
    assert_same_rows(
        collect_rows(table.read().select(*source_df.columns)), collect_rows(expected_df)
    )


def test_publish_row_counts_are_lazy_and_pinned_to_their_release(spark, lake):
    warehouse = Warehouse.of(lake, "counted")
    inputs = {"absent": "absent", "numbers": "numbers"}
    lake.write("numbers", spark.range(10))
    with rows_read(spark) as read_counts:
        first_status_df = publish(lake, warehouse, inputs)
    assert read_counts == [10]
    lake.write("numbers", spark.range(0))
    assert collect_rows(publish(lake, warehouse, inputs))[1] == ("numbers", "loaded", 0)
    assert collect_rows(first_status_df) == [
        ("absent", "skipped", None),
        ("numbers", "loaded", 10),
    ]
    assert collect_rows(publish(lake, warehouse, {})) == []


@pytest.mark.parametrize("highest_wins", [False, True])
def test_lookahead_merge_matches_regular_merge(spark, tmp_path, highest_wins):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], ["at"], highest_wins=highest_wins, buckets=2
    )
    batches = {
        "a": [
            ("half", 1),
            ("rest", 1),
            (None, 5),
            ("0", 5),
            ("twice", 5),
            ("twice", 5),
        ],
        "b": [("old", 4), (None, None), (None, 7), ("twice", 5), ("", 1)],
        "c": [("old", 6), ("old", 3), (None, 6), ("0", None), ("half", 0), ("rest", 2)],
        "z": [("old", 5), ("alone", 1)],
    }
    source_rows = [(name, *row) for name, rows in batches.items() for row in rows]
    source_df = create_small_dataframe(
        spark, source_rows, "batch string, key string, at int"
    )
    batch_dfs = {
        name: source_df.filter(col("batch") == name).drop("batch") for name in batches
    }
    table.merge(batch_dfs["z"], "z")
    # Simulate a merge interrupted after writing its first row.
    partial_df = table.winners(batch_dfs["a"].filter("key = 'half'"), "a")
    partial_df.write.insertInto(table._table_name(table._layout()))

    lookaheads = table.look_ahead(source_df, col("batch"))
    assert {name: lookahead.rows for name, lookahead in lookaheads.items()} == {
        "a": 6,
        "b": 5,
        "c": 6,
    }
    for name in "abc":
        actual_df = table.winners(batch_dfs[name], name, lookaheads[name])
        assert_same_rows(
            collect_rows(actual_df), collect_rows(table.winners(batch_dfs[name], name))
        )
        table.merge(batch_dfs[name], name, lookaheads[name])
    assert table.look_ahead(source_df, col("batch")) == {}
    assert table.look_ahead(source_df.limit(0), col("batch")) == {}


def test_lookahead_merge_deduplicates_hot_key_before_shuffle(
    spark, tmp_path, as_if_large
):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["at"], buckets=3)
    skewed_df = spark.range(300).selectExpr("if(id < 200, id, 7) AS key", "-id AS at")
    batch_col = expr("string(-at div 100)")
    lookaheads = table.look_ahead(skewed_df, batch_col)
    assert [lookaheads[name].largest_key for name in "012"] == [1, 1, 100]
    with plans_run(spark) as plans:
        for name in "012":
            table.merge(skewed_df.filter(batch_col == name), name, lookaheads[name])
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plans[-1])
    stored_rows = collect_rows(table.read())
    assert len(stored_rows) == 200 and (7, -299, "0", "2") in stored_rows


@pytest.mark.parametrize("copies", [0, 2])
def test_export_rows_are_numbered_without_materializing_offsets(spark, lake, copies):
    edge_cases = [
        {"order_id": None},
        {"order_id": "A-1"},
        {"order_date": None},
        {"product_name": None},
    ]
    orders_df = write_silver(lake, support.silver(spark, edge_cases * copies))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_silver(lake)
    with plans_run(spark) as plans:
        numbered_rows = collect_rows(read_silver_export(lake))
    assert not any("AS offset" in plan for plan in plans)
    expected_rows = enumerate(
        collect_rows(orders_df.orderBy(*chronological_order())), start=1
    )
    assert_same_rows(
        numbered_rows, [(position, *row) for position, row in expected_rows]
    )
