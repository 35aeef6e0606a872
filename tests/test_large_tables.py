"""Test that large-table code paths return the same results while shuffling or holding less data."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from salesweave.operators import sieve
from salesweave.operators.fuzzy_join import edit_distance_join
from salesweave.operators.ranking import keep_first
from salesweave.plans.incremental.compaction import compact_silver
from salesweave.plans.quality import profile
from salesweave.plans.quality.quarantine import run_quarantine_dropped_rows
from salesweave.plans.silver.export import run_export_silver_csv
from salesweave.plans.silver.stored import read_silver, write_silver_by_month
from salesweave.sources.keyed_table import KeyedTable
from salesweave.sources.tables import create_small_dataframe
from salesweave.streaming.sales import run_stream_top_products
from tests import support
from tests.support import assert_same_rows, plans_run, collect_rows

BLOOM_FILTER_PATTERN = re.compile(r"Filter .*Subquery.*xxhash64")


@pytest.mark.parametrize("words", [1, 2**20])
def test_bloom_filter_deduplication_matches_keep_first_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", words)
    df = spark.range(3000).selectExpr(
        "CAST(nullif(id % 2900, 7) AS string) AS key", "-id AS at"
    )
    deduped_df = sieve.deduplicate_with_bloom_filter(df, ["key"], ["at"])
    assert_same_rows(
        collect_rows(deduped_df), collect_rows(keep_first(df, ["key"], ["at"]))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    may_match = sieve.bloom_filter_predicate(spark.range(0, 20_000, 20), ["id"])
    candidate_ids = {row.id for row in spark.range(20_000).filter(may_match).collect()}
    assert candidate_ids >= set(range(0, 20_000, 20)) and len(candidate_ids) < 1200


def test_small_files_are_compacted_without_shuffle_or_sort(spark, lake):
    orders_df = support.silver(spark, [{}] * 200)
    write_silver_by_month(lake, orders_df.repartition(6))
    with plans_run(spark) as plans:
        (month_stats,) = compact_silver(lake, target_bytes=200_000).collect()
    assert (month_stats.files_before, month_stats.files_after) == (6, 1)
    assert plans and not any("Exchange" in plan or "Sort" in plan for plan in plans)
    assert_same_rows(collect_rows(read_silver(lake)), collect_rows(orders_df))


@pytest.mark.parametrize("key", ["id % 50", "coalesce(id % 50, 0)"])
def test_merge_shuffles_batch_once_regardless_of_bucket_count(spark, tmp_path, key):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["at"], buckets=3)
    with plans_run(spark) as plans:
        table.merge(spark.range(100).selectExpr(f"{key} AS key", "id AS at"), "first")
    assert plans[-1].count("Exchange ") == 1
    assert sorted(collect_rows(table.read().select("key", "at"))) == [
        (n, n) for n in range(50)
    ]


def test_merge_deduplicates_hot_key_before_shuffle(spark, tmp_path, as_if_large):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["at"], buckets=3)
    with plans_run(spark) as plans:
        table.merge(
            spark.range(500).selectExpr("if(id < 3, id, NULL) AS key", "id AS at"),
            "first",
        )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plans[-1])
    assert set(collect_rows(table.read().select("key", "at"))) == {
        (0, 0),
        (1, 1),
        (2, 2),
        (None, 3),
    }


def test_merge_with_sparse_keys_prunes_most_stored_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["at"], skip_above_bytes=0)
    table.merge(spark.range(20_000).withColumn("at", lit(1)), "first")
    sparse_df = spark.range(0, 20_000, 20).withColumn("at", lit(0))
    candidates_df = table._stored_near(
        table._without_null_keys(sparse_df), table._layout()
    )
    assert 1000 <= candidates_df.count() < 1200
    table.merge(sparse_df, "second")
    assert dict(table.read().groupBy("at").count().collect()) == {0: 1000, 1: 19_000}
    assert dict(table.effect(["second"]).groupBy("sign").count().collect()) == {
        1: 1000,
        -1: 1000,
    }


def test_profile_partition_count_scales_with_cell_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profile, "_CELLS_PER_TASK", 100)
    rows = [support.company_a_row(n, f"A-{n}" if n % 9 else None) for n in range(250)]
    data_dir = support.write_tables(
        tmp_path,
        company_a_sales=rows,
        company_b_sales=[support.company_b_row(1, "B-1")],
    )
    profile_df = profile.run_feed_column_profile(spark, data_dir)
    plan = profile_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(.*value#\d+, 21\)", plan)
    support.assert_matches_sql(profile_df, data_dir, "feed_column_profile")


def test_bucket_count_scales_with_batch_row_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["at"], rows_per_bucket=100)
    for version, row_count in enumerate((1000, 2500)):
        table.merge(
            spark.range(row_count).withColumn("at", lit(version)), f"batch-{version}"
        )
        bucket_sizes = table.read().groupBy(spark_partition_id()).count().collect()
        assert (
            len(bucket_sizes) == row_count // 100
            and max(size for _, size in bucket_sizes) < 150
        )
    assert dict(table.read().groupBy("at").count().collect()) == {0: 1000, 1: 1500}


def test_edit_distance_join_prunes_unmatched_signatures_with_bloom_filter(
    spark, as_if_large
):
    probes_df = create_small_dataframe(
        spark, [(1, "gren tea"), (1, "mustard oil")], "shop int, text string"
    )
    reference_df = create_small_dataframe(
        spark, [(1, "green tea"), (2, "gren tea")], "shop int, match string"
    )
    pairs_df = edit_distance_join(probes_df, reference_df, ["shop"])
    assert BLOOM_FILTER_PATTERN.search(
        pairs_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_rows(pairs_df) == [(1, "gren tea", "green tea", 1)]


def test_large_table_merge_and_read_avoid_sorting_stored_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], ["file", "at"], skip_above_bytes=0
    )
    df = spark.range(900).selectExpr(
        "nullif(id % 301, 7) AS key", "nullif(id % 4, 2) AS file", "id AS at"
    )
    with plans_run(spark) as plans:
        for batch_index in range(3):
            table.merge(
                df.filter(f"at div 300 = {batch_index}"), f"batch-{batch_index}"
            )
    assert "Join" not in plans[0]
    for plan in (
        plans[-1],
        table.read()._jdf.queryExecution().executedPlan().toString(),
    ):
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert plans[-1].count("Exchange ") == 1 and not re.search("Exchange|Sort ", plan)
    expected_df = keep_first(df, ["key"], ["file", "at"])
    assert_same_rows(
        collect_rows(table.read().select(*df.columns)), collect_rows(expected_df)
    )


@pytest.mark.parametrize("rows_per_bucket", [60, 1000])
def test_repeated_upserts_keep_only_highest_version(spark, tmp_path, rows_per_bucket):
    options = {"highest_wins": True, "buckets": 2, "rows_per_bucket": rows_per_bucket}
    table = KeyedTable(
        spark, str(tmp_path), ["id"], ["at"], skip_above_bytes=0, **options
    )
    for batch_index, (row_count, version) in enumerate(
        [(100, 1), (150, 2), (1, 4), (100, 3), (100, 1)]
    ):
        table.merge(
            spark.range(row_count).withColumn("at", lit(version)),
            f"batch-{batch_index}",
        )
    expected = [(0, 4), *((n, 3 if n < 100 else 2) for n in range(1, 150))]
    assert sorted(collect_rows(table.read().select("id", "at"))) == expected
    table.compact()
    assert sorted(collect_rows(table.read().select("id", "at"))) == expected
