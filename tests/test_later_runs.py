"""Test reruns of streaming and incremental jobs on the same lake as new source data arrives."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from salesweave.feeds import COMPANY_A
from salesweave.jobs import find_job
from salesweave.plans.incremental.compaction import compact_silver
from salesweave.plans.incremental.replay import (
    REPAIR_LOG_TABLE,
    run_replay_repaired_rows,
)
from salesweave.plans.incremental.silver_merge import (
    read_merge_log,
    run_merge_new_files,
)
from salesweave.plans.silver.stored import read_silver, write_silver_by_month
from salesweave.sources.journal import Journal
from salesweave.sources.keyed_table import KeyedTable
from salesweave.sources.running_table import MonthlyAggregateTable
from salesweave.sources.tables import create_small_dataframe
from tests.support import (
    DEFAULT_LANDED_AT,
    RAW_SCHEMAS,
    company_a_row,
    assert_matches_sql,
    assert_same_rows,
    company_b_row,
    collect_rows,
    settings,
    silver,
    write_tables,
)

LATER_LANDED_AT = datetime(2024, 4, 2)

# Each batch appends to an open landing month. The second replaces order X, leaving April empty.
INCREMENTAL_BATCHES = [
    {
        "company_a_sales": [company_a_row(5, "A-5")],
        "company_b_sales": [company_b_row(1, "X")],
    },
    {"company_a_sales": [company_a_row(7, "X", quantity="2")]},
    {
        "company_a_sales": [
            company_a_row(2, "A-5", name="Soap", landed=LATER_LANDED_AT),
            company_a_row(8, None),
        ]
    },
    {
        "company_a_sales": [company_a_row(1, "X", landed=LATER_LANDED_AT)],
        "company_b_sales": [company_b_row(2, "A-5")],
    },
]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use two shuffle partitions, since each one adds a file or state store to every run."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_csv_delivery(file_id: int, *order_ids: str) -> tuple:
    # The file contents are synthetic.
    records = [
        f"{order_id},2023-01-05,Tea,Beverages,1,10,North Zone,Cash"
        for order_id in order_ids
    ]
    header = ",".join(COMPANY_A.source_fields)
    return file_id, f"{file_id}.csv", DEFAULT_LANDED_AT, "\n".join([header, *records])


def append_raw_files(data_dir: Path, **rows: list[tuple]) -> str:
    """Append a Parquet file to each raw table that has new rows or does not exist yet."""
    for name, schema in RAW_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            records = [dict(zip(schema.names, row)) for row in rows.get(name, ())]
            path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(data_dir)


def list_parquet_files(lake) -> set[Path]:
    return set(Path(lake.root).rglob("*.parquet"))


def test_stream_ingest_picks_up_new_files_on_every_run(spark, tmp_path, lake):
    for count in range(1, 5):
        data_dir = append_raw_files(
            tmp_path / "raw", company_a_files=[make_csv_delivery(count, f"F-{count}")]
        )
        assert (
            find_job("stream_file_ingest")(spark, data_dir, lake.root).count() == count
        )


def test_late_arriving_file_is_merged_and_logged(spark, tmp_path, lake):
    data_dir = append_raw_files(
        tmp_path / "raw",
        **INCREMENTAL_BATCHES[0],
        company_a_files=[make_csv_delivery(5, "F-1", "A-5")],
    )
    run_merge_new_files(spark, data_dir, lake.root)
    append_raw_files(
        tmp_path / "raw",
        company_a_files=[
            make_csv_delivery(2, "F-2", "F-1"),
            (3, "bad", DEFAULT_LANDED_AT, "?"),
        ],
    )
    for _ in range(2):
        log_df = run_merge_new_files(spark, data_dir, lake.root).orderBy(
            "file_id", "record_no"
        )
        actions = [row.action for row in log_df.collect()]
        assert actions == ["inserted", "replaced", "inserted", "ignored"]
    assert read_silver(lake).count() == 4
    assert collect_rows(read_merge_log(lake).rejected_files.select("file_name")) == [
        ("bad",)
    ]


def test_small_batch_skips_most_stored_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], ["place"], buckets=2, skip_above_bytes=0
    )
    for start in range(0, 5000, 1000):
        table.merge(
            spark.range(start, start + 1000).withColumn("place", lit(2)),
            f"from-{start}",
        )
    batch_df = create_small_dataframe(
        spark, [(4990, 1), (4500, 3), (5001, 1)], "id long, place int"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        upserts_df = table.winners(batch_df, "small")
        assert sorted(row.id for row in upserts_df.collect()) == [4990, 5001]

    scan = upserts_df._jdf.queryExecution().executedPlan().collectLeaves().last()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() <= 1000
    )


def test_monthly_aggregate_rewrites_only_affected_partitions(spark, lake):
    table = MonthlyAggregateTable(lake, "totals")

    def add_batch(batch_id: str, *months: str) -> None:
        batch_df = create_small_dataframe(
            spark, [(month, 1) for month in months], "month string, n long"
        )
        table.add(
            batch_df,
            batch_id,
            lambda df: df.groupBy("month").agg(F.sum("n").alias("n")),
        )

    add_batch("first", "2023-01", "2023-02", "NaT")
    files_before = list_parquet_files(lake)
    for batch_id in ("second", "third", "second"):
        add_batch(batch_id, "2023-02")
    assert sorted(collect_rows(table.read())) == [
        ("2023-01", 1),
        ("2023-02", 3),
        ("NaT", 1),
    ]
    assert {path.parts[-3] for path in list_parquet_files(lake) ^ files_before} == {
        "month=2023-02"
    }


def test_compaction_rewrites_only_fragmented_months_and_recovers_from_crash(
    spark, lake, monkeypatch
):
    sales_df = silver(spark, [{"order_date": None}, *[{}] * 3000])
    write_silver_by_month(lake, sales_df.repartition(12))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(Journal, "add", lambda *_: 1 / 0)
        compact_silver(lake)

    def compact_and_get_stats(**options) -> list[tuple]:
        stats_df = compact_silver(lake, **options).orderBy("month")
        return collect_rows(stats_df.select("row_count", "files_before", "files_after"))

    assert compact_and_get_stats() == [(3000, 12, 1), (1, 1, 1)]
    files_before = list_parquet_files(lake)
    assert (
        compact_and_get_stats() == [(3000, 1, 1), (1, 1, 1)]
        and list_parquet_files(lake) == files_before
    )
    assert compact_and_get_stats(target_bytes=7000)[0][2] > 1
    assert_same_rows(collect_rows(read_silver(lake)), collect_rows(sales_df))


def test_repaired_rows_are_replayed_with_original_precedence(spark, tmp_path, lake):
    # The corrupted values are synthetic.
    company_a_rows = [
        company_a_row(1, "lost", quantity="6 pcs"),
        company_a_row(2, "shared", quantity="1,200"),
        company_a_row(3, None, price="₹5"),
        company_a_row(4, "sound"),
        company_a_row(5, "sound", quantity="2 pcs"),
        company_a_row(6, "hopeless", quantity="two", price="5,50"),
    ]
    company_b_rows = [company_b_row(1, "shared")]
    data_dir = write_tables(
        tmp_path / "raw", company_a_sales=company_a_rows, company_b_sales=company_b_rows
    )
    result_df = run_replay_repaired_rows(spark, data_dir, lake.root)
    assert {
        row.order_id: (row.line_total_inr, row.outcome) for row in result_df.collect()
    } == {
        "lost": (60, "recovered"),
        "shared": (12000, "replaced"),
        None: (5, "corrected"),
        "sound": (10, "unchanged"),
    }
    assert lake.read(REPAIR_LOG_TABLE).count() == 5
    run_replay_repaired_rows(spark, data_dir, lake.root)
    assert_same_rows(
        collect_rows(read_silver(lake)), collect_rows(result_df.drop("outcome"))
    )
