"""Tests for delivered files, bulk exports and CSV exports. All file contents are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, desc

from salesweave.cli import main
from salesweave.feeds import COMPANY_A, COMPANY_B, MERGED_FEEDS
from salesweave.plans.bronze.audit import run_raw_file_audit
from salesweave.plans.bronze.ingest import (
    ingest_files,
    ingest_folder,
    run_ingest_csv_exports,
    run_ingest_json_pulls,
)
from salesweave.plans.silver.stored import read_silver, write_silver
from salesweave.sources.tables import create_small_dataframe
from tests import by_hand
from tests.support import (
    DEFAULT_LANDED_AT,
    assert_same_rows,
    raw_rows,
    collect_rows,
    settings,
    silver,
)

HEADER = ",".join(COMPANY_A.source_fields)
RECORD = "A-1,2023-01-05,Tea,Beverages,2,10.00,North Zone,Cash"


def make_deliveries_df(spark, contents):
    rows = [
        (file_id, f"file-{file_id}", DEFAULT_LANDED_AT, text)
        for file_id, text in enumerate(contents, 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "file_id long, file_name string, landed_at timestamp_ntz, content string",
    )


def expected_records(files: dict[int, str | None], feed) -> list[tuple]:
    return [
        (file_id, record_no, *record)
        for file_id, content in files.items()
        for record_no, record in enumerate(
            (by_hand.parse_file_records(content, feed) or [[]])[0], 1
        )
    ]


def test_fuzzed_csv_ingestion_matches_reference_parser(spark, lake):
    rng = random.Random(7)
    quoted_header = ",".join(f'"{name}"' for name in COMPANY_A.source_fields)
    headers = [
        HEADER,
        f"\N{BYTE ORDER MARK}\r\n{HEADER}",
        f"x,{quoted_header},region",
        ",".join(reversed(COMPANY_A.source_fields)),
        HEADER.upper(),
    ]
    tokens = [
        *"aab,,,",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "é",
        "\N{LINE SEPARATOR}",
    ]
    contents = [
        rng.choice(headers)
        + rng.choice(["\n", "\r\n"])
        + "".join(rng.choices(tokens, k=rng.randrange(30)))
        for _ in range(3000)
    ]
    files = dict(
        enumerate([*contents, None, "", "\n\n", "\N{BYTE ORDER MARK}", HEADER], 1)
    )
    records, rejected = ingest_files(
        make_deliveries_df(spark, files.values()), COMPANY_A, lake
    )
    assert_same_rows(collect_rows(records), expected_records(files, COMPANY_A))
    malformed_ids = [
        file_id
        for file_id, text in files.items()
        if by_hand.parse_file_records(text, COMPANY_A) is None
    ]
    assert sorted(row.file_id for row in rejected.collect()) == malformed_ids


def test_rejected_csv_files_report_rejection_reason(spark, lake):
    reason_by_content = {
        None: "the file is empty",
        f'{HEADER}\n"{RECORD}\n{RECORD}': "a quote is left open",
        HEADER.replace("quantity", "qty"): "no column quantity",
        f"{HEADER}\n{RECORD}\n{RECORD},": "a record is too long",
    }
    records, rejected = ingest_files(
        make_deliveries_df(spark, reason_by_content), COMPANY_A, lake
    )
    assert records.isEmpty()
    reasons = [row.rejection for row in rejected.orderBy("file_id").collect()]
    assert reasons == list(reason_by_content.values())


def test_ingests_large_csv_with_long_quoted_field(spark, lake):
    long_field = 'say ""hi"",\n' * 20_000
    content = "\n".join([HEADER, *[RECORD] * 20_000, f'A-2,,"{long_field}"'])
    records, _ = ingest_files(make_deliveries_df(spark, [content]), COMPANY_A, lake)
    last = records.orderBy(desc("record_no")).first()
    assert (last.record_no, last.product_name) == (
        20_001,
        long_field.replace('""', '"'),
    )


def test_json_values_preserve_source_text(spark, lake):
    escaped_key = "\\" + "u0071tySold"
    lone_surrogate = "\\" + "ud83d"
    content = (
        f'[{{"transactionId": "first", "transactionId": "last", "{escaped_key}": 1e1,'
        f' "unitPriceUsd": 1.50, "itemName": " a\\n{lone_surrogate}",'
        ' "department": {"n": [1.10, "x", null]}, "txnDate": "",'
        ' "salesregion": "wrong case", "paymentType": true}, {}]'
    )
    result = ingest_files(
        make_deliveries_df(spark, [content, " [ ] "]), COMPANY_B, lake
    )
    assert collect_rows(result.records.orderBy("record_no")) == [
        (
            1,
            1,
            "last",
            "",
            " a\n\N{REPLACEMENT CHARACTER}",
            '{"n":[1.10,"x",null]}',
            "1e1",
            "1.50",
            None,
            "true",
        ),
        (1, 2, *[None] * 8),
    ]
    assert result.rejected_files.isEmpty()


def test_json_file_must_be_single_array_of_objects(spark, lake):
    contents = [
        None,
        "",
        "{}",
        "[{}",
        "[{}, 1]",
        "[null]",
        "[[{}]]",
        "[{}] x",
        "[{}][{}]",
        "[{},]",
        "<html>",
        '[{"qtySold": NaN}]',
        "[{'qtySold': 1}]",
        '[{"qtySold": 01}]',
        '[{"itemName":' + "[" * 100_000,
    ]
    records, rejected = ingest_files(
        make_deliveries_df(spark, contents), COMPANY_B, lake
    )
    assert records.isEmpty()
    assert rejected.filter(col("rejection") != "").count() == len(contents)


@pytest.mark.parametrize(
    "job, feed",
    [(run_ingest_csv_exports, COMPANY_A), (run_ingest_json_pulls, COMPANY_B)],
)
def test_sample_file_ingestion_matches_reference_parser(spark, data_root, job, feed):
    data_dir = str(data_root / "sf0.01")
    files = {
        row["file_id"]: row["content"]
        for row in raw_rows(data_dir, f"{feed.name}_files")
    }
    assert_same_rows(collect_rows(job(spark, data_dir)), expected_records(files, feed))


def test_audit_reports_record_counts_extra_fields_and_duplicate_files(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for feed in MERGED_FEEDS:
        first_id_by_content = {}
        for file in sorted(
            raw_rows(data_dir, f"{feed.name}_files"), key=lambda row: row["file_id"]
        ):
            parsed = by_hand.parse_file_records(file["content"], feed)
            records, field_names = parsed or ([], set())
            usable_count = sum(
                by_hand.number(record[4]) is not None for record in records
            )
            extra_fields = ",".join(sorted(field_names - set(feed.source_fields)))
            duplicate_of = (
                None
                if file["content"] is None
                else first_id_by_content.get(file["content"])
            )
            expected.append(
                (
                    feed.company,
                    file["file_id"],
                    bool(parsed),
                    len(records),
                    usable_count,
                    extra_fields,
                    duplicate_of,
                )
            )
            first_id_by_content.setdefault(file["content"], file["file_id"])
    assert any(row[-1] for row in expected) and any(row[-2] for row in expected)
    assert_same_rows(collect_rows(run_raw_file_audit(spark, data_dir)), expected)


def test_ingest_folder_assigns_file_ids_in_path_order(lake, tmp_path):
    folder = tmp_path / "in box"
    (folder / "b").mkdir(parents=True)
    (folder / "b" / "late.csv").write_text(f"{HEADER}\nA-2\nA-3\n")
    (folder / "a first.csv").write_text(
        f"\N{BYTE ORDER MARK}{HEADER}\n{RECORD}", "utf-8"
    )
    (folder / "c.csv").write_bytes(b"\xff\xfe not text")
    records, rejected = ingest_folder(str(folder), COMPANY_A, lake, first_file_id=10)
    assert sorted(collect_rows(records.select("file_id", "record_no", "order_id"))) == [
        (10, 1, "A-1"),
        (11, 1, "A-2"),
        (11, 2, "A-3"),
    ]
    assert collect_rows(rejected.select("file_id", "file_name")) == [(12, "c.csv")]


def test_ingest_folder_loads_or_rejects_every_file(lake, tmp_path):
    (folder := tmp_path / "inbox").mkdir()
    for name in ("a [1] 5%.csv", "_c.csv"):
        (folder / name).write_text(f"{HEADER}\n{RECORD}")
    (folder / "b.csv").touch()
    records, rejected = ingest_folder(str(folder), COMPANY_A, lake)
    assert collect_rows(records.select("file_id", "order_id")) == [(2, "A-1")]
    assert dict(collect_rows(rejected.select("file_name", "rejection"))) == {
        "_c.csv": "its name hides it from Spark; rename it",
        "b.csv": "the file is empty",
    }


@pytest.mark.parametrize(
    "name, content, reason",
    [
        (
            "open.csv",
            f'{HEADER}\n{RECORD}\n"{RECORD}\n{RECORD}',
            "a quote is left open",
        ),
        (
            "long.csv",
            f"{HEADER}\n{RECORD.replace(',2,', ',1,200,')}",
            "a record is too long",
        ),
        ("renamed.csv", HEADER.replace("region", "zone"), "no column region"),
        ("blank.csv", "\n\n", "the file is empty"),
        ("cut.json", '[{"transactionId": "B-', "the file is not valid JSON"),
        ("cut.jsonl", '{}\n{"transactionId": "B-', "a line is not one JSON object"),
    ],
)
def test_malformed_export_aborts_run(
    spark, tmp_path, lake, capsys, name, content, reason
):
    write_silver(lake, silver(spark, [{"order_id": "earlier"}]))
    dir_a, dir_b = tmp_path / "a", tmp_path / "b"
    for folder, valid_content in ((dir_a, f"{HEADER}\n{RECORD}"), (dir_b, "[]")):
        folder.mkdir()
        (folder / "sound").write_text(valid_content)
    ((dir_a if name.endswith(".csv") else dir_b) / name).write_text(content)
    assert (
        main(["--lake", lake.root, "consolidate", "--exports", str(dir_a), str(dir_b)])
        == 1
    )
    (message,) = capsys.readouterr().err.splitlines()
    assert f"{name} cannot be loaded: {reason}" in message
    assert collect_rows(read_silver(lake).select("order_id")) == [("earlier",)]
