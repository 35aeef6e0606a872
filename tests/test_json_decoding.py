"""Test the per-task cost of decoding JSON. All files, including malformed ones, are synthetic."""

import json
import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest

from salesweave.plans.bronze.audit import run_raw_file_audit
from salesweave.plans.bronze.ingest import run_ingest_json_pulls
from salesweave.sources import json_files
from salesweave.streaming.file_ingest import run_stream_file_ingest
from tests.support import DEFAULT_LANDED_AT, collect_rows, write_tables


def make_json_payloads(count: int) -> pa.Array:
    records = [{"id": f"B-{i}", "name": "Tea" * 40} for i in range(50)]
    return pa.array([None, "[", *[json.dumps(records)] * count])


def test_peak_python_memory_does_not_scale_with_batch_size():
    def measure_peak_bytes(contents: pa.Array) -> int:
        tracemalloc.start()
        parsed = json_files._parse_batch(contents, ["id", "name"])
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        record_counts = parsed.field("records").value_lengths().to_pylist()
        assert record_counts == [None, None, *[50] * (len(contents) - 2)]
        return peak

    measure_peak_bytes(make_json_payloads(1))
    assert measure_peak_bytes(make_json_payloads(1500)) < 1.5 * measure_peak_bytes(
        make_json_payloads(150)
    )


@pytest.fixture
def deliveries(tmp_path, monkeypatch) -> str:
    """Write 60 JSON files, truncating every third one, and force tasks to decode in chunks."""
    monkeypatch.setattr(json_files, "_BYTES_AT_ONCE", 64)
    texts = (json.dumps([{"transactionId": f"B-{n}", "qtySold": 1}]) for n in range(60))
    files = [
        (n, "pull.json", DEFAULT_LANDED_AT, text if n % 3 else text[:9])
        for n, text in enumerate(texts)
    ]
    empty_files = [(0, "empty.csv", DEFAULT_LANDED_AT, None)]
    return write_tables(tmp_path, company_a_files=empty_files, company_b_files=files)


def test_stream_ingest_preserves_records_with_chunked_decoding(spark, deliveries):
    records_df = run_stream_file_ingest(spark, deliveries).select("file_id", "order_id")
    assert sorted(collect_rows(records_df)) == [
        (n, f"B-{n}") for n in range(60) if n % 3
    ]


def test_batch_ingest_preserves_records_with_chunked_decoding(spark, deliveries):
    records_df = run_ingest_json_pulls(spark, deliveries).select(
        "file_id", "transactionid"
    )
    assert sorted(collect_rows(records_df)) == [
        (n, f"B-{n}") for n in range(60) if n % 3
    ]


def test_json_decoder_is_created_once_per_batch():
    contents = pa.array(['[{"id": 1.50}]'] * 20 + ["\ufeff[]"])
    with patch.object(json, "JSONDecoder", wraps=json.JSONDecoder) as decoder_spy:
        *valid_files, bom_file = json_files._parse_batch(contents, ["id"]).to_pylist()
    assert decoder_spy.call_count == 1
    assert [file["records"] for file in valid_files] == [
        [["1.50"]]
    ] * 20 and "BOM" in bom_file["rejection"]


@pytest.fixture
def bulky_deliveries(tmp_path, monkeypatch) -> str:
    """Write 240 JSON files of 200 KB each and patch the parser to fail on batches over 1.5 MB."""
    original_parse_batch = json_files._parse_batch

    def parse_with_size_limit(contents, fields):
        if contents.nbytes > 1_500_000:
            raise MemoryError(f"a batch of {contents.nbytes} bytes")
        return original_parse_batch(contents, fields)

    monkeypatch.setattr(json_files, "_parse_batch", parse_with_size_limit)
    text = json.dumps([{"transactionId": "B-1", "qtySold": 1}]).ljust(200_000)
    files = [(n, "pull.json", DEFAULT_LANDED_AT, text) for n in range(240)]
    empty_files = [(0, "empty.csv", DEFAULT_LANDED_AT, None)]
    return write_tables(tmp_path, company_a_files=empty_files, company_b_files=files)


def test_batch_jobs_limit_arrow_batch_size(spark, bulky_deliveries):
    assert run_ingest_json_pulls(spark, bulky_deliveries).count() == 240
    assert (
        run_raw_file_audit(spark, bulky_deliveries).filter("records = 1").count() == 240
    )
    assert not spark.sparkContext.getLocalProperty(
        "spark.sql.execution.arrow.maxBytesPerBatch"
    )


def test_stream_ingest_limits_arrow_batch_size(spark, bulky_deliveries):
    assert run_stream_file_ingest(spark, bulky_deliveries).count() == 240
