"""Suffix sorting steps match Python's sort order and shuffle no unnecessary records."""

import gc
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pytest

from salesweave.llm import difference_cover
from salesweave.llm.arrays import group_rows
from salesweave.llm.blocks import (
    Responses,
    Blocks,
    SizeConfig,
    encode_packets,
    decode_packets,
)
from tests.llm.corpora import documents, generate_text


def test_prefixes_past_document_end_are_not_ranked(spark, monkeypatch):
    rng = np.random.default_rng(0)
    sample_sort = difference_cover._sample_sort
    rank_counts = []

    def sample_sort_spy(*args):
        responses = sample_sort(*args)
        rank_counts.append(responses.rows.first().names)
        return responses

    monkeypatch.setattr(difference_cover, "_sample_sort", sample_sort_spy)
    blocks = Blocks.of(
        documents(spark, [(n, rng.bytes(9).hex()) for n in range(50)]), SizeConfig()
    )
    difference_cover.find_duplicate_suffixes(blocks, 12, lambda block, _: block)
    # Each document has 18 positions. Of those sampled, 6 have at least three triples remaining
    # and 7 have at least 12 bytes remaining.
    assert rank_counts == [50 * 6, 50 * 7]


def test_only_first_sort_scans_to_sample_splitters(spark, monkeypatch):
    scan, scan_results = Blocks.scan, []

    def scan_spy(*args):
        scan_results.append(scan(*args))
        return scan_results[-1]

    monkeypatch.setattr(Blocks, "scan", scan_spy)
    blocks = Blocks.of(documents(spark, [(1, generate_text("text", 60))]), SizeConfig())
    difference_cover.find_duplicate_suffixes(blocks, 100, lambda block, _: block)
    assert ["bucket" in df.columns for df in scan_results] == [False] + [True] * 6


def test_worker_gc_tracks_new_objects_but_not_loaded_modules(spark):
    def check_gc_tracking(_):
        new_object = []
        tracked_ids = set(map(id, gc.get_objects()))
        return pa.record_batch(
            {"new": [id(new_object) in tracked_ids], "module": [id(np) in tracked_ids]}
        )

    blocks = Blocks.of(documents(spark, [(1, "text")]), SizeConfig())
    assert blocks.scan(check_gc_tracking, "new boolean, module boolean").collect() == [
        (True, False)
    ]


def test_two_byte_rank_encoding_round_trips_with_large_gaps():
    dtype = np.dtype([("symbol0", "u4")])
    block_symbols = [
        [65_535, 131_069, 196_605],
        range(200_000),
        [0, 131_070, 199_999],
        [199_999],
    ]
    packets = [
        encode_packets(
            block,
            0,
            np.array(symbols, np.uint32).view(dtype),
            np.array([0, len(symbols)]),
        )
        for block, symbols in enumerate(block_symbols)
    ]
    encoded = difference_cover._compute_rank_responses(
        dtype, pa.Table.from_batches(packets)
    )
    data, sizes = decode_packets(encoded, np.dtype(np.uint8))
    assert sizes[1] == 2 * 200_000
    responses = Responses(data, encoded["bucket"].to_numpy(), sizes)
    ranks = difference_cover._decode_ranks(responses, np.array([7], np.uint32))
    assert ranks.tolist() == [
        7 + symbol for symbols in block_symbols for symbol in symbols
    ]


@pytest.mark.parametrize("highest", [3, 2**64 - 1])
def test_group_rows_orders_keys_differing_only_in_low_bits(highest):
    rng = np.random.default_rng(1)
    key = rng.choice(np.array([0, 1, highest - 1, highest], np.uint64), 500)
    tie_breaker = rng.integers(3, size=500, dtype=np.uint8)
    rows = list(zip(key.tolist(), tie_breaker.tolist()))
    distinct_rows = sorted(set(rows))
    first_indices, group_ids = group_rows(key, tie_breaker)
    assert first_indices.tolist() == list(map(rows.index, distinct_rows))
    assert group_ids.tolist() == list(map(distinct_rows.index, rows))


@pytest.mark.parametrize("sizes", [(40, 40), (0, 9), (9, 0)])
def test_merge_by_leading_columns_matches_merge_by_all_columns(sizes):
    rng = np.random.default_rng(2)
    arrays = (rng.integers(4, size=(size, 4), dtype=np.uint32) << 30 for size in sizes)
    left, right = (np.unique(rows, axis=0) for rows in arrays)
    insertion_points, is_tie = difference_cover._searchsorted_rows(
        list(left.T), list(right.T), 2
    )
    assert insertion_points.tolist() == [
        bisect_right(left.tolist(), row) for row in right.tolist()
    ]
    assert is_tie.tolist() == [row in left.tolist() for row in right.tolist()]
