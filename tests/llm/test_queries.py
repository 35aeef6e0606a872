"""Test query outputs on the full sample tables against pure Python reference results."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesweave.llm import queries
from tests.llm.corpora import mark_repeated_windows, find_marked_spans
from tests.support import raw_rows, collect_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, bytes]:
    rows = sorted(raw_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    return {row["doc_id"]: (row["text"] or "").encode() for row in rows}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_resharding_balances_shard_sizes(spark, data_dir, texts):
    rows = queries.run_resharding(spark, data_dir).collect()
    shard_sizes = Counter()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == expected
    for row in rows:
        shard_sizes[row.shard] += row.size
    expected_sizes = pytest.approx(
        [shard_sizes.total() / 40] * 40, abs=max(row.size for row in rows)
    )
    assert [shard_sizes[shard] for shard in range(40)] == expected_sizes


def test_suffix_dedup_matches_brute_force(spark, data_dir, texts):
    expected = []
    for (doc_id, text), mask in zip(
        texts.items(), mark_repeated_windows(texts.values(), 100)
    ):
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                len(find_marked_spans(mask)),
                sha256(deduped),
            )
        )
    assert sorted(collect_rows(queries.run_suffix_dedup(spark, data_dir))) == expected


def test_substring_dedup_matches_brute_force(spark, data_dir, texts):
    tokenized = [tuple(text.split()) for text in texts.values()]
    expected = []
    for doc_id, words, mask in zip(
        texts, tokenized, mark_repeated_windows(tokenized, 20)
    ):
        deduped = b" ".join(
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        )
        expected.append((doc_id, len(words), sum(mask), sha256(deduped)))
    assert (
        sorted(collect_rows(queries.run_substring_dedup(spark, data_dir))) == expected
    )


def test_mixing_meets_source_word_targets(spark, data_dir, texts):
    source_by_doc_id = {
        row["doc_id"]: row["source"] for row in raw_rows(data_dir, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in queries.run_mixing(spark, data_dir).collect():
        assert row.size == len(texts[row.doc_id].split()) and row.taken <= 2 * row.size
        rows_by_source[source_by_doc_id.pop(row.doc_id)].append(row)
    assert not source_by_doc_id
    for rows in rows_by_source.values():
        deviation = sum(row.taken for row in rows) - rows[0].target
        assert abs(deviation) <= max(row.size for row in rows) / 2


def test_token_store_matches_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    encodings = (
        tokenizer.encode(t.decode(), add_special_tokens=False) for t in texts.values()
    )
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip(texts, offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    )
    assert sorted(collect_rows(queries.run_token_store(spark, data_dir))) == expected
