"""Tokens read from a token store match the tokenizer's output."""

import os
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesweave.errors import ParameterError
from salesweave.llm.token_store import read_tokens, write_tokens
from salesweave.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_in_corpus_order,
    generate_text,
)

BY_WORD, BY_BYTE = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
EDGE_CASE_TEXT = "ΟΔΟΣ İ e ́ x́ don 't <|endoftext|>a\x1cb\x85c\x0bd e"
EDGE_CASE_TEXT += " a~ ~ <|ENDOFTEXT|>A. J\u030cA, DON'T., 1., !. "


def stored(lake, doc_ids=None):
    rows = read_tokens(lake, doc_ids).orderBy("start").collect()
    return [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize("tokenizer_file, end_id", [(BY_WORD, 1), (BY_BYTE, 70_000)])
def test_tokens_round_trip_in_corpus_order(
    spark, lake, as_if_large, tokenizer_file, end_id
):
    rows = [*EDGE_CASE_ROWS, (1, EDGE_CASE_TEXT), (2, generate_text(0, 120_000))]
    rows += [(n, generate_text(n, 30, "es")) for n in range(10, 200)]
    write_tokens(documents(spark, rows), lake, tokenizer_file, end_id)

    tokenizer = Tokenizer.from_file(tokenizer_file)
    doc_ids, texts = zip(*sort_in_corpus_order(rows))
    ids = [
        [*tokenizer.encode(t.decode(), add_special_tokens=False).ids, end_id]
        for t in texts
    ]
    expected = list(zip(doc_ids, [0, *accumulate(map(len, ids))], map(len, ids), ids))
    assert stored(lake) == expected
    assert stored(lake, [17, 903]) == [row for row in expected if row[0] in (17, 903)]


def test_dictionary_improves_compression_and_cannot_be_replaced(spark, lake):
    docs = documents(spark, [(n, generate_text(n, 25)) for n in range(600)])
    write_tokens(docs, lake, BY_WORD, 1)
    baseline_size = sum(
        len(zstandard.compress(np.array(row[3], "<u2").tobytes()))
        for row in stored(lake)
    )
    assert lake.read("index").agg(F.sum("length")).first()[0] < 0.9 * baseline_size

    with pytest.raises(ParameterError):
        write_tokens(docs, lake, BY_WORD, 1)
    wrong_dictionary = create_small_dataframe(
        spark, [("", b"other", 2)], lake.read("dictionary").schema
    )
    lake.write("dictionary", wrong_dictionary)
    with pytest.raises(PythonException, match="another dictionary"):
        stored(lake)


@pytest.mark.parametrize("rows, expected", [([], []), ([(5, None)], [(5, 0, 1, [1])])])
def test_handles_corpus_too_small_to_train_dictionary(spark, lake, rows, expected):
    write_tokens(documents(spark, rows), lake, BY_WORD, 1)
    assert stored(lake) == expected
