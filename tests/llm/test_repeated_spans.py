"""Test byte- and word-level span deduplication against a brute-force sliding-window scan."""

import random
from collections import Counter

import pytest

from salesweave.llm.blocks import SizeConfig
from salesweave.llm.substring_dedup import longest_repeats, remove_repeated_words
from salesweave.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    mark_repeated_windows,
    documents,
    replace_random_words,
    sort_in_corpus_order,
    generate_text,
    find_marked_spans,
)

SMALL_SIZES = SizeConfig(block_bytes=3000, bucket_records=3000, least_wave_bytes=1)


def make_corpus() -> list[tuple]:
    rng = random.Random(6)
    base = generate_text("base", 300, "de")
    passage = generate_text("passage", 60, "ru")
    texts = [replace_random_words(base, n, n) for n in range(8)] + [
        base,
        generate_text("long", 50_000),
    ]
    texts += [
        f"{generate_text(n, n)}\n{passage[n:]}\t{generate_text(-n, 30)}"
        for n in range(12)
    ]
    texts += ["a" * 100, "a" * 101, "ab " * 300, "x y z " * 9, "q" * 99, "q" * 99]
    texts += [" ".join(rng.choices("01", [15, 1], k=400)) for _ in range(6)]
    # Repeats just below, at and above the byte and word thresholds, plus one spanning two documents.
    for n, size in enumerate([99, 100, 101]):
        shared = generate_text(f"edge {n}", 40)[:size], generate_text(
            f"words {n}", size - 80
        )
        texts += [f"<{shared[0]}> {shared[1]} <", f"[[{shared[0]}] {shared[1]} ]"]
    halves = generate_text("first half", 12) + " ", generate_text("second half", 12)
    texts += [*halves, "".join(halves)]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, passage),
        (3, texts[3]),
        (-9, passage[:150]),
    ]


def collect_span_results(df) -> Counter:
    return Counter((*row[:4], tuple(map(tuple, row.spans))) for row in df.collect())


@pytest.mark.parametrize("length, sizes", [(100, SMALL_SIZES), (12, SizeConfig())])
def test_byte_dedup_matches_brute_force(spark, length, sizes):
    doc_ids, texts = zip(*sort_in_corpus_order(make_corpus()))
    expected = Counter()
    for doc_id, text, mask in zip(doc_ids, texts, mark_repeated_windows(texts, length)):
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        expected[doc_id, deduped, len(text), sum(mask), find_marked_spans(mask)] += 1
    assert (
        collect_span_results(
            remove_repeated_bytes(documents(spark, make_corpus()), length, sizes)
        )
        == expected
    )


@pytest.mark.parametrize("window, sizes", [(20, SMALL_SIZES), (1, SizeConfig())])
def test_word_dedup_matches_brute_force(spark, window, sizes):
    doc_ids, texts = zip(*sort_in_corpus_order(make_corpus()))
    tokenized = [tuple(text.split()) for text in texts]
    expected = Counter()
    for doc_id, words, mask in zip(
        doc_ids, tokenized, mark_repeated_windows(tokenized, window)
    ):
        deduped = b" ".join(
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        ).decode()
        expected[doc_id, deduped, len(words), sum(mask), find_marked_spans(mask)] += 1
    deduped_df = remove_repeated_words(
        documents(spark, make_corpus()), window, sizes=sizes
    )
    assert collect_span_results(deduped_df) == expected


def test_window_doubles_until_no_candidates_remain(spark):
    short_text = generate_text("short", 12)
    long_text = generate_text("long", 45)
    rows = list(
        enumerate(
            [
                f"a {short_text} b",
                f"c {short_text}",
                long_text,
                f"{long_text} d",
                generate_text("alone", 50),
            ]
        )
    )
    actual = dict(longest_repeats(documents(spark, rows), 10).collect())
    assert actual == {0: 10, 1: 10, 2: 40, 3: 40}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []
    assert remove_repeated_bytes(documents(spark, []), 12).collect() == []
