"""Test WAND retrieval and leak detection against brute force, using synthetic benchmark items."""

import random

import numpy as np
import pyarrow as pa
import pytest

from salesweave.llm import decontamination, wand
from salesweave.llm.decontamination import (
    split_questions_and_answers,
    drop_contaminated,
    find_leaks,
)
from salesweave.llm.queries import run_decontamination
from salesweave.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import raw_rows, collect_rows

ITEM_SCHEMA = "item_id long, question string, answer string"


def expected_leak_overlaps(
    text: list[str], question: list[str], answer: list[str], long_quote: int
):
    """Return brute-force (question, answer) n-gram overlaps if the item leaked, else None."""
    padded = f" {' '.join(text)} "

    def count_matched(words: list[str], length: int) -> int:
        starts = range(len(words) - length + 1)
        match_starts = [
            i for i in starts if f" {' '.join(words[i : i + length])} " in padded
        ]
        return len({i + offset for i in match_starts for offset in range(length)})

    q_matched, a_matched = (
        count_matched(part, min(5, len(part))) for part in (question, answer)
    )
    overlaps = q_matched / max(len(question), 1), a_matched / max(len(answer), 1)
    min_matched = min(8, len(question + answer))
    leaked = (
        (overlaps[0] >= 0.5 and q_matched + a_matched >= min_matched)
        or (overlaps[1] >= 0.5 and a_matched >= min_matched)
        or count_matched(question + answer, long_quote)
    )
    return overlaps if leaked and min_matched >= 5 else None


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_pruning_keeps_all_entries_above_threshold(threshold):
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 12, 150)
    index = wand.build_index(
        rng.zipf(1.3, lengths.sum()).astype(np.uint64) % 90, lengths
    )
    impacts = np.zeros((len(index.terms), len(lengths)))
    postings = np.diff(index.run_bounds[index.runs_of_term])
    impacts[np.repeat(np.arange(len(postings)), postings), index.entries] = (
        index.impacts
    )
    query_terms = rng.random((3000, len(index.terms))) < 0.25

    hits = wand.retrieve(index, *np.nonzero(query_terms), threshold)
    scores = query_terms @ impacts
    above_threshold = np.nonzero(scores > threshold - 1e-9)
    assert sorted(zip(hits.queries, hits.entries)) == list(zip(*above_threshold))
    assert np.allclose(hits.scores, scores[hits.queries, hits.entries]) and len(
        hits.scores
    )


@pytest.mark.parametrize("index_bytes", [10**7, 6000])
def test_finds_leaks_regardless_of_position_and_formatting(spark, index_bytes):
    items = [
        (n, generate_text(f"q{n}", 150 if n == 3 else 30), generate_text(f"a{n}", 20))
        for n in range(20)
    ]
    _, questions, answers = zip(*items)
    shuffled = " ".join(random.Random(0).sample(questions[5].split(), 30))
    rows = [
        (0, f"{generate_text(0, 100_000)} {questions[0]}? {answers[0]}"),
        (
            1,
            f"{generate_text(1, 47)} {questions[1].upper().replace(' ', ', ')} {generate_text(2, 9)}",
        ),
        (2, f"{generate_text(3, 20)} {answers[2]}"),
        (3, replace_random_words(questions[3], 5, 0)),
        (4, f"{questions[4]} {generate_text(4, 500)} {questions[6]}"),
        (5, shuffled),
        *((n, generate_text(n, 400)) for n in range(10, 40)),
        *EDGE_CASE_ROWS,
    ]
    edge_case_items = [items[0], (None, None, None), (50, "one id", None)]
    items_df = create_small_dataframe(spark, [*items, *edge_case_items], ITEM_SCHEMA)
    result = find_leaks(
        documents(spark, rows), items_df, index_bytes=index_bytes
    ).collect()

    def summarize_leaks(leaks):
        return [
            (x.item_id, x.question_overlap > 0.8, x.answer_overlap > 0.8) for x in leaks
        ]

    assert len(result) == len(rows)
    assert {row.doc_id: summarize_leaks(row.leaks) for row in result if row.leaks} == {
        0: [(0, True, True)],
        1: [(1, True, False)],
        2: [(2, False, True)],
        3: [(3, True, False)],
        4: [(4, True, False), (6, True, False)],
    }


def test_scores_are_independent_of_index_partitioning(spark):
    items = [
        (n, generate_text(f"q{n}", 22), generate_text(f"a{n}", 8)) for n in range(40)
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {replace_random_words(question, 1, n)}")
        for n, question, _ in items
    ]
    docs_df = documents(spark, rows)
    items_df = create_small_dataframe(spark, items, ITEM_SCHEMA)
    unsplit, split = (
        dict(
            find_leaks(docs_df, items_df, index_bytes=size)
            .select("doc_id", "leaks")
            .collect()
        )
        for size in (10**7, 5000)
    )
    assert unsplit == split and all(
        0.5 < leak.score < 1 for (leak,) in unsplit.values()
    )


def test_flags_long_quote_despite_low_item_overlap(spark):
    items = [
        (n, generate_text(f"q{n}", 400), generate_text(f"a{n}", 100)) for n in range(5)
    ]
    words = f"{items[2][1]} {items[2][2]}".split()
    quotes = {start: " ".join(words[start : start + 63]) for start in range(0, 437, 19)}
    rows = [
        (n, f"{generate_text(n, n % 50)} {quote} {generate_text(-n, 9)}")
        for n, quote in quotes.items()
    ]
    rows.append((1, " ".join(reversed(words))))
    result = find_leaks(
        documents(spark, rows), create_small_dataframe(spark, items, ITEM_SCHEMA)
    ).collect()
    leaked_item_ids = {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in result
    }
    assert leaked_item_ids == {1: [], **dict.fromkeys(quotes, [2])}


@pytest.mark.parametrize(
    "long_quote, index_bytes", [(13, 10**7), (13, 3000), (3, 10**7)]
)
def test_short_and_fragmented_quotes_match_brute_force(spark, long_quote, index_bytes):
    sizes = [(120, 40), (50, 13), (24, 8), (20, 0), (10, 3), (2, 12), (0, 9)]
    sizes += [(4, 4), (3, 2), (2, 2)]
    qa_pairs = [
        (generate_text(f"q{q}", q).split(), generate_text(f"a{q} {a}", a).split())
        for q, a in sizes
    ]
    qa_pairs.append((generate_text("refrain", 20).split(), ["la"] * 9))
    rng, quotes = random.Random(4), []
    for question, answer in qa_pairs:
        words = question + answer
        quotes += [
            [question],
            [answer],
            [answer, question],
            [question[len(question) // 2 :]],
        ]
        quotes.append([question[i : i + 5] for i in range(0, len(question), 9)])
        for length in (3, 7, *range(12, 26)):
            start = rng.randint(0, max(len(words) - length, 0))
            quotes.append([words[start : start + length]])
    texts = [
        " ".join(
            f"{generate_text((n, i), rng.randrange(200))} {' '.join(span)}"
            for i, span in spans
        )
        for n, spans in enumerate(map(enumerate, quotes))
    ]
    expected = {
        (n, item_id): overlaps
        for n, text in enumerate(texts)
        for item_id, qa_pair in enumerate(qa_pairs)
        if (overlaps := expected_leak_overlaps(text.split(), *qa_pair, long_quote))
    }

    items = [(n, *map(" ".join, qa_pair)) for n, qa_pair in enumerate(qa_pairs)]
    docs_df = documents(spark, list(enumerate(texts)))
    items_df = create_small_dataframe(spark, items, ITEM_SCHEMA)
    actual = {
        (row.doc_id, leak.item_id): (leak.question_overlap, leak.answer_overlap)
        for row in find_leaks(
            docs_df, items_df, long_quote=long_quote, index_bytes=index_bytes
        ).collect()
        for leak in row.leaks
    }
    assert len(actual) == len(expected) > 100 and actual == expected


def test_queries_every_passage_and_verifies_only_hits(monkeypatch):
    question = generate_text("question", 20)
    items = pa.table({"item_id": [1], "question": [question], "answer": [""]})
    benchmark = decontamination._index_items(items, 13)
    criteria = decontamination._LeakCriteria(0.5, 13)
    texts = pa.array(
        [question, " ".join(reversed(question.split())), question.split()[0]]
    )
    original_retrieve = wand.retrieve
    seen_queries = set()

    def retrieve_and_record(index, queries, terms, threshold):
        seen_queries.update(queries.tolist())
        return original_retrieve(index, queries, terms, threshold)

    def retrieve_no_hits(index, queries, terms, threshold):
        return original_retrieve(index, queries[:0], terms[:0], threshold)

    for mock_retrieve, expected in (
        (retrieve_and_record, [1, 0, 0]),
        (retrieve_no_hits, [0, 0, 0]),
    ):
        monkeypatch.setattr(wand, "retrieve", mock_retrieve)
        (leaks,) = decontamination._search(benchmark, criteria, texts)
        assert leaks.value_lengths().to_pylist() == expected
    assert seen_queries == {0, 1, 2}


def test_single_index_plan_has_no_shuffle_or_join(spark):
    docs_df = create_small_dataframe(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    clean_df = drop_contaminated(
        docs_df,
        create_small_dataframe(spark, [(1, generate_text(1, 9), "")], ITEM_SCHEMA),
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_empty_inputs_produce_no_leaks(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    empty_items_df = create_small_dataframe(spark, [], ITEM_SCHEMA)
    clean_df = drop_contaminated(docs_df, empty_items_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert find_leaks(documents(spark, []), empty_items_df).collect() == []


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree."), (2, "Only one."), (3, None)]
    split_df = split_questions_and_answers(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )
    assert collect_rows(split_df) == [
        (1, "One. Two?", "\nThree."),
        (2, "Only one.", ""),
        (3, None, None),
    ]


def test_flags_sample_documents_containing_benchmark_items(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    items = [row["text"] for row in raw_rows(data_dir, "benchmark")]
    docs = raw_rows(data_dir, "documents")
    expected_ids = {
        row["doc_id"] for row in docs if any(item in row["text"] for item in items)
    }
    flagged = run_decontamination(spark, data_dir).filter("contaminated").collect()
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
