"""Test that the Jaccard join's classes and link counts match an all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from salesweave.llm import tiles
from salesweave.llm.jaccard_join import min_matches_per_step, similarity_classes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    expected_components,
    documents,
    replace_random_words,
    generate_text,
)


def shingles(text: str | None) -> set:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return intersection_size / max(len(a) + len(b) - intersection_size, 1)


def test_prunes_when_posterior_is_below_tolerance():
    grid = np.linspace(0, 1, 200_001)
    for step, min_matches in enumerate(min_matches_per_step(0.8, 1e-6), 1):
        densities = [
            grid**m * (1 - grid) ** (32 * step - m)
            for m in (min_matches - 1, min_matches)
        ]
        pruned_prob, retained_prob = (
            pdf[grid >= 0.8].sum() / pdf.sum() for pdf in densities
        )
        assert pruned_prob < 1e-6 <= retained_prob


def test_classes_and_link_counts_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(tiles, "STRIPE_MEMBERS", 15)
    base = generate_text("base", 200)
    passage = generate_text("shared", 60)
    long_text = generate_text("long", 100_000)
    texts = [replace_random_words(base, n % 5, n) for n in range(90)] + [
        base.upper(),
        long_text,
        replace_random_words(long_text, 900, 0),
    ]
    texts += [f"{passage} {generate_text(n, 5 + n)}" for n in range(40)]
    texts.append(generate_text("chain", 200))
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 4, f"chain {step}"))
    # Sharing 8 of 10 shingles puts the Jaccard similarity exactly at the threshold.
    texts += [" ".join("abcdefghijklmn"), " ".join("abcdefghijkl"), "one  ID"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, base)]

    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = np.array(
        [[jaccard(a, b) >= 0.8 for a in shingle_sets] for b in shingle_sets]
    )
    result = similarity_classes(documents(spark, rows)).collect()
    expected = expected_components([doc_id for doc_id, _ in rows], adjacency)
    assert (
        Counter((row.doc_id, row.class_id, row.n_links) for row in result) == expected
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in result)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_has_no_links(spark, rows):
    result = similarity_classes(documents(spark, rows)).collect()
    assert [row[:4] for row in result] == [
        (doc_id, doc_id, 0, True) for doc_id, _ in rows
    ]
