"""Test that graph search components and link counts match an all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from salesweave.errors import IntegrityError
from salesweave.llm import embedding_dedup, proximity_graph, tiles
from salesweave.llm.embedding_dedup import embedding_components
from salesweave.sources.tables import create_small_dataframe
from tests.llm.corpora import expected_components, with_clashing_columns

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 32,
    [None] + [1.0] * 31,
    [np.nan] * 32,
    [np.inf] + [1.0] * 31,
]


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<float>, label int"
    return with_clashing_columns(
        create_small_dataframe(spark, rows, schema).repartition(3)
    )


def make_clustered_embeddings(cluster_sizes: list[int], noise: float) -> np.ndarray:
    rng = np.random.default_rng(7)
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    return (centroids + noise * rng.normal(size=centroids.shape)).astype(np.float32)


def test_range_search_is_not_limited_by_beam_width():
    vectors = proximity_graph.unit_vectors(
        make_clustered_embeddings([400, *[3] * 200, *[1] * 500], 0.22)
    )
    graph, _ = proximity_graph.build_graph(vectors, 16)
    queries = np.arange(len(vectors))
    entry_points = proximity_graph.medoids(vectors, 4)
    src, dst = proximity_graph.range_search(
        vectors, graph, queries, entry_points, 0.93, 8
    )
    in_range = vectors @ vectors.T >= 0.93
    assert np.diff(graph.offsets).max() <= 16 and in_range[src, dst].all()
    assert len(src) >= 0.95 * in_range.sum() and np.bincount(src).max() > 350


def test_components_and_link_counts_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(tiles, "STRIPE_MEMBERS", 70)
    vectors = make_clustered_embeddings([260, *[4] * 40, *[1] * 200], 0.2)
    vectors = np.vstack([vectors, vectors[:3], vectors[300] * np.float32(1e30)])
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    ids = [None, *range(1, len(vectors) - 4), 700, 1, 2, 701]
    rows = list(zip(ids, vectors.tolist(), labels.tolist()))
    singletons = [
        *((vector, 0) for vector in INVALID_EMBEDDINGS * 2),
        ([1.0], 0),
        *[(rows[0][1], None)] * 2,
    ]
    rows += [(1000 + n, *row) for n, row in enumerate(singletons)]

    normalized = proximity_graph.unit_vectors(vectors)
    expected = expected_components(
        ids, (normalized @ normalized.T >= 0.93) & (labels == labels[:, None])
    )
    expected.update((1000 + n, 1000 + n, 0) for n in range(len(singletons)))
    result = embedding_components(embeddings(spark, rows), shard_vectors=200).collect()
    assert (
        Counter((row.vec_id, row.component_id, row.n_links) for row in result)
        == expected
    )
    assert all(
        row.kept == (row.vec_id == row.component_id) and row.recall == 1
        for row in result
    )


def test_audit_raises_on_low_recall(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_ATTEMPTS", ((1, 1),))
    monkeypatch.setattr(embedding_dedup, "_DEGREE", 0)
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(make_clustered_embeddings([2] * 100, 0.1).tolist())
    ]
    with pytest.raises(IntegrityError, match="recall"):
        embedding_components(embeddings(spark, rows))


@pytest.mark.parametrize("copies, audited", [(1, 40), (30, 2000)])
def test_audit_detects_missed_link_despite_sparsity_or_duplicates(
    spark, monkeypatch, copies, audited
):
    empty_df = create_small_dataframe(spark, [], "node long, root long")
    monkeypatch.setattr(embedding_dedup, "_search", lambda *_: empty_df)
    vectors = make_clustered_embeddings([2, *[1] * 300], 0.05).tolist()
    rows = [
        (n, vector, 0) for n, vector in enumerate(vectors[:2] + vectors[2:] * copies)
    ]
    with pytest.raises(IntegrityError, match="recall is only 0.000"):
        embedding_components(embeddings(spark, rows), audited_vectors=audited)


def test_recall_is_null_without_links_between_distinct_vectors(spark):
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(make_clustered_embeddings([1] * 6, 0).tolist() * 2)
    ]
    result = embedding_components(embeddings(spark, rows), audited_vectors=1).collect()
    assert [(row.n_links, row.recall) for row in result] == [(1, None)] * 12


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(embeddings(spark, [])).collect() == []
