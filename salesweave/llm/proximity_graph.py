"""Flat proximity graph and range search over a shard's unit vectors (Subramanya et al., 2019)."""

from typing import NamedTuple

import numpy as np

from salesweave.llm.arrays import distinct, expand_ranges, counts_to_offsets

_NEAR_CANDIDATES, _FAR_CANDIDATES = 32, 8
# The first pass prunes every edge made redundant by a selected edge; the second is more lenient.
_PRUNE_ALPHAS = (1.0, 1.2)
_FLOATS_PER_BATCH = 2_000_000
_K_MEANS_ITERATIONS = 8


class Graph(NamedTuple):
    """CSR adjacency list: the neighbours of node ``i`` are ``targets[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    targets: np.ndarray


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1)


def compute_centroids(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Compute at most ``n_clusters`` centroids with spherical k-means."""
    centroids = np.random.default_rng(0).permutation(vectors)[:n_clusters]
    for _ in range(_K_MEANS_ITERATIONS):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        new_centroids = unit_vectors(membership @ vectors).astype(vectors.dtype)
        centroids = np.where(
            membership.any(axis=1, keepdims=True), new_centroids, centroids
        )
    return centroids


def medoids(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the distinct nodes nearest to the centroids of ``n_clusters`` clusters."""
    return distinct((compute_centroids(vectors, n_clusters) @ vectors.T).argmax(axis=1))


def build_graph(vectors: np.ndarray, max_degree: int) -> tuple[Graph, np.ndarray]:
    """Build a graph with robust pruning and return it with each edge's cosine similarity.

    Each node gets up to ``max_degree`` outgoing edges. Its candidates are its nearest neighbours in
    the shard, plus a few random nodes that let a search escape a tight cluster.
    """
    n_nodes, n_dims = vectors.shape
    n_nearest = min(_NEAR_CANDIDATES + 1, n_nodes)
    random_candidates = np.random.default_rng(0).integers(
        n_nodes, size=(n_nodes, _FAR_CANDIDATES)
    )
    batch_size = max(_FLOATS_PER_BATCH // max(n_nodes, n_dims * n_nearest), 1)
    degrees, targets, edge_scores = [], [], []
    for start in range(0, n_nodes, batch_size):
        nodes = np.arange(start, min(start + batch_size, n_nodes))
        similarity = vectors[nodes] @ vectors.T
        nearest = np.argpartition(similarity, n_nodes - n_nearest, axis=1)[
            :, n_nodes - n_nearest :
        ]
        candidates = np.hstack([nearest, random_candidates[nodes]])
        order = np.argsort(-np.take_along_axis(similarity, candidates, 1), axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(similarity, candidates, 1)
        selected = _robust_prune(
            vectors[candidates], scores, candidates != nodes[:, None], max_degree
        )
        degrees.append(selected.sum(axis=1))
        targets.append(candidates[selected])
        edge_scores.append(scores[selected])
    graph = Graph(counts_to_offsets(np.concatenate(degrees)), np.concatenate(targets))
    return graph, np.concatenate(edge_scores)


def _robust_prune(
    candidates: np.ndarray,
    similarities: np.ndarray,
    eligible: np.ndarray,
    max_degree: int,
) -> np.ndarray:
    """Select each node's candidates nearest first, pruning those much closer to a selected one."""
    # For unit vectors, one minus the cosine is half the squared distance.
    pairwise_dist = 1 - candidates @ candidates.transpose(0, 2, 1)
    node_dist = 1 - similarities
    selected = np.zeros(node_dist.shape, bool)
    min_dist = np.full(node_dist.shape, np.inf, node_dist.dtype)
    free_slots = np.full(len(node_dist), max_degree)
    for alpha in _PRUNE_ALPHAS:
        for i in range(node_dist.shape[1]):
            unpruned = alpha**2 * min_dist[:, i] > node_dist[:, i]
            nodes = np.flatnonzero(
                unpruned & eligible[:, i] & ~selected[:, i] & (free_slots > 0)
            )
            selected[nodes, i] = True
            free_slots[nodes] -= 1
            min_dist[nodes] = np.minimum(min_dist[nodes], pairwise_dist[nodes, i])
    return selected


def range_search(
    vectors: np.ndarray,
    graph: Graph,
    queries: np.ndarray,
    entry_points: np.ndarray,
    threshold: float,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find (index into ``queries``, node) pairs with cosine similarity of at least ``threshold``.

    The greedy search starts from ``entry_points`` and the query's own node. The beam widens to
    twice the number of nodes found in range, so the number of results is not capped.
    """
    n_nodes = len(vectors)
    visited = np.zeros(len(queries) * n_nodes, bool)
    query_range = np.arange(len(queries))
    frontier = np.append(
        query_range[:, None] * n_nodes + entry_points, query_range * n_nodes + queries
    )
    beam, scores = frontier[:0], np.zeros(0)
    while len(frontier := distinct(frontier[~visited[frontier]])):
        visited[frontier] = True
        n_expanded = len(beam)
        beam = np.append(beam, frontier)
        scores = np.append(
            scores,
            cosine_similarities(
                vectors, queries[frontier // n_nodes], frontier % n_nodes
            ),
        )

        order = np.argsort(4 * (beam // n_nodes) - scores)
        query_idx = beam[order] // n_nodes
        n_in_range = np.bincount(
            query_idx[scores[order] >= threshold], minlength=len(queries)
        )
        rank = np.arange(len(beam)) - np.searchsorted(query_idx, query_range)[query_idx]
        order = order[rank < np.maximum(beam_width, 2 * n_in_range)[query_idx]]

        query_idx, node = np.divmod(beam[order[order >= n_expanded]], n_nodes)
        beam, scores = beam[order], scores[order]
        source_idx, edges = expand_ranges(
            graph.offsets[node], graph.offsets[node + 1] - graph.offsets[node]
        )
        frontier = (query_idx * n_nodes)[source_idx] + graph.targets[edges]
    return np.divmod(beam[scores >= threshold], n_nodes)


def cosine_similarities(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each indexed pair of unit vectors, in the input dtype."""
    result = np.empty(len(a), vectors.dtype)
    batch_size = max(100_000 // vectors.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        np.einsum(
            "ij,ij->i",
            vectors.take(a[batch], 0),
            vectors.take(b[batch], 0),
            out=result[batch],
        )
    return result
