"""A BM25 inverted index with batched block-max WAND search (Ding and Suel, 2011).

Blocks are ranges of entry ids shared by all terms. A query first sums its terms' maximum impacts in
each block, and skips blocks where this upper bound is below the threshold. In the remaining blocks
its cursors advance from pivot to pivot, and only pivots are scored.
"""

from itertools import accumulate
from typing import NamedTuple

import numpy as np

from salesweave.llm.arrays import (
    changes,
    expand_ranges,
    counts_to_offsets,
    slice_by_weight,
)

_K1, _B = 1.2, 0.75
# At low thresholds, only small blocks give upper bounds tight enough for pruning.
_BLOCK_SIZE = 2
_BOUNDS_PER_BATCH = 200_000
_ROUNDING_TOLERANCE = 1e-9


class Index(NamedTuple):
    """Postings sorted by term and entry, grouped into one run per term and block.

    A posting's impact is its BM25 weight divided by the total weight of its entry, so a query that
    contains every term of an entry scores 1.
    """

    terms: np.ndarray
    entries: np.ndarray
    impacts: np.ndarray
    runs_of_term: np.ndarray
    run_bounds: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray


class Postings(NamedTuple):
    """Term frequency (``uses``) per term and entry. ``terms`` indexes the sorted ``hashes``."""

    hashes: np.ndarray
    terms: np.ndarray
    entries: np.ndarray
    uses: np.ndarray


class Statistics(NamedTuple):
    """BM25 collection statistics: entry count, word count and document frequency per term."""

    entries: int
    words: int
    entries_with_term: np.ndarray


class Hits(NamedTuple):
    """Matching (query, entry) pairs and their scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


def build_postings(words: np.ndarray, lengths: np.ndarray) -> Postings:
    """Build postings from concatenated word hashes. ``lengths`` is the word count of each entry."""
    num_entries = max(len(lengths), 1)
    hashes, term_ids = np.unique(words, return_inverse=True)
    pairs, term_freqs = np.unique(
        term_ids * num_entries + expand_ranges(0, lengths)[0], return_counts=True
    )
    return Postings(hashes, *np.divmod(pairs, num_entries), term_freqs)


def build_index(
    words: np.ndarray, lengths: np.ndarray, stats: Statistics | None = None
) -> Index:
    """Build an inverted index from the same inputs as ``build_postings``.

    When indexing one shard, pass ``stats`` for the whole collection, with a document frequency for
    each of the shard's hashes in ascending order. Scores are then independent of the sharding.
    """
    terms, term_ids, entry_ids, term_freqs = build_postings(words, lengths)
    stats = stats or Statistics(len(lengths), len(words), np.bincount(term_ids))

    doc_freqs = stats.entries_with_term[term_ids]
    idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
    relative_length = lengths[entry_ids] * stats.entries / max(stats.words, 1)
    weights = (
        idf
        * term_freqs
        * (_K1 + 1)
        / (term_freqs + _K1 * (1 - _B + _B * relative_length))
    )
    impacts = weights / np.bincount(entry_ids, weights)[entry_ids]

    run_starts = np.flatnonzero(changes(term_ids, entry_ids // _BLOCK_SIZE))
    return Index(
        terms,
        entry_ids,
        impacts,
        counts_to_offsets(np.bincount(term_ids[run_starts])),
        np.append(run_starts, len(entry_ids)),
        entry_ids[run_starts] // _BLOCK_SIZE,
        np.maximum.reduceat(impacts, run_starts),
    )


def compute_word_impacts(
    index: Index, words: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each word's impact in its own entry. ``index`` must have been built from ``words``."""
    pairs = (
        np.searchsorted(index.terms, words) * len(lengths)
        + expand_ranges(0, lengths)[0]
    )
    return index.impacts[np.unique(pairs, return_inverse=True)[1]]


def normalize_by_thresholds(index: Index, thresholds: np.ndarray) -> Index:
    """Divide impacts by their entry's threshold, so the index can be searched at threshold 1."""
    impacts = index.impacts / thresholds[index.entries]
    run_maxima = np.maximum.reduceat(impacts, index.run_bounds[:-1])
    return index._replace(impacts=impacts, run_maxima=run_maxima)


def retrieve(
    index: Index, queries: np.ndarray, terms: np.ndarray, threshold: float
) -> Hits:
    """Return all entries that score at least ``threshold`` for each query, with no top-k limit.

    ``terms`` holds indices into ``index.terms``. ``queries`` holds the query id of each term and
    must be sorted in ascending order. Terms must be unique within a query.
    """
    threshold -= _ROUNDING_TOLERANCE
    num_blocks = index.run_blocks.max(initial=0) + 1
    run_counts = index.runs_of_term[terms + 1] - index.runs_of_term[terms]
    query_offsets = counts_to_offsets(np.bincount(queries))
    query_costs = np.diff(counts_to_offsets(run_counts)[query_offsets]) + num_blocks

    hits = [Hits(queries[:0], terms[:0], np.zeros(0))]
    for batch in slice_by_weight(query_costs, _BOUNDS_PER_BATCH):
        term_slice = slice(query_offsets[batch.start], query_offsets[batch.stop])
        term_idx, runs = expand_ranges(
            index.runs_of_term[terms[term_slice]], run_counts[term_slice]
        )
        lanes = ((queries[term_slice] - batch.start) * num_blocks)[
            term_idx
        ] + index.run_blocks[runs]
        is_candidate = np.bincount(lanes, index.run_maxima[runs]) >= threshold
        candidate_lanes = np.flatnonzero(is_candidate)
        active_idx = np.flatnonzero(is_candidate[lanes])
        dense_lanes = counts_to_offsets(is_candidate)[lanes[active_idx]]
        for hit_lanes, entries, scores in _search_blocks(
            index, dense_lanes, runs[active_idx], threshold
        ):
            hits.append(
                Hits(
                    batch.start + candidate_lanes[hit_lanes] // num_blocks,
                    entries,
                    scores,
                )
            )
    return Hits(*map(np.concatenate, zip(*hits)))


def _search_blocks(index: Index, lanes: np.ndarray, runs: np.ndarray, threshold: float):
    """Run WAND in each lane, a (query, block) pair, with one cursor per run of postings."""
    num_lanes = lanes.max(initial=0) + 1
    cursor = index.run_bounds[runs]
    while len(cursor):
        block_pos = index.entries[cursor] - index.run_blocks[runs] * _BLOCK_SIZE
        bounds = np.bincount(
            block_pos * num_lanes + lanes,
            index.run_maxima[runs],
            _BLOCK_SIZE * num_lanes,
        )
        # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
        pivot = sum(
            bound < threshold for bound in accumulate(bounds.reshape(_BLOCK_SIZE, -1))
        )[lanes]
        before_pivot = block_pos < pivot
        is_aligned = np.bincount(lanes, before_pivot, num_lanes) == 0
        should_score = is_aligned[lanes] & (block_pos == pivot)

        scored_idx = np.flatnonzero(should_score)
        scores = np.bincount(
            lanes[scored_idx], index.impacts[cursor[scored_idx]], num_lanes
        )
        entries = np.zeros(num_lanes, np.int64)
        entries[lanes[scored_idx]] = index.entries[cursor[scored_idx]]
        hit_lanes = np.flatnonzero(scores >= threshold)
        yield hit_lanes, entries[hit_lanes], scores[hit_lanes]

        cursor = cursor + (before_pivot | should_score)
        active_idx = np.flatnonzero(
            (cursor < index.run_bounds[runs + 1]) & (pivot < _BLOCK_SIZE)
        )
        cursor = cursor[active_idx]
        runs = runs[active_idx]
        lanes = lanes[active_idx]
