"""Deduplicate byte substrings with a suffix array over the whole corpus (Lee et al., 2022).

Sorting shuffles tens of bytes per suffix, so two kinds of text are filtered out first: exact
duplicates of earlier documents, and text whose minimizers prove it cannot be part of a repeat.
Neither adds anything to the array. The remaining suffixes are sorted by ``difference_cover``, and
the sort order alone determines what is removed from them.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from salesweave.errors import ParameterError
from salesweave.llm.arrays import changes, splitmix64
from salesweave.llm.blocks import (
    Block,
    Blocks,
    SizeConfig,
    DuplicateFlags,
    to_span_array,
    between,
    runs_by_document,
)
from salesweave.llm.difference_cover import MIN_DEPTH, find_duplicate_suffixes
from salesweave.llm.words import find_words, hash_windows, merge_consecutive_windows

_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long, "
    "spans array<struct<start:long, end:long>>"
)
_HASH_BATCH_SIZE = 32 * 1024


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, sizes: SizeConfig = SizeConfig()
) -> DataFrame:
    """Remove every ``length``-byte substring of a document that has an earlier occurrence.

    An occurrence is earlier if, in the input, it is in a document with a lower id or starts earlier
    in the same one, even if the two overlap. Each output row has ``doc_id``, the ``kept`` bytes,
    ``n_bytes``, ``n_removed`` and the removed ``spans``. A span boundary can fall inside a UTF-8
    character, so ``kept`` is binary.

    Null text is treated as empty. Null ids sort last and rows sharing an id follow ``sort_corpus``
    order, so one of a set of duplicate rows keeps its bytes. Other columns are ignored, and empty
    input produces empty output.
    """
    if length < MIN_DEPTH:
        raise ParameterError(f"length must be at least {MIN_DEPTH}, not {length}")
    corpus = Blocks.of(docs, sizes)
    n_bytes, reach = corpus.text_bytes(), length // 3
    unique_docs = corpus.census(
        _digests, n_bytes // length, partial(_exclude_exact_duplicates, length)
    )
    candidates = unique_docs.census(
        lambda block: [block.stack[0]],
        2 * n_bytes // reach,
        partial(_filter_repeat_candidates, length, reach),
        prepare=lambda block: block._replace(
            stack=_minimizers(block.pieces.data, reach)
        ),
    )
    unique_docs.table.release()
    duplicates = find_duplicate_suffixes(
        candidates, length, partial(_mark_duplicate_spans, length)
    )
    return corpus.edit(duplicates, _remove_marked_bytes, _SCHEMA)


def _digests(block: Block) -> list[np.ndarray]:
    data, bounds = block.pieces
    digests = b"".join(
        xxhash.xxh3_128_digest(data[start:end]) for start, end in pairwise(bounds)
    )
    return list(np.frombuffer(digests, np.uint64).reshape(-1, 2).T)


def _exclude_exact_duplicates(
    length: int, block: Block, standing: DuplicateFlags
) -> Block:
    starts = block.pieces.bounds[:-1]
    ends = block.pieces.bounds[1:]
    long_enough = ends - starts >= length
    is_duplicate = long_enough & standing.is_later
    is_first = long_enough & ~standing.is_later
    marked = block.removing(starts[is_duplicate], ends[is_duplicate])
    return marked.cut(starts[is_first], ends[is_first], starts[is_first])


def _minimizers(data: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Return run-length encoded window minimizers: each run's hash and its number of windows.

    A window contains ``reach`` substrings of ``reach`` bytes; its minimizer is their minimum hash.
    """
    min_hashes = np.empty(max(len(data) - 2 * reach + 2, 0), np.uint64)
    for start in range(0, len(min_hashes), _HASH_BATCH_SIZE):
        batch = data[start : start + _HASH_BATCH_SIZE + 2 * reach - 2]
        hashes = hash_windows(batch.astype(np.uint64), reach)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        min_hashes[start : start + _HASH_BATCH_SIZE] = hashes
    run_starts = np.flatnonzero(changes(min_hashes))
    return splitmix64(min_hashes[run_starts]), np.diff(
        run_starts, append=len(min_hashes)
    )


def _filter_repeat_candidates(
    length: int, reach: int, block: Block, standing: DuplicateFlags
) -> Block:
    """Keep spans where every window's minimizer occurs at least twice, as any repeat requires."""
    data, bounds = block.pieces
    _, run_lengths = block.stack
    # A substring is in at most ``reach`` windows, so a longer run must repeat its minimizer.
    is_candidate = np.zeros(len(data), bool)
    width = 2 * reach - 1
    is_candidate[: run_lengths.sum()] = np.repeat(
        standing.is_repeated | (run_lengths > reach), run_lengths
    )
    starts, ends, span_offsets = find_words(is_candidate, bounds)
    ends = np.minimum(ends + width - 1, np.repeat(bounds[1:], np.diff(span_offsets)))
    long_enough = ends - starts >= length
    return block.cut(
        starts[long_enough],
        ends[long_enough],
        _to_block_offsets(block, starts[long_enough]),
    )


def _mark_duplicate_spans(length: int, block: Block, places: np.ndarray) -> Block:
    starts, ends = merge_consecutive_windows(block.pieces.bounds, places, length)
    origins = _to_block_offsets(block, starts)
    return block.finished(origins, origins + ends - starts)


def _to_block_offsets(block: Block, places: np.ndarray) -> np.ndarray:
    piece_idx = np.searchsorted(block.pieces.bounds, places, "right") - 1
    return block.origins[piece_idx] + places - block.pieces.bounds[piece_idx]


def _remove_marked_bytes(block: Block) -> pa.RecordBatch:
    data, bounds = block.pieces
    spans = list(runs_by_document(block.removed, bounds))
    retained_bytes = [
        b"".join(data[start:end][part] for part in between(runs, end - start))
        for (start, end), runs in zip(pairwise(bounds), spans)
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "kept": retained_bytes,
            "n_bytes": np.diff(bounds),
            "n_removed": np.diff(bounds) - list(map(len, retained_bytes)),
            "spans": to_span_array(spans),
        }
    )
