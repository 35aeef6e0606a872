"""Deduplicate word sequences using windows that double in length at each level.

Every substring of a repeated window is also repeated, so only the first level scans all text. Each
level keeps the spans in which every window is repeated, and the next scans only those with windows
twice as long, until no candidates remain or the target length is reached.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesweave.errors import require_positive
from salesweave.llm.blocks import (
    Block,
    Blocks,
    SizeConfig,
    DuplicateFlags,
    to_span_array,
    between,
    runs_by_document,
)
from salesweave.llm.corpus import materialize
from salesweave.llm.words import (
    hash_windows,
    hash_words,
    split_on_whitespace,
    merge_consecutive_windows,
    find_window_starts,
)
from salesweave.sources.tables import create_small_dataframe

_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "spans array<struct<start:long, end:long>>"
)
# Estimate used to size buckets. At the minimum of two bytes per word, they are twice as full.
_BYTES_PER_WORD = 4


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    first_length: int = 5,
    sizes: SizeConfig = SizeConfig(),
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that has an earlier occurrence.

    Words are split on ASCII whitespace and not normalized. An occurrence is earlier if, in the
    input, it is in a document with a lower id or starts earlier in the same one. Each output row
    has ``doc_id``, the remaining words joined by spaces as ``text``, ``n_words``, ``n_removed``, and
    the removed ``spans`` as word offsets. The final level compares windows by 128-bit hash.

    Null text is treated as empty. Null ids sort last and rows sharing an id follow ``sort_corpus``
    order, so one of a set of duplicate rows keeps its words. Other columns are ignored, and empty
    input produces empty output.
    """
    require_positive("window", window)
    require_positive("first_length", first_length)
    corpus = candidates = Blocks.of(docs, sizes)
    for _, next_candidates in _iter_doubling_levels(corpus, first_length, window):
        candidates = next_candidates
    duplicates = candidates.census(
        partial(_fingerprints, window, (0, 1)),
        candidates.text_bytes() // _BYTES_PER_WORD,
        partial(_mark_duplicate_windows, window),
    )
    if candidates is not corpus:
        candidates.table.release()
    return corpus.edit(duplicates, _remove_marked_words, _SCHEMA)


def longest_repeats(
    docs: DataFrame, first_length: int = 5, sizes: SizeConfig = SizeConfig()
) -> DataFrame:
    """Return the longest repeated window length tested, as ``words``, per ``doc_id`` with a repeat.

    The length doubles until no candidates remain, which helps when choosing a window size. Only the
    candidate filter runs, so a rare false positive puts a document one level too high.
    """
    require_positive("first_length", first_length)
    corpus = Blocks.of(docs, sizes)
    level_dfs = [
        create_small_dataframe(docs.sparkSession, [], "doc_id long, words int")
    ]
    for length, candidates in _iter_doubling_levels(corpus, first_length, None):
        docs_with_repeats = corpus.edit(candidates, _documents_with_runs, "doc_id long")
        level_dfs.append(
            materialize(docs_with_repeats.withColumn("words", lit(length)))
        )
    return (
        reduce(DataFrame.union, level_dfs)
        .groupBy("doc_id")
        .agg(F.max("words").alias("words"))
    )


def _iter_doubling_levels(
    corpus: Blocks, length: int, target_length: int | None
) -> Iterator[tuple[int, Blocks]]:
    """Yield each window length below ``target_length`` with the next level's candidate spans."""
    candidates = corpus
    while (target_length is None or length < target_length) and (
        n_bytes := candidates.text_bytes()
    ):
        next_length = min(2 * length, target_length or 2 * length)
        next_candidates = candidates.census(
            partial(_fingerprints, length, (0,)),
            n_bytes // _BYTES_PER_WORD,
            partial(
                _filter_repeated_windows, length, next_length, target_length is None
            ),
        )
        if candidates is not corpus:
            candidates.table.release()
        yield length, next_candidates
        candidates, length = next_candidates, next_length


def _fingerprints(
    length: int, seeds: tuple[int, ...], block: Block
) -> list[np.ndarray]:
    words = split_on_whitespace(block.pieces)
    starts = find_window_starts(words.bounds, length)
    return [
        hash_windows(hash_words(block.pieces.data, words, seed), length)[starts]
        for seed in seeds
    ]


def _to_block_word_indices(
    block: Block, bounds: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Map word indices in the block's current pieces to word indices in the original block."""
    # A block only has doc ids until it is first cut, so its indices need no mapping.
    if block.doc_ids is not None:
        return starts
    piece_idx = np.searchsorted(bounds, starts, "right") - 1
    return block.origins[piece_idx] + starts - bounds[piece_idx]


def _window_spans(
    bounds: np.ndarray, mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive windows selected by ``mask`` into word spans within each piece."""
    return merge_consecutive_windows(
        bounds, find_window_starts(bounds, length)[mask], length
    )


def _filter_repeated_windows(
    length: int, longer: int, mark: bool, block: Block, standing: DuplicateFlags
) -> Block:
    words = split_on_whitespace(block.pieces)
    starts, ends = _window_spans(words.bounds, standing.is_repeated, length)
    origins = _to_block_word_indices(block, words.bounds, starts)
    long_enough = ends - starts >= longer
    candidates = block.cut(
        words.starts[starts[long_enough]],
        words.ends[ends[long_enough] - 1],
        origins[long_enough],
    )
    spans = np.column_stack([origins, origins + ends - starts])
    return candidates._replace(removed=spans) if mark else candidates


def _mark_duplicate_windows(
    length: int, block: Block, standing: DuplicateFlags
) -> Block:
    bounds = split_on_whitespace(block.pieces).bounds
    starts, ends = _window_spans(bounds, standing.is_later, length)
    origins = _to_block_word_indices(block, bounds, starts)
    return block.finished(origins, origins + ends - starts)


def _documents_with_runs(block: Block) -> pa.RecordBatch:
    runs = runs_by_document(block.removed, split_on_whitespace(block.pieces).bounds)
    doc_ids = [doc_id for doc_id, doc_runs in zip(block.doc_ids, runs) if doc_runs]
    return pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64())})


def _remove_marked_words(block: Block) -> pa.RecordBatch:
    data = block.pieces.data.tobytes()
    word_bounds = split_on_whitespace(block.pieces).bounds
    spans = list(runs_by_document(block.removed, word_bounds))
    texts = []
    for (start, end), runs in zip(pairwise(block.pieces.bounds), spans):
        words = data[start:end].split()
        retained_parts = (b" ".join(words[part]) for part in between(runs, len(words)))
        texts.append(b" ".join(filter(None, retained_parts)))
    return pa.record_batch(
        {
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": np.diff(word_bounds),
            "n_removed": [sum(end - start for start, end in runs) for runs in spans],
            "spans": to_span_array(spans),
        }
    )
