"""Detect benchmark items that have leaked into training documents.

Items are split into segments and indexed for BM25. Each passage of each document is a query, and
block-max WAND retrieves the segments whose score threshold it reaches. Only those hits are
verified: first that the passage shares an n-gram with the segment, then how much of the item's
question and of its answer is covered by n-grams that also occur in the document.

Every leak shares at least one word n-gram with its item, usually a 5-gram. Segments overlap so that
each n-gram is fully contained in one, and a segment's threshold is its lowest n-gram score.
Retrieval therefore has no false negatives.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    pmod,
    regexp_extract,
    size,
    sort_array,
    substr,
    xxhash64,
)

from salesweave.errors import ParameterError, require_positive
from salesweave.llm import wand
from salesweave.llm.arrays import (
    to_list_array,
    to_struct_array,
    changes,
    distinct,
    expand_ranges,
    counts_to_offsets,
    splitmix64,
    slice_by_weight,
)
from salesweave.llm.corpus import (
    join_results,
    filter_documents,
    hash_key,
    materialize,
    text_digest,
    with_computed_columns,
)
from salesweave.llm.words import (
    TextBuffer,
    find_words,
    hash_windows,
    hash_words,
    to_text_buffer,
    find_window_starts,
)
from salesweave.operators.joins import measure_size_bytes

# Maximum number of words per item segment. A document passage spans two strides.
_STRIDE = 32
_NGRAM_WORDS = 5
# Matches with fewer words are treated as coincidental unless they cover the whole item.
_MIN_MATCHED_WORDS = 8
_PAIRS_PER_BATCH = 200_000

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id:long, score:double, "
    "question_overlap:double, answer_overlap:double>>"
)


class _LeakCriteria(NamedTuple):
    least_overlap: float
    long_quote: int


class _ItemSegments(NamedTuple):
    """The concatenated words of all segments, with each segment's length, item and n-gram size."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    clue_lengths: np.ndarray


class _SegmentNgrams(NamedTuple):
    """Segment ``i`` has the n-grams ``hashes[bounds[i]:bounds[i + 1]]``, with n in ``lengths``."""

    lengths: list[int]
    hashes: np.ndarray
    bounds: np.ndarray


class _BenchmarkIndex(NamedTuple):
    item_ids: pa.Array
    words: TextBuffer
    question_lengths: np.ndarray
    item_of_piece: np.ndarray
    clues: _SegmentNgrams
    thresholds: np.ndarray
    index: wand.Index
    vocabulary: pd.Index


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split ``text`` into question and answer, using the last of multiple sentences as the answer."""
    question = regexp_extract("text", r"(?s)^.*[.?!:](?=\s+\S)|^.*", 0)
    answer = substr("text", F.length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    least_overlap: float = 0.5,
    long_quote: int = 13,
    index_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Add a ``leaks`` column with each leaked item's score and overlaps, sorted by item id.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Matching ignores case and ASCII
    punctuation. The overlap of a question or answer is the fraction of its words covered by 5-grams
    found anywhere in the document; one with under five words must match in full. An item has leaked
    if at least eight words match (or all words of a shorter item) and the question overlap reaches
    ``least_overlap``, or if the answer alone meets both conditions. An item of any length has also
    leaked if ``long_quote`` consecutive words match. Every such leak is found regardless of its
    score, which is the highest BM25 score of a passage against a segment it quotes, as a fraction
    of that segment's score against itself.

    Each task holds an index and labels its rows without a shuffle. If the items exceed
    ``index_bytes``, they are sharded across several indexes, each requiring one pass over the
    documents. Term statistics are still computed over all items, so the result is the same.

    Null texts, questions and answers are treated as empty. Items with fewer than five words are too
    short to be evidence of a leak and are never reported. Duplicate items count once. Every row of
    ``docs`` is returned regardless of its id.
    """
    if not 0 < least_overlap <= 1:
        raise ParameterError("least_overlap must be above 0 and at most 1")
    require_positive("long_quote", long_quote)
    require_positive("index_bytes", index_bytes)
    criteria = _LeakCriteria(least_overlap, long_quote)
    items = (
        items.select(col("item_id").cast("long"), "question", "answer")
        .fillna("")
        .distinct()
    )
    num_shards = measure_size_bytes(items) // index_bytes + 1

    def with_leaks(df: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
        return with_computed_columns(
            df, partial(_search, benchmark, criteria), _LEAKS_SCHEMA
        )

    if num_shards == 1:
        flagged_df = with_leaks(docs, _index_items(items.toArrow(), long_quote))
    else:
        texts_df = docs.select(_document_key().alias("key"), "text")
        leak = explode("leaks")
        shard_results = (
            materialize(
                with_leaks(texts_df, benchmark).select("key", leak.alias("leak"))
            )
            for benchmark in _index_shards(items, num_shards, long_quote)
        )
        grouped_leaks = reduce(DataFrame.union, shard_results).groupBy("key")
        leaks_df = grouped_leaks.agg(collect_set("leak").alias("leaks"))
        flagged_df = join_results(docs, _document_key(), leaks_df, "left")
    sorted_leaks = sort_array(array_distinct("leaks"))
    return flagged_df.withColumn("leaks", coalesce(sorted_leaks, array()))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_leaks`` reports no leaks."""
    return filter_documents(
        docs, partial(find_leaks, items=items, **options), size("leaks") == 0
    )


def _document_key() -> Column:
    return hash_key("doc_id", text_digest())


def _hashed_words(column: pa.Array) -> TextBuffer:
    data, bounds = to_text_buffer(pc.utf8_lower(column))
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    words = find_words(is_word_byte, bounds)
    return TextBuffer(hash_words(data, words), words.bounds)


def _tokenize_items(items: pa.Table) -> tuple[TextBuffer, np.ndarray]:
    """Return each item's hashed words and the number of words in its question."""
    item_texts = pc.binary_join_element_wise(items["question"], items["answer"], " ")
    question_words = _hashed_words(items["question"].combine_chunks())
    return _hashed_words(item_texts.combine_chunks()), np.diff(question_words.bounds)


def _split_into_segments(
    words: TextBuffer, question_lengths: np.ndarray, long_quote: int
) -> _ItemSegments:
    lengths = np.diff(words.bounds)
    overlap = _NGRAM_WORDS - 1
    # Every match that ``_verify_leak`` accepts contains a shared n-gram at least this long.
    max_part_lengths = np.maximum(question_lengths, lengths - question_lengths)
    ngram_lengths = max_part_lengths.clip(max=min(_NGRAM_WORDS, long_quote))
    ngram_counts = (lengths - overlap).clip(min=0)
    segment_counts = -(-ngram_counts // (_STRIDE - overlap))
    item_idx, segment_idx = expand_ranges(0, segment_counts)
    starts, ends = (
        ngram_counts[item_idx] * i // segment_counts[item_idx]
        for i in (segment_idx, segment_idx + 1)
    )
    # Equal-length segments have similar impacts, so sorting by length tightens the block maxima.
    order = np.argsort(ends - starts, kind="stable")
    sizes = (ends - starts)[order] + overlap
    _, positions = expand_ranges((words.bounds[item_idx] + starts)[order], sizes)
    return _ItemSegments(
        words.data[positions], sizes, item_idx[order], ngram_lengths[item_idx[order]]
    )


def _build_segment_ngrams(
    segments: _ItemSegments, index: wand.Index
) -> tuple[_SegmentNgrams, np.ndarray]:
    """Return the n-grams of all segments and each segment's minimum n-gram score."""
    impacts = wand.compute_word_impacts(index, segments.words, segments.lengths)
    counts = segments.lengths - segments.clue_lengths + 1
    segment_idx, starts = expand_ranges(
        counts_to_offsets(segments.lengths)[:-1], counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    scores = np.zeros(len(starts))
    lengths = distinct(segments.clue_lengths).tolist()
    for length in lengths:
        mask = segments.clue_lengths[segment_idx] == length
        hashes[mask] = hash_windows(segments.words, length)[starts[mask]]
        positions = starts[mask, None] + np.arange(length)
        words = segments.words[positions]
        # Query terms are deduplicated, so a word repeated within an n-gram scores only once.
        is_repeated = np.tril(words[:, :, None] == words[:, None, :], -1).any(axis=2)
        scores[mask] = (impacts[positions] * ~is_repeated).sum(axis=1)
    bounds = counts_to_offsets(counts)
    return _SegmentNgrams(lengths, hashes, bounds), np.minimum.reduceat(
        scores, bounds[:-1]
    )


def _index_items(
    items: pa.Table, long_quote: int, global_stats: wand.Statistics | None = None
) -> _BenchmarkIndex:
    words, question_lengths = _tokenize_items(items)
    segments = _split_into_segments(words, question_lengths, long_quote)
    index = wand.build_index(segments.words, segments.lengths, global_stats)
    ngrams, thresholds = _build_segment_ngrams(segments, index)
    return _BenchmarkIndex(
        items["item_id"].combine_chunks(),
        words,
        question_lengths,
        segments.items,
        ngrams,
        thresholds,
        wand.normalize_by_thresholds(index, thresholds),
        pd.Index(index.terms),
    )


def _index_shards(
    items: DataFrame, num_shards: int, long_quote: int
) -> Iterator[_BenchmarkIndex]:
    """Yield one index per shard, collecting global term counts from Spark for only its terms."""
    sharded_df = materialize(
        items.withColumn("shard", pmod(xxhash64(*items.columns), lit(num_shards)))
    )
    schema = "shard long, term long, uses long, leads boolean"
    postings_df = materialize(
        sharded_df.mapInArrow(partial(_emit_postings, long_quote), schema)
    )
    num_segments, num_words = postings_df.agg(
        count_if("leads"), coalesce(F.sum("uses"), lit(0))
    ).first()
    term_counts_df = materialize(postings_df.groupBy("term").count())
    for shard in range(num_shards):
        in_shard = col("shard") == shard
        terms = term_counts_df.join(
            postings_df.where(in_shard).select("term"), "term", "semi"
        ).toArrow()
        order = terms["term"].to_numpy().view(np.uint64).argsort()
        global_stats = wand.Statistics(
            num_segments, num_words, terms["count"].to_numpy()[order]
        )
        yield _index_items(
            sharded_df.where(in_shard).toArrow(), long_quote, global_stats
        )


def _emit_postings(
    long_quote: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct term in each segment. ``leads`` is true for one row per segment."""
    for batch in batches:
        segments = _split_into_segments(*_tokenize_items(pa.table(batch)), long_quote)
        postings = wand.build_postings(segments.words, segments.lengths)
        order = postings.entries.argsort()
        yield pa.record_batch(
            {
                "shard": batch["shard"].take(segments.items[postings.entries[order]]),
                "term": postings.hashes[postings.terms[order]].view(np.int64),
                "uses": postings.uses[order],
                "leads": changes(postings.entries[order]),
            }
        )


def _search(
    benchmark: _BenchmarkIndex, criteria: _LeakCriteria, texts: pa.Array
) -> list[pa.Array]:
    """Return the list of verified leaks for each text in ``texts``."""
    words, matches = _hashed_words(texts), []
    for row, candidates in sorted(_find_candidates(benchmark, words).items()):
        get_doc_ngrams = cache(
            partial(
                _ngram_hashes, words.data[words.bounds[row] : words.bounds[row + 1]]
            )
        )
        matches += [
            (row, item_idx, round(score, 9), *overlaps)
            for item_idx, score in candidates.items()
            if (overlaps := _verify_leak(benchmark, item_idx, get_doc_ngrams, criteria))
        ]
    rows, items, scores, question_overlaps, answer_overlaps = (
        np.array(matches, float).reshape(-1, 5).T
    )
    leaks = to_struct_array(
        item_id=benchmark.item_ids.take(items.astype(np.int64)),
        score=scores,
        question_overlap=question_overlaps,
        answer_overlap=answer_overlaps,
    )
    return [to_list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), leaks)]


def _find_candidates(
    benchmark: _BenchmarkIndex, words: TextBuffer
) -> dict[int, dict[int, float]]:
    """Map each text to the items its passages retrieve, with the best score per item."""
    text_idx, passage_idx = expand_ranges(0, -(-np.diff(words.bounds) // _STRIDE))
    starts = words.bounds[text_idx] + passage_idx * _STRIDE
    sizes = (words.bounds[text_idx + 1] - starts).clip(max=2 * _STRIDE)
    best_scores = {}
    for batch_slice in slice_by_weight(
        sizes + len(benchmark.thresholds), _PAIRS_PER_BATCH
    ):
        _, positions = expand_ranges(starts[batch_slice], sizes[batch_slice])
        passages = TextBuffer(
            words.data[positions], counts_to_offsets(sizes[batch_slice])
        )
        hits = _filter_by_ngram_match(
            _retrieve(benchmark, passages), passages, benchmark.clues
        )
        rows = text_idx[batch_slice][hits.queries]
        items = benchmark.item_of_piece[hits.entries]
        for row, item_idx, score in zip(
            rows.tolist(), items.tolist(), hits.scores.tolist()
        ):
            scores = best_scores.setdefault(row, {})
            scores[item_idx] = max(score, scores.get(item_idx, 0))
    return best_scores


def _retrieve(benchmark: _BenchmarkIndex, passages: TextBuffer) -> wand.Hits:
    """For each passage, retrieve the segments whose BM25 score threshold it reaches."""
    terms = benchmark.vocabulary.get_indexer(passages.data)
    vocab_size = max(len(benchmark.vocabulary), 1)
    pairs = distinct(
        (expand_ranges(0, np.diff(passages.bounds))[0] * vocab_size + terms)[terms >= 0]
    )
    hits = wand.retrieve(benchmark.index, *np.divmod(pairs, vocab_size), 1.0)
    return hits._replace(scores=hits.scores * benchmark.thresholds[hits.entries])


def _filter_by_ngram_match(
    hits: wand.Hits, passages: TextBuffer, ngrams: _SegmentNgrams
) -> wand.Hits:
    """Keep the ``hits`` whose passage and segment share an n-gram, as BM25 ignores word order."""
    hit_idx, ngram_idx = expand_ranges(
        ngrams.bounds[hits.entries], np.diff(ngrams.bounds)[hits.entries]
    )
    passage_salts = splitmix64(np.arange(len(passages.bounds) - 1))
    lookup_keys = pd.Index(
        ngrams.hashes[ngram_idx] ^ passage_salts[hits.queries][hit_idx]
    )
    word_salts = np.repeat(passage_salts, np.diff(passages.bounds))
    is_match = np.zeros(len(hit_idx), bool)
    for length in ngrams.lengths:
        starts = find_window_starts(passages.bounds, length)
        is_match |= lookup_keys.isin(
            hash_windows(passages.data, length)[starts] ^ word_salts[starts]
        )
    matched_idx = distinct(hit_idx[is_match])
    return wand.Hits(*(column[matched_idx] for column in hits))


def _verify_leak(
    benchmark: _BenchmarkIndex,
    item_idx: int,
    get_doc_ngrams: Callable[[int], set[int]],
    criteria: _LeakCriteria,
) -> tuple[float, float] | None:
    """Return an item's question and answer overlaps, or None if the item has not leaked.

    ``get_doc_ngrams`` returns the document's n-gram hashes for a given n.
    """
    words = benchmark.words.data[
        benchmark.words.bounds[item_idx] : benchmark.words.bounds[item_idx + 1]
    ]
    question, answer = np.split(words, [benchmark.question_lengths[item_idx]])
    question_matches = _count_matched_words(question, get_doc_ngrams)
    answer_matches = _count_matched_words(answer, get_doc_ngrams)
    overlaps = question_matches / max(len(question), 1), answer_matches / max(
        len(answer), 1
    )
    min_matches = min(_MIN_MATCHED_WORDS, len(words))
    question_leaked = (
        overlaps[0] >= criteria.least_overlap
        and question_matches + answer_matches >= min_matches
    )
    answer_leaked = (
        overlaps[1] >= criteria.least_overlap and answer_matches >= min_matches
    )
    leaked = (
        question_leaked
        or answer_leaked
        or _has_shared_ngram(words, get_doc_ngrams, criteria.long_quote)
    )
    return overlaps if leaked else None


def _ngram_hashes(words: np.ndarray, length: int) -> set[int]:
    return set(hash_windows(words, length).tolist())


def _has_shared_ngram(
    words: np.ndarray, get_doc_ngrams: Callable[[int], set[int]], length: int
) -> bool:
    return not get_doc_ngrams(length).isdisjoint(_ngram_hashes(words, length))


def _count_matched_words(
    words: np.ndarray, get_doc_ngrams: Callable[[int], set[int]]
) -> int:
    """Count the ``words`` covered by an n-gram that also occurs in the document."""
    length = min(_NGRAM_WORDS, len(words))
    if not length:
        return 0
    doc_ngrams = get_doc_ngrams(length)
    is_match = [ngram in doc_ngrams for ngram in hash_windows(words, length).tolist()]
    return np.count_nonzero(np.convolve(is_match, np.ones(length)))
