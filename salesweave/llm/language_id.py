"""Span-level language identification for multilingual texts.

A word's script determines its candidate languages. Each candidate scores the word with naive
Bayes over its character trigrams. Viterbi decoding, with a penalty for each language switch, then
segments the text into spans.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_distinct, lit, xxhash64

from salesweave.errors import ParameterError, require_positive
from salesweave.llm.arrays import (
    to_list_array,
    to_struct_array,
    changes,
    counts_to_offsets,
)
from salesweave.llm.corpus import (
    iter_chunks,
    deterministic_uniform,
    with_computed_columns,
)
from salesweave.llm.viterbi import best_spans
from salesweave.llm.words import WordSpans, find_words, hash_windows

UNDETERMINED = "und"

# The Unicode blocks of each script. All other letters are treated as one additional script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)),
}
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
# Combining marks (accents and vowel signs) in the first two planes have no script of their own.
_MARK, _MARKS_END = _OTHER_SCRIPT + 1, 0x20000

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# At two bytes per language and feature, this limits a model to 64 MiB.
_MAX_LANGUAGES = 512
# A language is a candidate for each script that has at least this share of its words.
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.1

# Scores are fixed-point integers (1/16 nat), so that sums and ties do not depend on rounding.
_UNITS_PER_NAT = 16
# Cap each word's penalty against a language, so that a name or loanword does not start a new span.
_MAX_WORD_SCORE_GAP = 12 * _UNITS_PER_NAT

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:long, end:long, lang:string>>"


class LanguageModel(NamedTuple):
    """Per-language feature log probabilities and the scripts each language is written in."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


class _TextFeatures(NamedTuple):
    """Tokenized texts, with a script and hashed feature per word and a trigram hash per letter."""

    text_starts: np.ndarray
    words: WordSpans
    scripts: np.ndarray
    word_features: np.ndarray
    trigram_features: np.ndarray


def train_language_model(
    labelled: DataFrame, texts_per_language: int = 3000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to about ``texts_per_language`` per language.

    Rows with a null in either column are ignored, and duplicate texts count once. Without training
    data, the model has no languages.
    """
    require_positive("texts_per_language", texts_per_language)
    examples = labelled.select("lang", "text").dropna()
    # Sampling is by text hash, so duplicates are selected together and must count once.
    distinct_count = count_distinct(xxhash64("text"))
    sizes = (
        examples.groupBy("lang")
        .agg(distinct_count)
        .orderBy("lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(sizes) > _MAX_LANGUAGES:
        raise ParameterError(f"a model holds at most {_MAX_LANGUAGES} languages")
    languages = [lang for lang, _ in sizes]
    counts = np.zeros((len(sizes), _NUM_FEATURES + _OTHER_SCRIPT + 1), np.float32)
    if sizes:
        lang_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
        fraction = lit([texts_per_language / size for _, size in sizes])[lang_idx]
        sample = examples.filter(deterministic_uniform("text") < fraction).select(
            lang_idx.alias("language"), "text"
        )
        totals = (
            sample.distinct()
            .mapInArrow(_count_features, "language long, feature long, uses long")
            .groupBy("language", "feature")
            .agg(F.sum("uses"))
        )
        language, feature, frequency = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        counts[language, feature] = frequency

    trained_ids = np.flatnonzero(counts.any(axis=1))
    features = counts[trained_ids, :_NUM_FEATURES]
    scripts = counts[trained_ids, _NUM_FEATURES:]
    totals = features.sum(axis=1, keepdims=True)
    # Unseen features get the same probability in every language, regardless of training set size.
    probabilities = features / totals + _SMOOTHING / totals.max(initial=1)
    return LanguageModel(
        [languages[i] for i in trained_ids],
        np.rint(np.log(probabilities) * _UNITS_PER_NAT).astype(np.int16),
        scripts >= _MIN_SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 30.0
) -> DataFrame:
    """Add each text's ``spans``, its primary language ``lang_pred``, and a ``score`` from 0 to 1.

    Span offsets are in code points, end-exclusive. ``switch_penalty`` is in nats. The primary
    language has the most letters, with ties broken alphabetically. The score is its share of the
    letters, with each span weighted by its label's confidence. Letters in a script that no known
    language uses count toward no language, so a text of only such letters scores 0. An accent or
    vowel sign that follows a letter counts as a letter.

    Each row is classified independently and in full, regardless of its id. A text that is null or
    has no letters gets ``und``, score 0 and no spans, as do all texts if the model has no languages.
    """
    predict = partial(
        _predict_languages,
        model,
        _build_script_table(),
        round(switch_penalty * _UNITS_PER_NAT),
    )
    return with_computed_columns(docs, predict, _PREDICTION_SCHEMA)


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with 0 for all but letters and marks."""
    table = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table *= np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    table[
        [
            code
            for code in range(_MARKS_END)
            if unicodedata.category(chr(code))[0] == "M"
        ]
    ] = _MARK
    # Lookups beyond the last letter are clipped to the 0 that follows it.
    return table[: np.flatnonzero(table)[-1] + 2]


def _resolve_mark_scripts(scripts: np.ndarray, bounds: np.ndarray) -> None:
    """Assign each run of marks the script of the preceding character in its text, or 0 if none."""
    marks = np.flatnonzero(scripts == _MARK)
    text_ids = np.searchsorted(bounds, marks, "right") - 1
    is_run_start = changes(marks - np.arange(len(marks)), text_ids)
    run_starts = marks[is_run_start][np.cumsum(is_run_start) - 1]
    scripts[marks] = np.where(run_starts > bounds[text_ids], scripts[run_starts - 1], 0)


def _read(column: pa.Array, script_table: np.ndarray) -> _TextFeatures:
    texts = pc.utf8_lower(pc.fill_null(column, "")).to_pylist()
    bounds = counts_to_offsets(np.fromiter(map(len, texts), np.int64))
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    scripts = script_table.take(code_points, mode="clip")
    _resolve_mark_scripts(scripts, bounds)
    words = find_words(scripts, bounds)

    is_letter = scripts > 0
    trigrams = hash_windows(np.pad(code_points * is_letter, 1), 3) * is_letter
    trigrams ^= trigrams >> 15
    trigrams *= 0x85EBCA6B
    word_hashes = np.add.reduceat(trigrams, words.starts, dtype=np.uint32)
    shift = 32 - _FEATURE_BITS
    features = (trigrams[is_letter] >> shift).astype(np.intp)
    return _TextFeatures(
        bounds[:-1], words, scripts[words.starts], word_hashes >> shift, features
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    script_table = _build_script_table()
    totals = defaultdict(int)
    for chunk in iter_chunks(batches):
        for language in chunk["language"].unique():
            features = _read(
                chunk["text"].filter(pc.equal(chunk["language"], language)),
                script_table,
            )
            script_features = features.scripts.astype(np.intp) + _NUM_FEATURES
            observed = np.concatenate(
                [features.trigram_features, features.word_features, script_features]
            )
            totals[language.as_py()] += np.bincount(
                observed, minlength=_NUM_FEATURES + _OTHER_SCRIPT + 1
            )
    for language, counts in totals.items():
        observed = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(observed), language),
                "feature": observed,
                "uses": counts[observed],
            }
        )


def _score_words(
    model: LanguageModel, features: _TextFeatures, penalty: int
) -> np.ndarray:
    """Score each word in each language, relative to the word's best candidate language."""
    word_offsets = counts_to_offsets(features.words.ends - features.words.starts)[:-1]
    candidates = model.scripts.take(features.scripts, 1)
    scores = np.zeros(candidates.shape, np.int32)
    for language in np.flatnonzero(candidates.any(axis=1)):
        weights = model.weights[language].astype(np.int32)
        scores[language] = np.add.reduceat(
            weights.take(features.trigram_features), word_offsets
        )
        scores[language] += weights.take(features.word_features)
    scores -= np.where(candidates, scores, scores.min(initial=0)).max(axis=0)
    # A script mismatch costs more than switching away and back. Unknown scripts incur no penalty.
    mismatch_scores = candidates.any(axis=0) * np.int32(
        -2 * penalty - _MAX_WORD_SCORE_GAP
    )
    return np.where(candidates, scores.clip(min=-_MAX_WORD_SCORE_GAP), mismatch_scores)


def _predict_languages(
    model: LanguageModel, script_table: np.ndarray, penalty: int, column: pa.Array
) -> list[pa.Array]:
    if not model.languages:
        column = pa.nulls(len(column), pa.string())
        model = LanguageModel([UNDETERMINED], model.weights, np.zeros((1, 1), bool))
    features = _read(column, script_table)
    words = features.words
    text_ids = np.arange(len(column))
    has_words = np.diff(words.bounds) > 0
    scores = _score_words(model, features, penalty)
    first_words, labels = best_spans(scores, words.bounds[:-1][has_words], penalty)

    span_scores = (
        np.add.reduceat(scores, first_words, axis=1, dtype=np.int64) / _UNITS_PER_NAT
    )
    label_scores = span_scores[labels, np.arange(len(labels))]
    confidence = 1 / np.exp(span_scores - label_scores).sum(axis=0)

    span_text_ids = np.searchsorted(words.bounds, first_words, "right") - 1
    lengths = words.ends - words.starts
    known_letters = np.add.reduceat(
        lengths * model.scripts.any(axis=0)[features.scripts], first_words
    )
    letter_counts, weighted_counts = np.zeros((2, len(column), len(model.languages)))
    np.add.at(letter_counts, (span_text_ids, labels), known_letters)
    np.add.at(weighted_counts, (span_text_ids, labels), known_letters * confidence)
    primary_labels = letter_counts.argmax(axis=1)
    total_letters = np.diff(counts_to_offsets(lengths)[words.bounds])

    names = pa.array([*model.languages, UNDETERMINED])
    last_words = np.append(first_words, len(lengths))[1:] - 1
    spans = to_struct_array(
        start=words.starts[first_words] - features.text_starts[span_text_ids],
        end=words.ends[last_words] - features.text_starts[span_text_ids],
        lang=names.take(labels),
    )
    return [
        names.take(np.where(has_words, primary_labels, len(model.languages))),
        pa.array(weighted_counts[text_ids, primary_labels] / total_letters.clip(min=1)),
        to_list_array(np.searchsorted(first_words, words.bounds), spans),
    ]
