"""Detect secrets in text with regexes and a randomness score. The scan runs entirely in the JVM.

Three regexes match well-known formats. Any other long run of token characters is scored by two
character-level Markov chains, trained on random strings and on ordinary identifiers, and is
flagged as a secret if it is much more likely under the first.
"""

import json
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    from_json,
    get,
    greatest,
    initcap,
    length,
    lit,
    log2,
    lower,
    nvl,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from salesweave.errors import require_positive
from salesweave.llm.corpus import bounded_sample, select_id_and_text

# Credential assignments, access key ids and long hexadecimal strings.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM_KIND = "random"
_MIN_VALUE_LENGTH = 6

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"
_ASCII_SIZE = 128
# Smoothing: the probability mass each chain spreads uniformly to cover unseen transitions.
_UNSEEN_SHARE = 0.02


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios (secret vs. ordinary) for each transition between ASCII codes."""

    log_ratios: np.ndarray

    def score(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio, in nats per transition."""
        lookup = from_json(
            lit(json.dumps(self.log_ratios.ravel().tolist())), "array<double>"
        )

        def mean_log_ratio(codes: Column) -> Column:
            n_transitions = size(codes) - 1
            ratios = transform(
                F.slice(codes, 2, n_transitions),
                lambda code, i: lookup[codes[i] * _ASCII_SIZE + code],
            )
            return try_divide(
                aggregate(ratios, lit(0.0), lambda acc, x: acc + x), n_transitions
            )

        return _let(
            transform(split(token, ""), lambda char: F.ascii(char)), mean_log_ratio
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to the ``sample`` column, using ``is_random`` as the label.

    Rows with a null are ignored. Only character bigram counts are collected to the driver. If
    either class has no samples, the model is neutral and detects nothing.
    """
    bigrams = regexp_extract_all("sample", lit(f"(?=({_TOKEN_CHARACTER}{{2}}))"))
    labelled_df = samples.filter(col("is_random").isNotNull())
    bigrams_df = labelled_df.select("is_random", explode(bigrams).alias("pair"))
    counts = np.zeros((2, _ASCII_SIZE, _ASCII_SIZE))
    for is_random, (prev_char, next_char), count in (
        bigrams_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[int(is_random), ord(prev_char), ord(next_char)] = count
    if not counts.any(axis=(1, 2)).all():
        return RandomnessModel(np.zeros((_ASCII_SIZE, _ASCII_SIZE)))

    uniform_prob = 1 / len(_ALPHABET)
    probs = (counts + uniform_prob) / (counts.sum(axis=2, keepdims=True) + 1)
    ordinary_logp, random_logp = np.log(
        (1 - _UNSEEN_SHARE) * probs + _UNSEEN_SHARE * uniform_prob
    )
    return RandomnessModel((random_logp - ordinary_logp).round(3))


def generate_training_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic training samples from up to ``max_documents`` unlabelled documents.

    Each phrase of up to three plain words yields an identifier in a common naming style and a
    random string, which is the phrase's digest in a common encoding.
    """
    sampled_docs = bounded_sample(
        select_id_and_text(docs), max_documents, "doc_id", "text"
    )
    phrase_pattern = r"\b[A-Za-z][a-z]{0,19}\b(?: [a-z]{1,20}\b){0,2}"
    phrases = sampled_docs.select(
        explode(regexp_extract_all("text", lit(phrase_pattern), 0))
    )
    phrase = col("col")
    phrase_hash = pmod(xxhash64(phrase), lit(10**9))

    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    identifiers = [
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        join_words(initcap(phrase), ""),
        join_words(upper(phrase), "_"),
        concat_ws("_", join_words(phrase, "_"), phrase_hash),
    ]
    digest = sha1(phrase)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    encodings = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    ordinary_sample, random_sample = (
        array(*styles)[(phrase_hash % len(styles)).cast("int")]
        for styles in (identifiers, encodings)
    )
    labelled_samples = stack(
        lit(2), ordinary_sample, lit(False), random_sample, lit(True)
    )
    return phrases.select(labelled_samples.alias("sample", "is_random"))


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    shortest: int = 20,
    score_threshold: float = 0.5,
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and ``end`` in the text.

    Offsets are in code points, and ``end`` is exclusive. Findings are sorted by start, then by kind
    in ``PATTERNS`` order. Each pattern yields its leftmost non-overlapping matches; an assignment
    is reported, including its name, if the value has at least six characters. A ``random`` finding
    is a run of at least ``shortest`` token characters that scores above ``score_threshold`` and is
    not contained in a pattern match.

    Rows are scanned independently, regardless of id. Null or empty text has no findings.
    """
    require_positive("shortest", shortest)
    text = coalesce("text", lit(""))

    def has_min_value_length(match: Column) -> Column:
        return length(regexp_extract(match, PATTERNS["assign"], 2)) >= _MIN_VALUE_LENGTH

    pattern_matches = concat(
        _find_matches(text, "assign", PATTERNS["assign"], has_min_value_length),
        _find_matches(text, "access", PATTERNS["access"]),
        _find_matches(text, "hex", PATTERNS["hex"]),
    )
    token_pattern = f"{_TOKEN_CHARACTER}{{{shortest},}}"
    random_matches = _find_matches(
        text,
        RANDOM_KIND,
        token_pattern,
        lambda token: model.score(token) > score_threshold,
    )
    findings = _let(
        sort_array(concat(pattern_matches, random_matches)), _drop_covered_findings
    )
    return docs.withColumn(
        "secrets", transform(findings, lambda span: span.dropFields("rank"))
    )


def _find_matches(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Find matches that pass ``predicate``, with offsets from cumulative match and gap lengths."""

    def build_finding(match: Column, end: Column) -> Column:
        span = struct(
            (end - length(match)).alias("start"),
            lit([*PATTERNS, RANDOM_KIND].index(kind)).alias("rank"),
            end.alias("end"),
            lit(kind).alias("kind"),
        )
        return when(predicate(match), span) if predicate else span

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        findings = zip_with(
            matches, _prefix_scan(lengths, lambda a, b: a + b), build_finding
        )
        return when(size(matches) > 0, array_compact(findings)).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _drop_covered_findings(findings: Column) -> Column:
    """Drop ``random`` findings that are fully contained in a pattern match."""
    ends = transform(
        findings, lambda span: when(span.kind != RANDOM_KIND, span.end).otherwise(0)
    )
    return _let(
        _prefix_scan(ends, greatest),
        lambda max_ends: F.filter(
            findings,
            lambda span, i: (span.kind != RANDOM_KIND) | (span.end > max_ends[i]),
        ),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride avoids quadratic work."""

    def scan_step(values: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            values,
            lambda value, i: combine(value, nvl(get(values, i - stride), lit(0))),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        )

    return _let(numbers, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]
