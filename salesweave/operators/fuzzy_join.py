"""Fuzzy join that finds all text pairs within edit distance 2, without a cross join.

Each reference text is split into five segments. Two edits affect at most two of them, so a matching
text contains the other three unchanged, shifted by a small, bounded offset. Each choice of two
segments to omit gives a signature, which serves as a blocking key: only texts that share a
signature are compared.

Texts that differ only in the omitted part, such as one product under thousands of brands, share a
signature and make it a hot key. For those, the same step is applied recursively to the omitted
part, which is less than half as long each time. No candidates are capped and no matches are missed,
while few non-matching pairs are compared.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    when,
    xxhash64,
)

from salesweave.operators.aggregates import union_all
from salesweave.operators.joins import lookup_join, selective_join
from salesweave.sources.scratch import stage

MAX_EDITS = 2
_NUM_SEGMENTS = 5

# A split omits segments i and j, whose lengths the edits changed by delta_i and delta_j.
# For adjacent segments, only the sum of the deltas matters.
_LENGTH_DELTAS = range(-MAX_EDITS, MAX_EDITS + 1)
_REFERENCE_SPLITS = [(i, j, 0, 0) for i, j in combinations(range(_NUM_SEGMENTS), 2)]
_PROBE_SPLITS = [
    (i, j, delta_i, delta_j)
    for i, j in combinations(range(_NUM_SEGMENTS), 2)
    for delta_i, delta_j in product(_LENGTH_DELTAS, _LENGTH_DELTAS)
    if abs(delta_i) + abs(delta_j) <= MAX_EDITS and (j > i + 1 or delta_i == 0)
]


def edit_distance_join(
    probes: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    skew_threshold: int = 64,
) -> DataFrame:
    """Join each probe to every reference row whose ``match`` is within two edits of its ``text``.

    Both inputs must be deduplicated and share no columns other than the equi-join ``keys``.
    ``distance`` counts inserted, deleted and substituted code points. A signature with more than
    ``skew_threshold`` reference texts is split further; this affects only performance.
    """
    columns = [*probes.columns, *reference.drop(*keys).columns]
    signature = xxhash64(lit(0), *keys)
    probes = probes.withColumns({"signature": signature, "rest": col("text")})
    reference = reference.withColumns({"signature": signature, "rest": col("match")})

    candidates = []
    while True:
        reference = stage(_generate_signatures(reference, _REFERENCE_SPLITS))
        probes = _generate_signatures(probes, _PROBE_SPLITS)
        splittable = reference.filter(length("rest") > MAX_EDITS)
        hot_keys = (
            splittable.groupBy("signature")
            .count()
            .filter(col("count") > skew_threshold)
            .drop("count")
        )
        if hot_keys.isEmpty():
            candidates.append(_join_on_signature(probes, reference, keys))
            break
        hot_keys = stage(hot_keys)
        candidates.append(
            _join_on_signature(
                probes, lookup_join(reference, hot_keys, ["signature"], "anti"), keys
            )
        )
        reference = lookup_join(reference, hot_keys, ["signature"], "semi")
        probes = stage(
            selective_join(probes, hot_keys, ["signature"], "semi").distinct()
        )

    distance = levenshtein("text", "match", MAX_EDITS)
    scored_pairs = union_all(candidates).select(*columns, distance.alias("distance"))
    return scored_pairs.filter(col("distance") >= 0).distinct()


def _join_on_signature(
    probes: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return selective_join(
        probes.drop("rest"), reference.drop("rest"), ["signature", *keys]
    )


def _generate_signatures(
    texts: DataFrame, splits: Sequence[tuple[int, int, int, int]]
) -> DataFrame:
    """Emit a row per text and split: ``signature`` hashes kept segments, ``rest`` holds others."""
    splits_sql = ", ".join(
        f"struct({i}, {j}, {delta_i}, {delta_i + delta_j})"
        for i, j, delta_i, delta_j in splits
    )
    rest, i, j, shift, length_delta = map(col, ("rest", "i", "j", "shift", "growth"))
    ref_length = col("known_length")

    def segment_start(segment):
        return (segment * ref_length / _NUM_SEGMENTS).cast("int")

    def slice_rest(start, end):
        return substring(rest, start + 1, end - start)

    # Segment boundaries come from the reference text, which is ``length_delta`` characters shorter.
    head_end = segment_start(i)
    tail_start = segment_start(j + 1) + length_delta
    middle_start = when(j > i + 1, segment_start(i + 1) + shift).otherwise(head_end)
    middle_end = when(j > i + 1, segment_start(j) + shift).otherwise(head_end)
    a, b, c, d = map(col, "abcd")
    signature = xxhash64(
        "signature",
        ref_length,
        i,
        j,
        substring(rest, 1, a),
        slice_rest(b, c),
        slice_rest(d, ref_length + length_delta),
    )
    return (
        texts.withColumn("length", length(rest))
        .select(
            "*", inline(expr(f"array({splits_sql})")).alias("i", "j", "shift", "growth")
        )
        .withColumn("known_length", col("length") - length_delta)
        .withColumns(
            {"a": head_end, "b": middle_start, "c": middle_end, "d": tail_start}
        )
        .filter((ref_length >= 0) & (a <= b) & (c <= d))
        .withColumns(
            {"signature": signature, "rest": concat(slice_rest(a, b), slice_rest(c, d))}
        )
        .select(*texts.columns)
    )
