"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), entirely in the JVM.

Sampling rates minimize the relative entropy to one copy per document, subject to meeting each
source's target word count and keeping selected corpus features balanced. The solution is an
exponential tilt, ``min(cap, exp(level + dot(tilt, features)))``, with one level (intercept) per
source. Newton's method solves the convex dual for the levels and the tilt. The levels are
eliminated from each step inside Spark, so there can be as many sources as documents.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    concat,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from salesweave.errors import require_positive
from salesweave.llm.corpus import join_results, hash_key, deterministic_uniform
from salesweave.operators.joins import join_on, lookup_join, measure_size_bytes
from salesweave.operators.ordered_groups import with_position, with_running_sums
from salesweave.sources.scratch import stage

logger = logging.getLogger(__name__)

# A small L2 penalty keeps the tilt finite when the targets make feature balance infeasible.
_RIDGE = 1e-3
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 40


class _DualState(NamedTuple):
    """One evaluation of the dual: per-source aggregates, tilt, objective value and Newton step."""

    sources: DataFrame
    tilt: np.ndarray
    value: float
    tilt_step: np.ndarray
    decrement: float


def measure_documents(docs: DataFrame, features: Sequence[Column] = ()) -> DataFrame:
    """Stage one row per distinct document, with its ``size`` in words and its ``features``.

    The log of the size is always a feature, so that a mix preserves the corpus's document lengths.
    Null texts have no words and null features default to 0. Rows with the same id, source and text
    are deduplicated into one document, with their count in ``rows``.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
    feature_array = array(*(coalesce(col.cast("double"), lit(0.0)) for col in features))
    doc_stats = docs.select(
        _document_key().alias("key"),
        "doc_id",
        "source",
        word_count.cast("long").alias("size"),
        feature_array.cast("array<double>").alias("chosen"),
    )
    grouped = doc_stats.groupBy("key", "doc_id", "source", "size").agg(
        F.count("*").alias("rows"),
        concat(array(log1p("size")), F.min("chosen")).alias("features"),
    )
    return stage(grouped)


def cycle_weights(doc_stats: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    ranked = with_position(
        doc_stats.select("source").distinct(), [asc_nulls_last("source")]
    )
    idx = ((F.col("position") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[idx].alias("weight")
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's ``source_size``, ``target``, ``rate`` and integer ``copies``.

    A budget of ``share`` times the corpus word count is split across sources by ``weight``. Each
    target is capped at ``most_copies`` times the source size, and the excess is redistributed by
    weight. Null is a regular source, and sources without a positive weight get no copies. Rates are
    rounded down or up so that each source ends within half a document of its target. Documents
    without words get no copies, and duplicate rows each get the same number. The plan is
    deterministic for a given input and ``seed``. Empty input produces an empty plan.
    """
    require_positive("share", share)
    require_positive("most_copies", most_copies)
    documents = doc_stats.withColumn("mass", F.col("size") * F.col("rows"))
    total_words, means = _corpus_stats(documents)
    centred = array(*(F.col("features")[i] - mean for i, mean in enumerate(means)))
    documents = documents.withColumn("features", centred.cast("array<double>"))

    targets = _source_targets(documents, weights, share * total_words, most_copies)
    rates = _DualProblem(documents, targets, most_copies, total_words).solve(len(means))
    columns = [
        "key",
        "doc_id",
        "source",
        "rows",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    ]
    return _round_rates(stage(rates.drop("features")), seed).select(*columns)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in ``plan``."""
    packed = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    selected = join_results(
        packed,
        _document_key(),
        plan.filter(F.col("copies") > 0).select("key", "copies"),
    )
    return selected.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def _document_key() -> Column:
    return hash_key("doc_id", "source", xxhash64("text"))


def _corpus_stats(documents: DataFrame) -> tuple[int, list[float]]:
    """Return the total word count and the mean of each feature, weighted by word count."""
    values = documents.select("mass", posexplode("features").alias("feature", "value"))
    sums = values.groupBy("feature").agg(
        F.sum("mass"), F.sum(F.col("mass") * F.col("value"))
    )
    rows = sorted(sums.collect())
    return rows[0][1] if rows else 0, [
        weighted_sum / max(count, 1) for _, count, weighted_sum in rows
    ]


def _source_targets(
    documents: DataFrame, weights: DataFrame, budget: float, cap: int
) -> DataFrame:
    """Compute each source's ``target`` and whether it is ``free`` (neither capped nor excluded).

    This is water-filling: sources reach their cap in order of size divided by weight. Treating all
    sources before a given one as capped underestimates the words per unit of weight, except at the
    first uncapped source. The maximum of these estimates is therefore the exact value.
    """
    sizes = documents.groupBy("source").agg(F.sum("mass").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    capacity = F.col("source_size") * cap
    sources = stage(join_on(sizes, source_weights, ["source"], "left"))

    sort_keys = [try_divide("source_size", weight), "source"]
    sum_exprs = {"rooms": capacity, "weights": weight}
    running_sums = with_running_sums(sources.filter(weight > 0), sort_keys, sum_exprs)
    remaining_budget = budget - (F.col("rooms") - capacity)
    remaining_weight = F.col("weights_in_all") - F.col("weights") + weight
    words_per_weight = (
        running_sums.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = least(capacity.cast("double"), weight * words_per_weight)
    is_free = (target > 0) & (target < capacity)
    return sources.select(
        "source", "source_size", target.alias("target"), is_free.alias("free")
    )


class _DualProblem:
    """The dual of the balancing problem, which is convex in the levels and the tilt."""

    def __init__(
        self, documents: DataFrame, targets: DataFrame, cap: int, total_words: int
    ) -> None:
        self.documents = documents
        self.targets = targets
        self.cap = cap
        self.scale = max(total_words, 1)
        self.lookup_bytes = 2 * measure_size_bytes(targets)

    def solve(self, num_features: int) -> DataFrame:
        """Return the documents with their ``rate``, halving steps that do not decrease the dual."""
        base_level = when(
            F.col("free"), log(F.col("target") / F.col("source_size"))
        ).otherwise(0.0)
        initial = best = self._evaluate(
            self.targets.withColumn("level", base_level), np.zeros(num_features)
        )
        step_size = 1.0
        for _ in range(_MAX_ITERATIONS):
            if best.decrement <= _TOLERANCE * self.scale:
                return self._rated(best.sources, best.tilt)
            level_step = -(F.col("excess") + _dot("coupling", best.tilt_step)) / F.col(
                "stiffness"
            )
            updated = best.sources.withColumn(
                "level", F.col("level") + step_size * level_step
            )
            trial = self._evaluate(updated, best.tilt + step_size * best.tilt_step)
            best, step_size = (
                (trial, 1.0) if trial.value < best.value else (best, step_size / 2)
            )
        logger.warning(
            "the features would not balance, so each source gets one even rate"
        )
        return self._rated(initial.sources, initial.tilt)

    def _rated(self, sources: DataFrame, tilt: np.ndarray) -> DataFrame:
        levels = sources.select(*self.targets.columns, "level")
        joined = lookup_join(
            self.documents, levels, ["source"], "inner", self.lookup_bytes
        )
        tilted = least(exp("exponent"), lit(float(self.cap)))
        fixed = when(F.col("target") > 0, self.cap).otherwise(0)
        return joined.withColumn(
            "exponent", F.col("level") + _dot("features", tilt)
        ).withColumn(
            "rate",
            when(F.col("mass") == 0, 0.0).when(F.col("free"), tilted).otherwise(fixed),
        )

    def _evaluate(self, sources: DataFrame, tilt: np.ndarray) -> _DualState:
        """Evaluate the dual and its Newton step.

        Takes one pass over the documents, then one over the sources for the Schur complement.
        """
        dims = range(len(tilt))
        cells = [(row, column) for row in dims for column in dims]
        is_free = F.col("free")
        rate = F.col("rate")
        x = F.col("features")
        expected_words = F.col("mass") * rate
        curvature = when(is_free & (rate < self.cap), expected_words).otherwise(0.0)
        # Above the cap, the exponential is extended linearly along its tangent.
        above_cap = greatest(F.col("exponent") - math.log(self.cap), lit(0.0))
        conjugate = expected_words * when(is_free, 1 + above_cap).otherwise(
            F.col("exponent")
        )
        excess = when(is_free, F.sum(expected_words) - F.col("target")).otherwise(0.0)
        source_stats = stage(
            self._rated(sources, tilt)
            .groupBy(*self.targets.columns, "level")
            .agg(
                (F.sum(conjugate) - F.col("level") * F.col("target")).alias("value"),
                excess.alias("excess"),
                # The excess damps the step of a source whose documents are nearly all at the cap.
                (F.sum(curvature) + F.abs(excess) + _TOLERANCE).alias("stiffness"),
                _sum_each([curvature * x[i] for i in dims]).alias("coupling"),
                _sum_each([expected_words * x[i] for i in dims]).alias("gradient"),
                _sum_each(
                    [curvature * x[row] * x[column] for row, column in cells]
                ).alias("hessian"),
            )
        )

        coupling = F.col("coupling")
        level_curvature = F.col("stiffness")
        scaled_excess = F.col("excess") / level_curvature
        value, level_decrement, gradient, hessian = source_stats.agg(
            coalesce(F.sum("value"), lit(0.0)),
            coalesce(F.sum(scaled_excess * F.col("excess")), lit(0.0)),
            _sum_each(
                [F.col("gradient")[i] - coupling[i] * scaled_excess for i in dims]
            ),
            _sum_each(
                [
                    F.col("hessian")[i]
                    - coupling[row] * coupling[column] / level_curvature
                    for i, (row, column) in enumerate(cells)
                ]
            ),
        ).first()
        ridge = _RIDGE * self.scale * np.eye(len(tilt))
        gradient = gradient + ridge @ tilt
        step = -np.linalg.solve(np.reshape(hessian, ridge.shape) + ridge, gradient)
        value += tilt @ ridge @ tilt / 2
        return _DualState(
            source_stats, tilt, value, step, level_decrement - gradient @ step
        )


def _dot(array_col: str, weights: np.ndarray) -> Column:
    return sum(
        (F.col(array_col)[i] * float(weight) for i, weight in enumerate(weights)),
        lit(0.0),
    )


def _sum_each(terms: Sequence[Column]) -> Column:
    return array(*map(F.sum, terms)).cast("array<double>")


def _round_rates(rates: DataFrame, seed: int) -> DataFrame:
    """Round rates by Pareto order sampling (Rosén, 1997), limited by word count, not sample size.

    Documents are ranked by a random key that favours rates with a large fractional part. Each
    source assigns one extra copy per document in that order until its target is met.
    """
    # Floating-point sums differ in their last digits between runs.
    rate = F.round("rate", 6)
    base_copies = floor(rate)
    fraction = rate - base_copies
    draw = deterministic_uniform("key", lit(seed))
    sort_keys = [try_divide(draw * (1 - fraction), (1 - draw) * fraction), "key"]
    extra = when(fraction > 0, F.col("mass")).otherwise(0)
    sum_exprs = {"sure": F.col("mass") * base_copies, "extra": extra}
    ranked = with_running_sums(rates, sort_keys, sum_exprs, ["source"])
    round_up = (fraction > 0) & (
        F.col("sure_in_all") + F.col("extra") - extra / 2 <= F.col("target")
    )
    return ranked.withColumns(
        {"copies": (base_copies + round_up.cast("int")).cast("int"), "rate": rate}
    )
