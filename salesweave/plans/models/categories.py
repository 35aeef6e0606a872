"""Train a category classifier on product names and predict categories for unmapped products.

The model is multinomial naive Bayes over a name's words. It is stored as two tables and applied
with joins, so neither the vocabulary nor the label set has to fit on one machine.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    log,
    regexp_extract_all,
    row_number,
    size,
    struct,
    when,
)

from salesweave.functions.product_names import normalize_product_name
from salesweave.operators.concurrency import repartition_if_few_files
from salesweave.operators.joins import lookup_join
from salesweave.plans.silver.unify import get_silver_rows
from salesweave.schema import UNMAPPED_CATEGORY
from salesweave.sources.scratch import stage

_SMOOTHING = 0.5
_HOLDOUT_MODULUS = 5


class CategoryModel(NamedTuple):
    """Log-space weights: each category's ``prior`` and per-term ``cost``, and term ``evidence``."""

    categories: DataFrame
    terms: DataFrame


def build_labeled_names(sales: DataFrame) -> DataFrame:
    """Label each product name with its most frequent mapped category and assign its ``split``.

    Unlabeled names go to ``predict``. Labeled names whose length is divisible by five are held
    out as ``test``, which keeps case variants of a name in the same split.
    """
    category = when(~col("category").isin("", UNMAPPED_CATEGORY), col("category"))
    category_counts = (
        sales.filter(col("product_name") != "")
        .groupBy("product_name", category.alias("category"))
        .count()
    )
    known_category = _best("count", col("category"))
    is_holdout = length("product_name") % _HOLDOUT_MODULUS == 0
    split = (
        when(known_category.isNull(), "predict")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return category_counts.groupBy("product_name").agg(
        known_category.alias("known_category"), split.alias("split")
    )


def train(examples: DataFrame) -> CategoryModel:
    """Fit the model on rows with a normalized name (``text``) and a ``category`` label."""
    with_terms = examples.withColumn("terms", _extract_terms())
    term_counts = (
        with_terms.select("category", explode("terms").alias("term"))
        .groupBy("category", "term")
        .count()
    )
    evidence = _fixed_point_log(1 + col("count") / _SMOOTHING).alias("evidence")
    # Flag one row per term so that terms can be counted without a distinct count.
    is_first = row_number().over(Window.partitionBy("term").orderBy("category")) == 1
    terms = stage(
        term_counts.select("term", "category", evidence, is_first.alias("is_first"))
    )

    vocab_size = terms.agg(count_if("is_first") + 1).scalar()
    category_sizes = with_terms.groupBy("category").agg(
        count("*").alias("names"), F.sum(size("terms")).alias("uses")
    )
    cost = _fixed_point_log((col("uses") + vocab_size * _SMOOTHING) / _SMOOTHING)
    return CategoryModel(
        stage(
            category_sizes.select(
                "category",
                _fixed_point_log(col("names")).alias("prior"),
                cost.alias("cost"),
            )
        ),
        terms,
    )


def predict(names: DataFrame, model: CategoryModel) -> DataFrame:
    """Add ``predicted_category`` to rows with a unique ``product_name`` and normalized ``text``.

    Names with no in-vocabulary terms fall back to the most common category.
    """
    terms = names.select("product_name", explode(_extract_terms()).alias("term"))
    category_evidence = (
        lookup_join(terms, model.terms, ["term"], "inner")
        .groupBy("product_name", "category")
        .agg(
            F.sum("evidence").alias("evidence"),
            count_if("is_first").alias("first_terms"),
        )
    )
    with_term_counts = category_evidence.withColumn(
        "known_terms", F.sum("first_terms").over(Window.partitionBy("product_name"))
    )
    score = col("prior") + col("evidence") - col("known_terms") * col("cost")
    scored = lookup_join(with_term_counts, model.categories, ["category"]).withColumn(
        "score", score
    )
    best_categories = scored.groupBy("product_name").agg(
        _best("score", col("category")).alias("best")
    )

    most_common = model.categories.agg(_best("prior", col("category"))).scalar()
    predicted = coalesce("best", most_common).alias("predicted_category")
    return names.join(best_categories, "product_name", "left").select(
        *names.columns, predicted
    )


def predict_unmapped_categories(sales: DataFrame) -> DataFrame:
    """Fit on the train split and return every name's known category, split and prediction."""
    normalized = build_labeled_names(sales).withColumn(
        "text", normalize_product_name(col("product_name"))
    )
    names = repartition_if_few_files(stage(normalized), "product_name")
    examples = names.filter(col("split") == "train").select(
        "text", col("known_category").alias("category")
    )
    return predict(names, train(examples)).drop("text")


def _extract_terms() -> Column:
    """Tokenize ``text`` into distinct words, ignoring digits since they only mark pack sizes."""
    return array_distinct(regexp_extract_all("text", lit(r"[\p{L}\p{M}]++"), 0))


def _fixed_point_log(ratio: Column) -> Column:
    """Return the logarithm in integer millionths, so that sums do not depend on row order."""
    return F.round(log(ratio) * 1_000_000).cast("long")


def _best(score_col: str, label: Column) -> Column:
    """Return the non-null label with the highest score, breaking ties by the lowest label."""
    return F.min(
        when(label.isNotNull(), struct(-col(score_col), label.alias("label")))
    )["label"]


def run_predict_unmapped_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product name sold by either company."""
    return predict_unmapped_categories(get_silver_rows(spark, data_dir))
