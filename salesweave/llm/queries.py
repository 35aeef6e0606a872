"""Queries that run each operator on a full table in a data directory and summarise each row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    lit,
    sequence,
    sha2,
    size,
    transform,
)

from salesweave.errors import ParameterError
from salesweave.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    mixing,
    resharding,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    token_store,
)
from salesweave.llm.corpus import select_id_and_text
from salesweave.operators.concurrency import repartition_if_few_files
from salesweave.sources.lake import Lake
from salesweave.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split, which must not be used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items in a data directory as questions and answers."""
    return decontamination.split_questions_and_answers(
        read_table(spark, data_dir, "benchmark")
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with source weights cycling through 5, 2, 1, a 150% budget and up to two copies."""
    doc_sizes = mixing.measure_documents(docs)
    weights = mixing.cycle_weights(doc_sizes, (5, 2, 1))
    return mixing.plan_mix(doc_sizes, weights, share=1.5, most_copies=2)


def store_tokens(
    docs: DataFrame, lake: Lake, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ParameterError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    token_store.write_tokens(
        docs, lake, os.path.join(resolved_dir, TOKENIZER_FILE), END_ID
    )
    tokens_df = token_store.read_tokens(lake)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of regex matches."""
    samples = secret_scan.generate_training_samples(
        read_table(spark, data_dir, "documents")
    )
    model = secret_scan.train_randomness_model(samples)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return secret_scan.scan_secrets(_load_texts(spark, data_dir), model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(secret_scan.RANDOM_KIND)).cast("long").alias("n_random"),
    )


def run_resharding(
    spark: SparkSession, data_dir: str, n_shards: int = 40, lake_dir: str | None = None
) -> DataFrame:
    """Rebalance the table's files into equal shards and return each document's shard and slot."""
    old_layout = resharding.files_as_shards(read_table(spark, data_dir, "documents"))
    new_layout, _ = resharding.reshard(
        old_layout, [1] * n_shards, Lake(spark, lake_dir)
    )
    return resharding.read_shards(spark, new_layout).select(
        "doc_id",
        resharding.document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language with a model trained without the holdout split."""
    train_df = read_table(spark, data_dir, "documents").filter(~held_out())
    model = language_id.train_language_model(train_df)
    return language_id.identify_languages(_load_texts(spark, data_dir), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("spans").cast("long").alias("n_spans"),
    )


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's counts and output hash."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it links to."""
    return jaccard_join.similarity_classes(
        read_table(spark, data_dir, "documents")
    ).drop("digest")


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item ids and maximum match scores."""
    leaks_df = decontamination.find_leaks(
        _load_texts(spark, data_dir), load_benchmark_items(spark, data_dir)
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = plan_standard_mix(read_table(spark, data_dir, "documents"))
    exploded_df = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    n_sampled = (col("size") * col("copies")).alias("taken")
    return exploded_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "rate", "copies"
    )


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's counts and output hash."""
    deduped_df = substring_dedup.remove_repeated_words(
        read_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def run_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component within its label, at cosine similarity >= 0.93."""
    return embedding_dedup.embedding_components(
        read_table(spark, data_dir, "embeddings")
    )


def run_token_store(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a token store and return each document's global token offset, count and checksum."""
    return store_tokens(read_table(spark, data_dir, "documents"), Lake(spark, lake_dir))


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(
        select_id_and_text(read_table(spark, data_dir, "documents")), "doc_id"
    )
