"""Five-stage pipeline that converts raw documents into a token store.

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from salesweave.llm.corpus import filter_documents
from salesweave.llm.decontamination import drop_contaminated
from salesweave.llm.jaccard_join import drop_near_duplicates
from salesweave.llm.language_id import identify_languages, train_language_model
from salesweave.llm.mixing import apply_mix
from salesweave.llm.queries import (
    load_benchmark_items,
    held_out,
    plan_standard_mix,
    store_tokens,
)
from salesweave.llm.token_store import require_no_store
from salesweave.session import build_session
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import staging_scope
from salesweave.sources.tables import read_table

# Low enough to accept text mixing two or three known languages. Text with no letters scores 0.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language. Without training labels, all are dropped."""
    model = train_language_model(docs.filter(~held_out()))
    identify = partial(identify_languages, model=model)
    return filter_documents(docs, identify, col("score") >= MIN_LANGUAGE_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, load_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return apply_mix(docs, plan_standard_mix(docs))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the token store and return each stored document's location and checksum."""
    return store_tokens(docs, Lake(spark, store_dir))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", drop_test_items),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to the lake as a Parquet table named after the stage, and the
    token store is written to its ``token_store`` directory. If ``lake_dir`` is omitted, a new lake
    is created in the shared directory. An interrupted run can be restarted, but a completed store
    is never overwritten.
    """
    lake = Lake(spark, lake_dir)
    docs = read_table(spark, sf_dir, "documents")
    store = Lake(spark, lake.path("token_store"))
    require_no_store(store)
    stage_kwargs = {"token_ids": {"store_dir": store.root}}
    for name, stage_fn in STAGES:
        with staging_scope():
            docs = lake.write(
                name, stage_fn(spark, docs, sf_dir, **stage_kwargs.get(name, {}))
            )
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a store of token ids."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "lake", help="the folder for each stage's table and the token store"
    )
    options = parser.parse_args()
    stored_df = run(build_session(), options.data, options.lake)
    stored_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
