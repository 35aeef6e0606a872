"""Spark helpers shared by the operators: hash keys, sampling, materialization and batching."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    md5,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from salesweave.llm.arrays import slice_by_weight
from salesweave.sources.scratch import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Caps the Bloom filter at about a million 64-bit words.
_BLOOM_WORD_BITS = 20

# Arrays built from this much text fit in the CPU cache.
_CHUNK_BYTES = 512 * 1024

# Parquet options for rows that each hold a large, already compact value.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def sort_corpus(docs: DataFrame) -> DataFrame:
    """Sort ids and texts by ascending id, nulls last, and add the partition id as ``part``.

    Ties are broken by the CRC-32 of the text, then by the text itself. Null texts become empty
    strings.
    """
    df = select_id_and_text(docs).fillna({"text": ""})
    sort_keys = [asc_nulls_last("doc_id"), crc32("text")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    return sorted_df.withColumn("part", spark_partition_id())


def text_digest() -> Column:
    """Return a 128-bit hash of the ``text`` column, treating null as empty."""
    return unhex(md5(coalesce("text", lit(""))))


def hash_key(*columns: Column | str) -> Column:
    """Return a null-safe 128-bit hash of ``columns``."""
    fields = [
        (col(column) if isinstance(column, str) else column).alias(str(index))
        for index, column in enumerate(columns)
    ]
    return unhex(md5(to_json(struct(*fields))))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom number strictly between 0 and 1 that depends only on ``columns``."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``keys``, so the result is reproducible."""
    sample_key = deterministic_uniform(*keys)
    return (
        df.filter(sample_key < 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly stops Spark from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Stage ``df`` in the shared scratch folder and delete the shuffle files used to compute it."""
    with freeing_shuffle_files(df.sparkSession):
        return stage(df, **options)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows of ``df`` whose ``keys`` are not in ``keys_df``, without shuffling ``df``.

    Use this before a selective join. The Bloom filter has a fixed size, which bounds the broadcast.
    False positives increase with the number of keys, but there are no false negatives.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS).alias("sieve_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("sieve_bits"))
    joined_df = df.select("*", word_index).join(broadcast(bloom_df), "sieve_word")
    return joined_df.filter(col("sieve_bits").bitwiseAND(bit_mask) != 0).drop(
        *bloom_df.columns
    )


def join_results(
    docs: DataFrame, join_key: Column, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``docs`` on ``join_key`` to ``results``, whose ``key`` column must be unique."""
    result_columns = [name for name in results.columns if name != "key"]
    packed_df = docs.select(join_key.alias("key"), struct("*").alias("row"))
    joined_df = packed_df.join(results, "key", how)
    doc_columns = docs.drop(*result_columns).columns
    return joined_df.select(
        *(col("row")[name].alias(name) for name in doc_columns), *result_columns
    )


def filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows that satisfy ``condition`` on the columns added by ``annotate``.

    ``annotate`` receives ``doc_id`` and ``text``. Other columns are packed into a struct to avoid
    name collisions.
    """
    passthrough = struct("*").withField("text", lit(""))
    filtered_df = annotate(
        docs.select("doc_id", "text", passthrough.alias("document"))
    ).filter(condition)
    original_row = col("document").withField("text", col("text"))
    return filtered_df.select(original_row.alias("document")).select("document.*")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches with at most ``max_bytes`` of text. An oversized text gets its own batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for row_slice in slice_by_weight(sizes + 1, max_bytes):
            yield batch[row_slice]


def with_computed_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Sequence[pa.Array]], columns_ddl: str
) -> DataFrame:
    """Add the columns in ``columns_ddl`` by running ``compute`` per text chunk, with no shuffle."""
    computed_schema = StructType.fromDDL(columns_ddl)
    base_df = docs.drop(*computed_schema.fieldNames())
    schema = StructType([*base_df.schema, *computed_schema])
    output_names = schema.fieldNames()
    text_index = base_df.columns.index("text")
    # Use placeholder names, as Spark would parse a dot in a column name as nested field access.
    safe_names = [
        "text" if i == text_index else f"column_{i}"
        for i in range(len(base_df.columns))
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                [*chunk.columns, *compute(chunk["text"])], output_names
            )

    return base_df.toDF(*safe_names).mapInArrow(append_columns, schema)
