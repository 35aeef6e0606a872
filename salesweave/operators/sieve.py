"""A size-bounded Bloom filter that avoids shuffling rows with no possible match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from salesweave.operators.ranking import Order, keep_first
from salesweave.sources.scratch import stage

# Caps the filter at 8 MB, giving a false positive rate of about 4% at eight million keys.
_MOST_WORDS = 2**20
_BITS_PER_KEY = 3


def bloom_filter_predicate(lookup_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every row whose ``keys`` are in ``lookup_df``, nulls included.

    Bloom filters produce false positives, increasingly so with more keys, so an exact check must
    follow. Keys must be strings or integers with the same types on both sides. ``lookup_df`` is
    read twice. Unlike a join, the predicate is pushed down to the scan, ahead of any cleaning.
    """
    digest = xxhash64(*keys)
    return _might_contain(lookup_df.select(digest.alias("digest")), digest)


def deduplicate_with_bloom_filter(
    rows: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Deduplicate like ``keep_first``, optimized for wide rows with few duplicate keys.

    Every key's hash is shuffled, but full rows are shuffled only if they may be duplicates.
    ``rows`` is read three times.
    """
    digest = xxhash64(*keys)
    duplicates_df = (
        rows.groupBy(digest.alias("digest")).count().filter(col("count") > 1)
    )
    may_be_duplicate = _might_contain(stage(duplicates_df.select("digest")), digest)
    return rows.filter(~may_be_duplicate).unionByName(
        keep_first(rows.filter(may_be_duplicate), keys, order_by)
    )


def _might_contain(digests_df: DataFrame, digest: Column) -> Column:
    num_words = min(digests_df.count() // 2 + 1, _MOST_WORDS)

    def get_word_index(key_hash: Column) -> Column:
        return pmod(shiftright(key_hash, 32), lit(num_words)).cast("int")

    def get_bitmask(key_hash: Column) -> Column:
        shifted_hashes = (shiftright(key_hash, 6 * i) for i in range(_BITS_PER_KEY))
        bit_positions = (
            shifted.bitwiseAND(63).cast("int") for shifted in shifted_hashes
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), pos)
            for pos in bit_positions
        )
        return reduce(lambda a, b: a.bitwiseOR(b), masks)

    stored_digest = col("digest")
    zero_words_df = digests_df.sparkSession.range(num_words).select("id", lit(0))
    masks_df = digests_df.select(
        get_word_index(stored_digest).alias("word"),
        get_bitmask(stored_digest).alias("bits"),
    ).union(zero_words_df)
    words_df = masks_df.groupBy("word").agg(bit_or("bits").alias("bits"))
    sorted_words = sort_array(collect_list(struct("word", "bits")))
    bitset = stage(words_df.agg(sorted_words["bits"].alias("words"))).scalar()
    # Use transform to avoid inlining the full key expression once per bit, which would make the
    # generated code for a cleaning step with this filter too large for the JVM to compile.
    probe_index, probe_mask = (
        transform(array(digest), func)[0] for func in (get_word_index, get_bitmask)
    )
    return probe_mask.bitwiseAND(bitwise_not(get(bitset, probe_index))).eqNullSafe(0)
