"""Gap detection in long integer sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    col,
    getbit,
    inline,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

from salesweave.operators.aggregates import union_all
from salesweave.sources.scratch import stage

_WORD_BITS = 6
_BLOCK_BITS = (21, 42, 63)


def find_gaps(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Return each gap between observed values per key, as ``first_missing`` to ``last_missing``.

    Values in ``seq_col`` must be non-negative. Each task packs them into 64-bit bitmaps before the
    shuffle, which deduplicates them and shrinks a dense sequence by a factor of 64. Adjacent ranges
    are then compared within blocks, the blocks within larger blocks, and so on, so that no window
    partition exceeds about two million rows.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col(seq_col) % 64).cast("int")
    )
    base = shiftleft(shiftright(seq_col, _WORD_BITS), _WORD_BITS)
    bitmaps = df.groupBy(*keys, base.alias("base")).agg(bit_or(bit).alias("word"))
    ranges = stage(
        bitmaps.select(*keys, inline(_set_bit_ranges(col("word"), col("base"))))
    )

    gaps = []
    for bits in _BLOCK_BITS:
        block_ranges = ranges.withColumn("block", shiftright("first", bits))
        prev_end = lag("last").over(Window.partitionBy(*keys, "block").orderBy("first"))
        candidate_gaps = block_ranges.select(
            *keys,
            (prev_end + 1).alias("first_missing"),
            (col("first") - 1).alias("last_missing")
        )
        gaps.append(candidate_gaps.filter(col("first_missing") <= col("last_missing")))
        ranges = block_ranges.groupBy(*keys, "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return union_all(gaps)


def _set_bit_ranges(bitmap: Column, base: Column) -> Column:
    """Return the ``first`` and ``last`` value of each run of set bits in ``bitmap``."""

    def decode_bits(mask: Column) -> Column:
        positions = F.filter(
            sequence(lit(0), lit(63)), lambda pos: getbit(mask, pos) == 1
        )
        return transform(positions, lambda pos: base + pos)

    starts = bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    ends = bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1)))
    return arrays_zip(
        decode_bits(starts).alias("first"), decode_bits(ends).alias("last")
    )
