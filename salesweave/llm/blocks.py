"""Store a corpus as ordered text blocks for operators that query every position in it.

One Spark row per word or byte would be many times larger than the text. Instead, each block sends
deduplicated requests as packets of fixed-width records, one packet per bucket. Buckets respond in
request order, so positions are never shuffled, and even a very frequent passage adds only one
record per block to its bucket.
"""

import gc
import io
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from salesweave.llm.arrays import (
    to_binary_array,
    first_row_indices,
    group_rows,
    counts_to_offsets,
)
from salesweave.llm.corpus import (
    WIDE_ROW_WRITE_OPTIONS,
    freeing_shuffle_files,
    iter_chunks,
    sort_corpus,
)
from salesweave.llm.words import TextBuffer, to_text_buffer
from salesweave.sources import folders
from salesweave.sources.scratch import new_scratch_path

PACKET_SCHEMA = "bucket long, block long, kind long, records binary"
RESPONSE_SCHEMA = f"{PACKET_SCHEMA}, names long"
_BLOCK_SCHEMA = (
    "block long, turn long, size long, doc_ids array<long>, text binary, bounds array<long>, "
    "origins array<long>, removed array<long>, stack array<binary>, sample binary"
)
# The ``turn`` column is the CRC-32 of the block number. Updated blocks are stored sorted by it and
# each wave reads one range of it, so Parquet statistics can skip most blocks of other waves.
_TURNS = 2**32
_NOWHERE_ELSE, _ONLY_LATER, _EARLIER = 0, 1, 2


class SizeConfig(NamedTuple):
    """Sizes that control how work is partitioned. They never affect results.

    A step that would shuffle more than both the corpus size and ``least_wave_bytes`` is split into
    sequential passes, called waves.
    """

    block_bytes: int = 2 * 1024**2
    bucket_records: int = 1_000_000
    least_wave_bytes: int = 256 * 1024**2


class Block(NamedTuple):
    """Text segments from consecutive documents. Blocks are numbered in corpus order.

    ``origins`` holds each segment's offset in the original block, and ``removed`` holds the start
    and end of each span found so far, both in the operator's unit. ``stack`` holds intermediate
    arrays. ``sample`` holds a few records that can be read without loading the rest of the block.
    """

    number: int
    pieces: TextBuffer
    origins: np.ndarray
    removed: np.ndarray = np.zeros((0, 2), np.int64)
    stack: tuple[np.ndarray, ...] = ()
    doc_ids: list[int | None] | None = None
    sample: np.ndarray | None = None

    def cut(self, starts: np.ndarray, ends: np.ndarray, origins: np.ndarray) -> "Block":
        """Return a block whose segments are the byte ranges from ``starts`` to ``ends``."""
        data = self.pieces.data
        sliced = np.concatenate(
            [data[:0], *(data[start:end] for start, end in zip(starts, ends))]
        )
        return Block(
            self.number,
            TextBuffer(sliced, counts_to_offsets(ends - starts)),
            origins,
            self.removed,
        )

    def removing(self, starts: np.ndarray, ends: np.ndarray) -> "Block":
        """Return a copy with the given spans appended to ``removed``."""
        return self._replace(
            removed=np.vstack([self.removed, np.column_stack([starts, ends])])
        )

    def finished(self, starts: np.ndarray, ends: np.ndarray) -> "Block":
        """Append the final spans and return a block with only its number and removed spans."""
        return self.removing(starts, ends).cut(starts[:0], ends[:0], starts[:0])


class Responses(NamedTuple):
    """A block's responses, sorted by kind and bucket, with each packet's bucket and byte size."""

    data: np.ndarray
    buckets: np.ndarray
    sizes: np.ndarray


class DuplicateFlags(NamedTuple):
    """Whether each fingerprint in a block is duplicated, and whether it also occurs earlier."""

    is_repeated: np.ndarray
    is_later: np.ndarray


class WorkTable:
    """A temporary table in the shared scratch folder, written in waves and released after use."""

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        waves: Iterable[DataFrame],
        codec: str = "none",
    ) -> None:
        path = new_scratch_path(spark, "work")
        self.release = folders.create_temp_folder(spark, path)
        for wave_df in waves:
            with freeing_shuffle_files(spark):
                wave_df.write.options(**WIDE_ROW_WRITE_OPTIONS).parquet(
                    path, mode="append", compression=codec
                )
        self.rows = spark.read.schema(schema).parquet(path)
        self.stored_bytes = folders.get_content_summary(spark, path).size


class Blocks(NamedTuple):
    """A materialized table of blocks."""

    table: WorkTable
    sizes: SizeConfig
    wave_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, sizes: SizeConfig) -> "Blocks":
        """Build blocks from ``docs`` in ``sort_corpus`` order, with one segment per document."""
        build_blocks = partial(_build_blocks, sizes.block_bytes)
        blocks_df = sort_corpus(docs).mapInArrow(build_blocks, _BLOCK_SCHEMA)
        blocks = cls(WorkTable(docs.sparkSession, _BLOCK_SCHEMA, [blocks_df]), sizes, 0)
        return blocks._replace(
            wave_bytes=max(sizes.least_wave_bytes, blocks.text_bytes())
        )

    def text_bytes(self) -> int:
        """Return the total size of all text segments in bytes."""
        return self.table.rows.agg(F.sum("size")).first()[0] or 0

    def samples(self) -> list[np.ndarray]:
        """Collect the stored ``sample`` of each block that has one."""
        serialized = self.table.rows.select("sample").dropna().toArrow()["sample"]
        return list(map(_deserialize_array, serialized.to_pylist()))

    def draw(self, sampler: Callable[[Block], np.ndarray]) -> list[np.ndarray]:
        """Apply ``sampler`` to each block and collect the results. Requires a full scan."""
        samples_df = self.scan(
            lambda block: pa.record_batch(
                {"sample": [_serialize_array(sampler(block))]}
            ),
            "sample binary",
        )
        return list(map(_deserialize_array, samples_df.toArrow()["sample"].to_pylist()))

    def scan(
        self, transform: Callable[[Block], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``transform`` to each block and return the resulting rows."""
        return self.table.rows.mapInArrow(
            lambda batches: (
                transform(_deserialize_block(row)) for row in _rows(batches)
            ),
            schema,
        )

    def ask(
        self,
        waves: Iterable[Callable[[Block], pa.RecordBatch]],
        respond: Callable[..., pa.Table],
    ) -> WorkTable:
        """Build each wave's request packets, shuffle them by bucket and store the responses."""
        requests = (self.scan(wave, PACKET_SCHEMA).groupBy("bucket") for wave in waves)
        responses = (
            grouped.applyInArrow(lambda packets: respond(packets), RESPONSE_SCHEMA)
            for grouped in requests
        )
        return WorkTable(
            self.table.rows.sparkSession, RESPONSE_SCHEMA, responses, "zstd"
        )

    def revise(
        self, responses: WorkTable, change: Callable[[Block, Responses], Block]
    ) -> "Blocks":
        """Write a new table by applying ``change`` to each block, then release ``responses``."""
        blocks_df = self.table.rows
        responses_df = responses.rows.drop("names").withColumn(
            "turn", crc32(col("block").cast("string"))
        )
        num_waves = (
            4 * (self.table.stored_bytes + responses.stored_bytes) // self.wave_bytes
            + 1
        )

        def build_wave(index: int) -> DataFrame:
            start = index * _TURNS // num_waves
            stop = (index + 1) * _TURNS // num_waves
            in_wave = col("turn").between(start, stop - 1)
            block_groups, response_groups = (
                df.where(in_wave).groupBy("turn", "block")
                for df in (blocks_df, responses_df)
            )
            return block_groups.cogroup(response_groups).applyInArrow(
                partial(_update_block, change), _BLOCK_SCHEMA
            )

        updated_table = WorkTable(
            blocks_df.sparkSession, _BLOCK_SCHEMA, map(build_wave, range(num_waves))
        )
        responses.release()
        return self._replace(table=updated_table)

    def census(
        self,
        fingerprints: Callable[[Block], list[np.ndarray]],
        expected_count: int,
        change: Callable[[Block, DuplicateFlags], Block],
        prepare: Callable[[Block], Block] = lambda block: block,
    ) -> "Blocks":
        """Flag duplicate fingerprints across the corpus and update each block with ``change``.

        ``expected_count`` is the approximate total number of fingerprints. A match on two 64-bit
        columns is treated as exact. A single column is only a prefilter: just 32 of its bits are
        shuffled, so it yields a few false positives. ``prepare`` does the per-block preprocessing
        that both ``fingerprints`` and ``change`` need.
        """
        buckets = expected_count // self.sizes.bucket_records + 1
        build_requests = partial(_build_duplicate_requests, fingerprints, buckets)
        apply_flags = partial(_apply_duplicate_flags, fingerprints, change)
        responses = self.ask(
            [lambda block: build_requests(prepare(block))], _compute_duplicate_flags
        )
        return self.revise(
            responses, lambda block, told: apply_flags(prepare(block), told)
        )

    def edit(
        self,
        span_blocks: "Blocks",
        transform: Callable[[Block], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Like ``scan``, but take each block's removed spans from ``span_blocks``."""
        removed_df = span_blocks.table.rows.select("block", "removed").hint("merge")
        joined_df = self.table.rows.drop("removed").join(removed_df, "block")
        return joined_df.mapInArrow(
            lambda batches: (
                transform(_deserialize_block(row)) for row in _rows(batches)
            ),
            schema,
        )


def encode_packets(
    block: int, kind: int, records: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Encode ``records[offsets[i]:offsets[i + 1]]`` as a packet for each non-empty bucket ``i``."""
    buckets = np.flatnonzero(np.diff(offsets))
    return pa.record_batch(
        {
            "bucket": buckets,
            "block": np.full(len(buckets), block),
            "kind": np.full(len(buckets), kind),
            "records": to_binary_array(
                records, np.append(offsets[buckets], offsets[-1])
            ),
        }
    )


def decode_packets(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all packets and the record count per packet."""
    payloads = packets["records"]
    data, bounds = to_text_buffer(
        payloads.chunk(0) if payloads.num_chunks == 1 else payloads.combine_chunks()
    )
    return data.view(dtype), np.diff(bounds) // dtype.itemsize


def encode_responses(
    packets: pa.Table, values: np.ndarray, counts: np.ndarray, num_distinct: int
) -> pa.Table:
    """Replace each request record with its value and add the bucket's distinct record count."""
    responses = packets.drop_columns("records")
    responses = responses.append_column(
        "records", to_binary_array(values, counts_to_offsets(counts))
    )
    return responses.append_column(
        "names", pa.array(np.full(len(responses), num_distinct))
    )


def runs_by_document(
    removed: np.ndarray, bounds: np.ndarray
) -> Iterator[list[list[int]]]:
    """Yield each document's spans relative to its start, merging adjacent or overlapping ones."""
    removed = removed[removed[:, 0].argsort()]
    for doc_start, (first, stop) in zip(
        bounds, pairwise(np.searchsorted(removed[:, 0], bounds))
    ):
        spans = []
        for start, end in (removed[first:stop] - doc_start).tolist():
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        yield spans


def to_span_array(spans_by_doc: list[list[list[int]]]) -> pa.Array:
    """Convert each document's spans to an Arrow list of ``start`` and ``end`` structs."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        [list(map(tuple, spans)) for spans in spans_by_doc], pa.list_(span_type)
    )


def between(spans: list[list[int]], length: int) -> Iterator[slice]:
    """Return the slices before, between and after ``spans`` in a sequence of size ``length``."""
    return map(
        slice, [0, *(end for _, end in spans)], [*(start for start, _ in spans), length]
    )


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for index, chunk in enumerate(iter_chunks(batches, block_bytes)):
        block_number = (chunk["part"][0].as_py() << 32) + index
        texts = to_text_buffer(chunk["text"])
        yield _serialize_block(
            Block(
                block_number,
                texts,
                texts.bounds[:-1],
                doc_ids=chunk["doc_id"].to_pylist(),
            )
        )


def _serialize_array(values: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), values)
    return buffer.getvalue()


def _deserialize_array(saved: bytes) -> np.ndarray:
    return np.load(io.BytesIO(saved))


def _serialize_block(
    block: Block, compressed_text: bytes | None = None
) -> pa.RecordBatch:
    """Serialize a block to a single row, reusing ``compressed_text`` if provided."""
    long_list_type = pa.list_(pa.int64())
    return pa.record_batch(
        {
            "block": [block.number],
            "turn": [zlib.crc32(b"%d" % block.number)],
            "size": [len(block.pieces.data)],
            "doc_ids": pa.array([block.doc_ids], long_list_type),
            "text": [
                compressed_text or zstandard.compress(block.pieces.data.tobytes(), 1)
            ],
            "bounds": pa.array([block.pieces.bounds], long_list_type),
            "origins": pa.array([block.origins], long_list_type),
            "removed": pa.array([block.removed.ravel()], long_list_type),
            "stack": pa.array(
                [list(map(_serialize_array, block.stack))], pa.list_(pa.binary())
            ),
            "sample": pa.array(
                [None if block.sample is None else _serialize_array(block.sample)],
                "binary",
            ),
        }
    )


def _freeze_loaded_modules() -> None:
    """Stop the garbage collector from traversing NumPy, Arrow and pandas after every task.

    A reused worker runs a full collection after each task, which can cost as much as a short task.
    Only a newly loaded module triggers a freeze, so later garbage is still collected normally.
    """
    if not set(map(id, sys.modules.values())).isdisjoint(map(id, gc.get_objects())):
        gc.collect()
        gc.freeze()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    _freeze_loaded_modules()
    # Freeing an allocation this large raises glibc's mmap threshold, so it reuses memory afterwards.
    np.empty(31 * 1024**2, np.uint8)
    return (row for batch in batches for row in batch.to_struct_array())


def _deserialize_block(row: pa.StructScalar) -> Block:
    data = np.frombuffer(zstandard.decompress(row["text"].as_py()), np.uint8)
    return Block(
        row["block"].as_py(),
        TextBuffer(data, row["bounds"].values.to_numpy()),
        row["origins"].values.to_numpy(),
        row["removed"].values.to_numpy().reshape(-1, 2),
        tuple(map(_deserialize_array, row["stack"].as_py())),
        row["doc_ids"].as_py(),
    )


def _update_block(change: Callable, stored: pa.Table, packets: pa.Table) -> pa.Table:
    (row,) = _rows(stored.to_batches())
    packets = packets.sort_by([("kind", "ascending"), ("bucket", "ascending")])
    data, sizes = decode_packets(packets, np.dtype(np.uint8))
    block = _deserialize_block(row)
    updated = change(block, Responses(data, packets["bucket"].to_numpy(), sizes))
    compressed_text = row["text"].as_py() if updated.pieces is block.pieces else None
    return pa.table(_serialize_block(updated, compressed_text))


def _fingerprint_dtype(num_columns: int) -> np.dtype:
    return np.dtype(
        [("low", "u4")] if num_columns == 1 else [("low", "u8"), ("high", "u8")]
    )


def _build_duplicate_requests(
    fingerprints: Callable, buckets: int, block: Block
) -> pa.RecordBatch:
    columns = fingerprints(block)
    first_indices = first_row_indices(*columns)
    records = np.rec.fromarrays(
        [column[first_indices] for column in columns], _fingerprint_dtype(len(columns))
    )
    bucket_ids = ((columns[0][first_indices] >> 32) * buckets >> 32).view(np.int64)
    offsets = np.searchsorted(bucket_ids, np.arange(buckets + 1))
    return encode_packets(block.number, len(columns), records, offsets)


def _compute_duplicate_flags(packets: pa.Table) -> pa.Table:
    packets = packets.sort_by("block")
    records, counts = decode_packets(
        packets, _fingerprint_dtype(packets["kind"][0].as_py())
    )
    first_indices, group_ids = group_rows(
        *(records[name] for name in records.dtype.names)
    )
    flags = np.full(len(records), _EARLIER, np.uint8)
    flags[first_indices] = np.where(
        np.bincount(group_ids) > 1, _ONLY_LATER, _NOWHERE_ELSE
    )
    return encode_responses(packets, flags, counts, len(first_indices))


def _apply_duplicate_flags(
    fingerprints: Callable, change: Callable, block: Block, told: Responses
) -> Block:
    first_indices, group_ids = group_rows(*fingerprints(block))
    is_later = np.ones(len(group_ids), bool)
    is_later[first_indices] = told.data == _EARLIER
    is_repeated = (told.data != _NOWHERE_ELSE) | (np.bincount(group_ids) > 1)
    return change(block, DuplicateFlags(is_repeated[group_ids], is_later))
