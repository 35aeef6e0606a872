"""Storage for token ids, compressed per document with a shared zstandard dictionary.

A short document has too few ids to compress well alone, and a multi-document frame would not allow
random access. With a dictionary trained on id arrays, each document gets its own small frame.

A store consists of three lake tables. ``dictionary`` holds the dictionary and its SHA-256.
``segments`` holds concatenated frames and the hash of the dictionary they need. ``index`` holds
each document's segment, byte offset, byte length and global token offset. The index is written
last, so its presence marks the store as complete.
"""

import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, octet_length, struct

from salesweave.errors import ParameterError
from salesweave.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    slice_by_weight,
)
from salesweave.llm.corpus import (
    WIDE_ROW_WRITE_OPTIONS,
    bounded_sample,
    freeing_shuffle_files,
    select_id_and_text,
    iter_chunks,
    sort_corpus,
)
from salesweave.llm.encoder import Encoder
from salesweave.operators.ordered_groups import with_running_sums
from salesweave.sources.lake import Lake
from salesweave.sources.tables import create_small_dataframe

_DICTIONARY_BYTES = 110 * 1024
_SHORT_DOCUMENT_BYTES = 4096
_TEXT_BYTES_PER_BATCH = 2 * 1024**2
_SEGMENT_TOKENS = 200_000

_DICTIONARY_SCHEMA = "sha256 string, content binary, id_bytes int"
_SEGMENT_SCHEMA = (
    "segment long, dictionary_sha256 string, frames binary, n_tokens long, "
    "entries array<struct<doc_id:long, start:long, n_tokens:long, offset:long, length:long>>"
)


class _Dictionary(NamedTuple):
    sha256: str
    content: bytes
    id_bytes: int


def require_no_store(lake: Lake) -> None:
    """Raise if the lake already holds a complete store, which a training run may be reading."""
    if lake.has("index"):
        raise ParameterError(f"there is a token store at {lake.root} already")


def write_tokens(
    docs: DataFrame,
    lake: Lake,
    tokenizer_file: str,
    eos_id: int,
    sample_size: int = 1000,
) -> None:
    """Write each document's token ids, followed by ``eos_id``, in ascending ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` library file that must be readable from the driver. The
    dictionary is trained on at most ``sample_size`` short documents, and is empty if there are too
    few. Null text is treated as empty. Null ids sort last, and all rows with a duplicate id are
    stored, in ``sort_corpus`` order. Empty input produces an empty store. Raises
    ``ParameterError`` if the lake already holds a complete store.
    """
    require_no_store(lake)
    new_encoder = partial(Encoder, Path(tokenizer_file).read_text("utf-8"), eos_id)
    dictionary = _train_dictionary(select_id_and_text(docs), new_encoder(), sample_size)
    lake.write(
        "dictionary",
        create_small_dataframe(lake.spark, [dictionary], _DICTIONARY_SCHEMA),
    )

    compress = partial(_compress, new_encoder, dictionary)
    with freeing_shuffle_files(lake.spark):
        segments = sort_corpus(docs).mapInArrow(compress, _SEGMENT_SCHEMA)
        segments = lake.write("segments", segments, **WIDE_ROW_WRITE_OPTIONS)

    sizes = segments.select("segment", "n_tokens", "entries")
    cumulative_sizes = with_running_sums(sizes, ["segment"], {"end": col("n_tokens")})
    segment_start = (col("end") - col("n_tokens")).alias("before")
    index = cumulative_sizes.select("segment", segment_start, inline("entries"))
    lake.write(
        "index", index.withColumn("start", col("start") + col("before")).drop("before")
    )


def read_tokens(lake: Lake, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Read stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. If ``doc_ids`` is given, only their segments are read and their frames decompressed.
    The read fails if a segment was written with a different dictionary.
    """
    dictionary = _Dictionary(*lake.read("dictionary").first())
    index, segments = lake.read("index"), lake.read("segments")
    if doc_ids is not None:
        index = index.filter(col("doc_id").isin(*doc_ids))
        segment_ids = [
            row.segment for row in index.select("segment").distinct().collect()
        ]
        segments = segments.filter(col("segment").isin(*segment_ids))
    entry = struct("doc_id", "start", "offset", "length")
    entries = index.groupBy("segment").agg(collect_list(entry).alias("entries"))
    joined = segments.select("segment", "dictionary_sha256", "frames").join(
        entries, "segment"
    )
    return joined.mapInArrow(
        partial(_decompress, dictionary),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _train_dictionary(
    docs: DataFrame, encoder: Encoder, sample_size: int
) -> _Dictionary:
    short_docs = docs.filter(octet_length("text") <= _SHORT_DOCUMENT_BYTES)
    texts = bounded_sample(short_docs, sample_size, "doc_id").toArrow()["text"]
    samples = encoder.encode(texts.combine_chunks())
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        content = zstandard.train_dictionary(dict_size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        content = b""
    return _Dictionary(hashlib.sha256(content).hexdigest(), content, encoder.id_bytes)


def _encode_segments(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for chunk in iter_chunks(batches, _TEXT_BYTES_PER_BATCH):
        encoded = encoder.encode(chunk["text"])
        for doc_slice in slice_by_weight(
            list(map(len, encoded)), _SEGMENT_TOKENS * encoder.id_bytes
        ):
            yield chunk[doc_slice], encoded[doc_slice]


def _compress(
    new_encoder: partial, dictionary: _Dictionary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = new_encoder()
    zstd_dict = zstandard.ZstdCompressionDict(dictionary.content)
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_dict_id=False)
    for segment_idx, (chunk, encoded) in enumerate(_encode_segments(encoder, batches)):
        frames = [compressor.compress(ids) for ids in encoded]
        token_counts = np.array([len(ids) // encoder.id_bytes for ids in encoded])
        frame_lengths = np.array([len(frame) for frame in frames])
        entries = to_struct_array(
            doc_id=chunk["doc_id"],
            start=counts_to_offsets(token_counts)[:-1],
            n_tokens=token_counts,
            offset=counts_to_offsets(frame_lengths)[:-1],
            length=frame_lengths,
        )
        yield pa.record_batch(
            {
                "segment": [(chunk["part"][0].as_py() << 32) + segment_idx],
                "dictionary_sha256": [dictionary.sha256],
                "frames": [b"".join(frames)],
                "n_tokens": [token_counts.sum()],
                "entries": to_list_array([0, len(entries)], entries),
            }
        )


def _decompress(
    dictionary: _Dictionary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sha256 = hashlib.sha256(dictionary.content).hexdigest()
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary.content)
    )

    def decompress_frame(frame: bytes) -> np.ndarray:
        return np.frombuffer(decompressor.decompress(frame), f"<u{dictionary.id_bytes}")

    for batch in batches:
        if set(batch["dictionary_sha256"].to_pylist()) - {sha256}:
            raise ValueError("these segments were written with another dictionary")
        for segment, entry_list in zip(batch["frames"], batch["entries"]):
            frames, entries = segment.as_py(), entry_list.values
            spans = zip(
                entries.field("offset").to_pylist(), entries.field("length").to_pylist()
            )
            documents = [
                decompress_frame(frames[offset : offset + length])
                for offset, length in spans
            ]
            yield pa.record_batch(
                {
                    "doc_id": entries.field("doc_id"),
                    "start": entries.field("start"),
                    "n_tokens": [len(ids) for ids in documents],
                    "ids": [ids.astype("<u4").tobytes() for ids in documents],
                }
            )
