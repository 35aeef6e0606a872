"""Vectorized word splitting and hashing over batches of texts, without allocating strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesweave.llm.arrays import changes, expand_ranges, counts_to_offsets, splitmix64

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class TextBuffer(NamedTuple):
    """Concatenated texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Word start and end offsets. Text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string column to a byte buffer, treating nulls as empty strings."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def find_words(char_classes: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Find runs of the same character class within each text. Class 0 marks separators."""
    is_boundary = np.ones(len(char_classes) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[bounds] = True
    in_word = char_classes.astype(bool, copy=False)
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_on_whitespace(texts: TextBuffer) -> WordSpans:
    """Split each text into word spans on ASCII whitespace."""
    return find_words(~is_space(texts.data), texts.bounds)


def hash_words(data: np.ndarray, words: WordSpans, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        salt = (remaining + (seed << 40)).view(np.uint64) * _GOLDEN_RATIO
        return splitmix64(
            splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[remaining.clip(max=8)])
            + salt
        )

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_words] - 1) // 8
    word_idx, chunk_idx = expand_ranges(1, tail_chunk_counts)
    tail_hashes = hash_chunks(
        words.starts[long_words][word_idx] + 8 * chunk_idx,
        lengths[long_words][word_idx] - 8 * chunk_idx,
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window over ``hashes``, by repeated doubling."""
    if len(hashes) < window_size:
        return hashes[:0]
    modulus = 256**hashes.itemsize
    windows, width = hashes, 1
    for bit in f"{window_size:b}"[1:]:
        windows = (
            windows[:-width] * pow(_GOLDEN_RATIO, width, modulus) + windows[width:]
        )
        width *= 2
        if bit == "1":
            windows = windows[:-1] * (_GOLDEN_RATIO % modulus) + hashes[width:]
            width += 1
    return windows


def find_window_starts(bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start index of every window that fits within a single text."""
    return expand_ranges(bounds[:-1], (np.diff(bounds) - window_size + 1).clip(min=0))[
        1
    ]


def merge_consecutive_windows(
    bounds: np.ndarray, starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Merge consecutive windows within each text into spans and return their starts and ends."""
    is_first = changes(
        starts - np.arange(len(starts)), np.searchsorted(bounds, starts, "right")
    )
    return starts[is_first], starts[np.roll(is_first, -1)] + window_size
