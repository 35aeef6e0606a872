"""Encode texts as token ids, caching tokenization per word when that gives the same result."""

import json
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesweave.llm.arrays import to_binary_array, counts_to_offsets
from salesweave.llm.plain_words import (
    PlainWordTokenizer,
    is_plain,
    preserves_plain_words,
)
from salesweave.llm.words import find_words, is_space, to_text_buffer

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 100
_SEPARATOR = "~"
_PROBE_TEXT = "It's  A\ttest ,\n\nof 12 3 Spaces.\r\n Étés, and CASE.., x. "


class Encoder:
    """Encodes texts as little-endian uint16 token ids, or uint32 if the vocabulary requires it.

    Some tokenizers ignore whitespace and case, and split letters from punctuation. If a probe text
    confirms this, each text is encoded by concatenating the cached ids of its words.
    """

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_bytes = (
            2 if max(self._tokenizer.get_vocab_size() - 1, eos_id) < 2**16 else 4
        )
        self._type = np.dtype(f"<u{self.id_bytes}")
        self._end = np.array(eos_id, self._type).tobytes()
        [self._separator] = self._tokenize([_SEPARATOR])
        self._words = self._ids = pa.array([], pa.binary())
        self._plain = None
        config = json.loads(tokenizer_json)
        if preserves_plain_words(self._tokenizer, config):
            self._plain = PlainWordTokenizer(self._tokenizer, config, self._type)
        [expected_ids] = self._tokenize([_PROBE_TEXT])
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT])) == [
            expected_ids.tobytes()
        ]
        # Disable the model's cache: it is redundant and outlives the model, costing megabytes per task.
        if self._by_word and hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, followed by the end-of-sequence id."""
        if self._by_word:
            return [ids + self._end for ids in self._encode_by_word(texts)]
        return [
            self._tokenize([text])[0].tobytes() + self._end
            for text in texts.to_pylist()
        ]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words, text_bounds = _normalize_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids, word_bounds = to_text_buffer(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(word_bounds[text_bounds])
        ]

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any new ones."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
        # index_in builds a hash table of its second argument on each call, so pass the smaller array.
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[cache_hits]] = cache_hits

        cache_misses = np.flatnonzero(cache_indices < 0)
        if self._plain and len(
            plain_indices := cache_misses[is_plain(distinct_words.take(cache_misses))]
        ):
            plain_words = distinct_words.take(plain_indices)
            cache_indices[plain_indices] = self._add(
                plain_words, [self._plain.tokenize(plain_words)]
            )
        uncached = distinct_words.filter(cache_indices < 0)
        batches = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        cache_indices[cache_indices < 0] = self._add(
            uncached, map(self._tokenize_words, batches)
        )
        return cache_indices

    def _add(self, words: pa.Array, ids: Iterable[pa.Array]) -> np.ndarray:
        cache_indices = len(self._words) + np.arange(len(words))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return cache_indices

    def _tokenize_words(self, batch: pa.Array) -> pa.Array:
        """Tokenize a batch of words as one separator-joined string to reduce tokenizer calls.

        Falls back to tokenizing each word separately if any of them contains the separator.
        """
        words = batch.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        [ids] = self._tokenize([f" {_SEPARATOR} ".join(words)])
        if len(self._separator) == 1:
            sep_indices = np.flatnonzero(ids == self._separator)
            if len(sep_indices) == len(words) - 1:
                offsets = np.concatenate(
                    [
                        [0],
                        sep_indices - np.arange(len(sep_indices)),
                        [len(ids) - len(sep_indices)],
                    ]
                )
                return to_binary_array(ids[ids != self._separator], offsets)
        ids_per_word = self._tokenize(words)
        return to_binary_array(
            np.concatenate(ids_per_word),
            counts_to_offsets(list(map(len, ids_per_word))),
        )

    def _tokenize(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, self._type) for encoding in encodings]


def _normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into normalized words and return them with each text's word offsets.

    To reduce the number of distinct words, an initial capital followed by a lowercase letter is
    lowercased, and a trailing period or comma after a lowercase letter becomes a separate word.
    """
    data, bounds = to_text_buffer(texts)
    is_whitespace = np.pad(is_space(data), 1, constant_values=True)
    is_lower = np.pad(data - ord("a") < 26, 1)
    is_initial_upper = is_whitespace[:-2] & (data - ord("A") < 26) & is_lower[2:]
    is_trailing_punct = (
        is_lower[:-2] & ((data == ord(".")) | (data == ord(","))) & is_whitespace[2:]
    )
    char_classes = (~is_whitespace[1:-1]).view(np.uint8) + is_trailing_punct
    words = find_words(char_classes, bounds)
    normalized = (data + is_initial_upper * np.uint8(ord("a") - ord("A")))[
        char_classes > 0
    ]
    return (
        to_binary_array(normalized, counts_to_offsets(words.ends - words.starts)),
        words.bounds,
    )
