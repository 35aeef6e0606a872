"""A tokenizer fast path for the common case of plain words, which have only lowercase letters.

Normalization and pre-tokenization cost more than a word's BPE merges. When those steps are known
to leave plain words unchanged, the words skip them and get the same ids from the tokenizer's model.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from salesweave.llm.arrays import to_binary_array, to_list_array

# Lowercase Latin, Greek and Cyrillic letters. Any sequence of these is already NFC-normalized.
SMALL_LETTERS = "".join(
    c for c in map(chr, range(0x500)) if unicodedata.category(c) == "Ll"
)

_WORDS_PER_CALL = 100
_WORD_END = "</w>"
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECES},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def is_plain(words: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that contain only lowercase letters."""
    matches = pc.match_substring_regex(words.view(pa.string()), f"^[{SMALL_LETTERS}]+$")
    return matches.to_numpy(zero_copy_only=False)


def preserves_plain_words(tokenizer: Tokenizer, config: dict) -> bool:
    """Check that a plain word reaches the model intact and only its last token gets an end suffix.

    ``config`` is the parsed JSON file of ``tokenizer``.
    """
    model = config["model"]
    if (
        config.get("normalizer") != {"type": "Sequence", "normalizers": _NORMALIZERS}
        or config.get("pre_tokenizer")
        != {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        or model.get("end_of_word_suffix") != _WORD_END
        or model.get("ignore_merges")
    ):
        return False
    byte_tokens = {
        byte + suffix for byte in ByteLevel.alphabet() for suffix in ("", _WORD_END)
    }
    added_tokens = [
        tokenizer.normalizer.normalize_str(token.content).replace(" ", "")
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return byte_tokens <= model["vocab"].keys() and not any(
        is_plain(pa.array(added_tokens, pa.string()))
    )


class PlainWordTokenizer:
    """A tokenizer that skips normalization and regex splitting.

    Only valid for tokenizers that satisfy ``preserves_plain_words``.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict, id_dtype: np.dtype) -> None:
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._type = id_dtype
        vocabulary = config["model"]["vocab"]
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(_WORD_END)]
        ] = True

    def tokenize(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word as bytes. ``words`` must not be empty."""
        batches = to_list_array(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
        )
        lines = pc.binary_join(batches, b" ").view(pa.string()).to_pylist()
        ids = np.concatenate([self._tokenize_line(line) for line in lines])
        return to_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _tokenize_line(self, line: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([line], add_special_tokens=False)
        return np.array(encoding.ids, self._type)
