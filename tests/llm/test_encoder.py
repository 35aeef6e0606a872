"""Test that the encoder's fast path and cache preserve token ids, using synthetic text."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesweave.llm import encoder as encoder_module
from salesweave.llm.encoder import Encoder
from salesweave.llm.plain_words import SMALL_LETTERS
from tests.llm.corpora import SYLLABLES, generate_text

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")


def encode_texts(encoder, texts):
    return [
        np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(pa.array(texts))
    ]


def expected(tokenizer_json, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def test_plain_words_skip_normalization_and_pre_tokenization(
    tokenizer_json, monkeypatch
):
    encoder = Encoder(tokenizer_json, EOS_TOKEN_ID)
    seen = []
    original_tokenize = encoder._tokenize
    monkeypatch.setattr(
        encoder,
        "_tokenize",
        lambda texts: seen.extend(texts) or original_tokenize(texts),
    )
    texts = [generate_text(0, 500, lang) + " R2D2" for lang in SYLLABLES]
    assert encode_texts(encoder, texts) == expected(tokenizer_json, texts)
    assert seen == ["R2D2"]


def test_lowercase_letters_match_tokenizer_in_every_word_position(tokenizer_json):
    texts = [SMALL_LETTERS, *(f"{c} {c}{c} a{c} {c}a a{c}a" for c in SMALL_LETTERS)]
    assert encode_texts(Encoder(tokenizer_json, EOS_TOKEN_ID), texts) == expected(
        tokenizer_json, texts
    )


@pytest.mark.parametrize("remembered", [0, 300, 1_000_000])
def test_mixed_text_matches_tokenizer_across_batches(
    tokenizer_json, monkeypatch, remembered
):
    monkeypatch.setattr(encoder_module, "_REMEMBERED_WORDS", remembered)
    fragments = [
        *"aeßéσςяΣİÉA1.,~'東́ά\xa0\x00\n     ",
        "the",
        "'s",
        "</w>",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1000)]
    texts += [""] * 50 + texts[:50]
    encoder = Encoder(tokenizer_json, EOS_TOKEN_ID)
    batch_starts = range(0, len(texts), 50)
    actual = [
        ids for i in batch_starts for ids in encode_texts(encoder, texts[i : i + 50])
    ]
    assert actual == expected(tokenizer_json, texts)


def respell(settings):
    normalizer = {"type": "Replace", "pattern": {"String": "ph"}, "content": "f"}
    settings["normalizer"]["normalizers"].append(normalizer)


def split_inside_words(settings):
    splitter = {
        "type": "Split",
        "pattern": {"String": "ph"},
        "behavior": "Isolated",
        "invert": False,
    }
    settings["pre_tokenizer"]["pretokenizers"].insert(1, splitter)


def add_a_word(settings):
    last_token = settings["added_tokens"][-1]
    overrides = {
        "id": last_token["id"] + 1,
        "content": "Photo",
        "normalized": True,
        "special": False,
    }
    settings["added_tokens"].append({**last_token, **overrides})


def ignore_merges(settings):
    settings["model"]["ignore_merges"] = True


@pytest.mark.parametrize(
    "change", [respell, split_inside_words, add_a_word, ignore_merges]
)
def test_falls_back_to_full_tokenizer_when_config_affects_plain_words(
    tokenizer_json, change
):
    settings = json.loads(tokenizer_json)
    change(settings)
    modified_json = json.dumps(settings)
    texts = ["a photograph of the photo"]
    assert expected(modified_json, texts) != expected(tokenizer_json, texts)
    assert encode_texts(Encoder(modified_json, EOS_TOKEN_ID), texts) == expected(
        modified_json, texts
    )
