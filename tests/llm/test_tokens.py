"""Test that word-by-word encoding produces the same token IDs as the underlying tokenizer."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from lapledger.llm.tokens import WordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, tokenizer_file

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"aZs1 \n\t\r.,'!é×Σİß́ \u0085 \x1c漢🏁",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@cache
def loaded(name):
    return Tokenizer.from_file(tokenizer_file(name)), WordEncoder(
        Path(tokenizer_file(name)).read_text("utf-8")
    )


def assert_same_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_ids_match_tokenizer_for_mixed_whitespace_punctuation_and_unicode(name, texts):
    assert_same_ids(*loaded(name), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cache_eviction_does_not_change_ids(name):
    tokenizer, _ = loaded(name)
    encoder = WordEncoder(tokenizer.to_str(), memory_bytes=2000)
    for seed in range(3):
        assert_same_ids(
            tokenizer, encoder, [random_text(seed, 300, 400), *EDGE_CASE_TEXTS[1:]]
        )
    assert encoder._by_word and 0 < len(encoder._words) < 400


def test_falls_back_to_whole_text_encoding_when_tokenizer_adds_prefix_space():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(tokenizer, WordEncoder(tokenizer.to_str()), EDGE_CASE_TEXTS[1:])
