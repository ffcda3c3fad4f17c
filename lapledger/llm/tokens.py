"""Tokenize text with a ``tokenizers`` file, using a word-level cache to avoid most of the encoding cost.

A tokenizer that pre-tokenizes on whitespace and punctuation gives a word the same ids regardless of context. Texts
are therefore split at those boundaries, and only words missing from the per-process cache reach the tokenizer.
"""

from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lapledger.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    find_indices,
    batch_slices,
    text_bytes,
)

# Each batch is checked against the entire word cache, so use larger batches than usual to amortize the cost.
ENCODE_BATCH_BYTES = 8 << 20

_MEMORY_BYTES = 64 << 20
_CALL_BYTES = 32 << 10

# Detects tokenizers that add a prefix or merge across words: splitting this text changes their output.
_PROBE_TEXT = "It's one of the  ends, e.g. U.S. no.1, 3.5.\nNew line \n\n\tin the  café naïve. ΟΔΟΣ x...y (a). The end "


class WordEncoder:
    """Encodes batches of texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: str, memory_bytes: int = _MEMORY_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        self._by_word = (
            self._encode_each(_pretokenize(probe)[0]).values
            == self._encode_each(probe).values
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return little-endian uint32 token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        if self._by_word:
            words, text_offsets = _pretokenize(texts)
            encoded = words.dictionary_encode()
            id_lists = self._recall(encoded.dictionary).take(encoded.indices)
            offsets = id_lists.offsets.to_numpy()[text_offsets]
        else:
            id_lists = self._encode_each(texts)
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up ids for distinct words, encoding and caching misses. Evict the least frequently used when full."""
        cache_indices = find_indices(words, self._words)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(words.take(misses))])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._memory_bytes
        ):
            most_used = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 3 // 4
            ]
            self._words, self._ids, self._uses = (
                self._words.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used],
            )
        return ids

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.list_(pa.uint32()))]
        for rows in batch_slices(text_bytes(texts)[1], _CALL_BYTES):
            strings = texts[rows].cast(pa.string()).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            values = np.fromiter(chain.from_iterable(ids), np.uint32)
            encoded.append(
                list_array(
                    values, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
                )
            )
        return pa.concat_arrays(encoded)


def shared_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], WordEncoder]:
    """Return a callable that tasks use to get the per-process encoder. Only the driver needs the tokenizer file."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return lambda: _get_process_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_process_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split losslessly at unambiguous starts of whitespace and between an ASCII letter and a comma or period."""
    data, offsets = text_bytes(texts)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
