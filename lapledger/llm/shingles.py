"""Compute word shingle sets for a batch of texts as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import xxhash

from lapledger.llm.arrays import lengths_to_offsets, concat_ranges, split_words

# Odd multipliers with well-mixed bits: the golden ratio constant and the first SplitMix64 multiplier.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with the per-text offsets.

    A text with fewer than ``width`` words produces a single shingle of all its words. One with no words produces none.
    """
    words, word_offsets = split_words(texts)
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )

    # Zero-pad each text so that windows do not cross text boundaries.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()],
        np.repeat(word_offsets[1:], width - 1),
        0,
    )
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        window_hashes *= _ROLLING_HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]
    window_hashes ^= window_hashes >> np.uint64(32)
    window_hashes *= _MIX_MULTIPLIER

    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = window_hashes[
        concat_ranges(
            word_offsets[:-1] + (width - 1) * np.arange(len(texts)), shingle_counts
        )
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)
