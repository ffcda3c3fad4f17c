"""Fixed-length multi-pattern search (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).

Patterns and text are sequences of word ids. A window slides over the text and its suffix block is hashed. The shift
table gives how far the window can advance before that block could be part of a match. When the shift is zero, the
block's bucket lists the patterns with that suffix. Only those whose prefix hash also matches the window's are
compared word by word, so a suffix shared by thousands of patterns stays cheap.
"""

from collections.abc import Iterator

import numpy as np

from lapledger.llm.arrays import lengths_to_offsets, batch_slices, concat_ranges

_BLOCK_SIZE = 3
# Words per scan chunk. All chunks advance together in each vectorized step.
_SCAN_CHUNK_SIZE = 512
_COMPARISON_BATCH_SIZE = 1 << 20
_MAX_TABLE_BITS = 24
# The golden ratio as a 64-bit multiplier.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """Search tables for the patterns ``words[start : start + length]`` at each of ``starts``, without copying them."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._words, self._starts = words, starts
        self._block = min(_BLOCK_SIZE, (length + 1) // 2)
        self._bits = min((8 * length * len(starts)).bit_length(), _MAX_TABLE_BITS)

        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(words, starts + length - 1 - shift)] = shift
        keys = self._bucket_keys(words, starts)
        self._by_key = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._by_key]

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlapping ones, as batches of (start positions, pattern indices)."""
        candidate_starts = self._possible_ends(text) + 1 - self.length
        keys = self._bucket_keys(text, candidate_starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in batch_slices(
            lengths_to_offsets(bucket_sizes), _COMPARISON_BATCH_SIZE
        ):
            pattern_indices = self._by_key[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            starts = np.repeat(candidate_starts[batch], bucket_sizes[batch])
            for offset in range(self.length):
                is_match = (
                    text[starts + offset]
                    == self._words[self._starts[pattern_indices] + offset]
                )
                starts = starts[is_match]
                pattern_indices = pattern_indices[is_match]
            yield starts, pattern_indices

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (high bits) and prefix hash (low bits) into a bucket key."""
        suffix_hashes = self._block_hashes(words, starts + self.length - 1).astype(
            np.int64
        )
        return suffix_hashes << self._bits | self._block_hashes(
            words, starts + self._block - 1
        )

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        ends = np.arange(self.length - 1, len(text), _SCAN_CHUNK_SIZE)
        limits = np.minimum(ends + _SCAN_CHUNK_SIZE, len(text))
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._block_hashes(text, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + words[ends - offset].astype(np.uint64)) * _MULTIPLIER
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int32)
