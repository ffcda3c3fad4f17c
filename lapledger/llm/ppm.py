"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat, "Implementing the PPM
data compression scheme", 1990).

A gram is a byte n-gram: the predicted byte and the ``order`` bytes before it, packed into an integer with the
predicted byte least significant. The context trie branches on the preceding bytes, most recent first, and is stored
as one sorted array of grams per depth. Contexts that end in the same two bytes form a subtree, and their predictions
need only that subtree and the trie's top two levels. This allows the trie to be partitioned across a cluster.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    text_bytes,
)

MIN_ORDER, MAX_ORDER = 2, 6

# This byte never occurs in UTF-8. It pads the contexts at the start of a text and is predicted once as its end marker.
_BOUNDARY = b"\xff"


def byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram for every byte and end-of-text marker, and each text's offset into those grams."""
    padded = pc.binary_join_element_wise(
        _BOUNDARY * 7, texts.cast(pa.binary()), _BOUNDARY, b""
    )
    data, offsets = text_bytes(padded)
    counts = np.diff(offsets) - 7
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    # Mask out each text's last seven 8-byte windows, which overlap the next text.
    is_valid = np.ones(len(data), bool)
    is_valid[concat_ranges(offsets[1:] - 7, np.full(len(texts), 7))] = False
    grams = windows.astype(np.int64)[is_valid[:-7]]
    grams &= _mask(order)
    return grams, lengths_to_offsets(counts)


class TrieLevel:
    """The trie nodes at one depth, holding the next-byte counts for each context."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int):
        self.depth = depth
        self.grams, inverse = np.unique(grams & _mask(depth), return_inverse=True)
        self.counts = np.bincount(inverse, counts)
        self._nodes = run_offsets(self.grams >> 8)

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Return how often each gram's predicted byte followed its context at this depth."""
        return _lookup_sorted(self.grams, self.counts, grams & _mask(self.depth))

    def node_sum(self, values: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Sum the per-byte ``values`` over each gram's context node, returning 0 if the node does not exist."""
        starts = self._nodes[:-1]
        return _lookup_sorted(
            self.grams[starts] >> 8,
            np.add.reduceat(values, starts),
            (grams & _mask(self.depth)) >> 8,
        )


def log_probabilities(levels: list[TrieLevel], grams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each gram's predicted byte. ``levels`` are ordered from the root down.

    A node that has not seen the byte escapes to its parent, with an escape count equal to its number of candidate
    bytes. Bytes seen by the node are then excluded from the parent's candidates. After an escape from the root, all
    remaining bytes are equally likely.
    """
    log_probs = np.zeros(len(grams))
    pending = np.ones(len(grams), bool)
    excluded_count = excluded_bytes = np.zeros(len(grams))
    for level in reversed(levels):
        seen_bytes = level.node_sum(np.ones(len(level.grams)), grams)
        escape_count = seen_bytes - excluded_bytes
        total = level.node_sum(level.counts, grams) - excluded_count + escape_count
        count = level.count(grams)
        active = pending & (escape_count > 0)
        log_probs[active] += np.log10(
            np.where(count > 0, count, escape_count)[active] / total[active]
        )
        pending &= count == 0
        excluded_bytes = seen_bytes
        if level.depth:
            excluded_count = level.node_sum(
                levels[level.depth - 1].count(level.grams), grams
            )
    log_probs[pending] -= np.log10(256 - excluded_bytes[pending])
    return log_probs


def _mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or 0 if it is missing."""
    indices = np.searchsorted(keys, query_keys)
    return np.where(
        np.append(keys, -1)[indices] == query_keys, np.append(values, 0)[indices], 0
    )
