"""Helpers for processing text batches as flat NumPy arrays in Python workers.

A ragged array is stored as flattened values plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# Texts are processed in batches of this many bytes, which bounds task memory regardless of partition size.
BATCH_BYTES = 4 << 20

_LOWER_CASE = bytes(range(256)).lower()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def batch_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive lists totalling at most ``max_values`` values. A longer list gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def text_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, texts)`` batches of bounded size, replacing nulls with empty strings."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in batch_slices(lengths_to_offsets(lengths), max_bytes):
        yield row_slice, texts[row_slice].fill_null("").cast(pa.string())
        # Arrow's memory pool would otherwise retain freed memory, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string array, which must not contain nulls."""
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one list."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words. Return a flat binary array and each text's offsets into it."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(raw.translate(_LOWER_CASE, separators), np.uint8)
    return binary_array(
        word_bytes, lengths_to_offsets(ends + 1 - starts)
    ), np.searchsorted(starts, offsets)


def find_indices(keys: pa.Array, values: pa.Array) -> np.ndarray:
    """Return each key's index in ``values``, or -1 if absent.

    Keys must be distinct. The hash table is built only on ``keys``, which should be the smaller array.
    """
    key_indices = pc.index_in(values, value_set=keys).fill_null(-1).to_numpy()
    matched_positions = np.flatnonzero(key_indices >= 0)
    indices = np.full(len(keys), -1)
    indices[key_indices[matched_positions]] = matched_positions
    return indices
