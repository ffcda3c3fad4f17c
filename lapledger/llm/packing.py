"""Bin-pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

A sequence holds at most two chunks longer than a third of the capacity. These large chunks are paired greedily,
longest first, each with the longest chunk that still fits. The smaller chunks are then placed by best-fit
decreasing.

Chunks of equal length are interchangeable, so the plan is computed from the length histogram, one run of identical
sequences at a time. The sizes of the histogram and the plan are bounded by the capacity rather than the corpus, but
the result is the same as packing the whole corpus at once.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from lapledger.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from lapledger.llm.plumbing import pack_row_struct, map_text_batches, ship_library
from lapledger.llm.tokens import ENCODE_BATCH_BYTES, shared_encoder
from lapledger.operators.ordering import with_sorted_index
from lapledger.runtime import materialize

CAPACITY = 2048


class Placement(NamedTuple):
    """A run of ``sequences`` consecutive sequences, with ``each`` chunks of ``length`` per sequence from ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into full-capacity chunks and a remainder.

    Returns ``doc_id``, the zero-based chunk index ``piece``, ``start`` within the document, ``length``, and the token
    ``ids`` as little-endian 32-bit integers. A null or empty text yields one chunk containing only ``end_id``. Every
    row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def encode_chunks(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder().encode(texts, end_id)
        counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], counts) + capacity * concat_ranges(
            np.zeros_like(counts), counts
        )
        return list_array(
            binary_array(ids, np.append(starts, len(ids))), lengths_to_offsets(counts)
        )

    chunks = posexplode(
        map_text_batches(docs, encode_chunks, "array<binary>", ENCODE_BATCH_BYTES)
    ).alias("piece", "ids")
    return docs.select("doc_id", chunks).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        "length(ids) div 4 AS length",
        "ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, replacing any columns with those names.

    Chunks are contiguous within a sequence. Chunks of equal ``length`` are placed in ``doc_id`` and ``piece`` order,
    and duplicate rows are placed separately. Empty input returns no rows. Raises ``ValueError`` if a length is null
    or not between 1 and the capacity.
    """
    ship_library(chunks.sparkSession)
    sort_keys = ["length", "doc_id", "piece"]
    row_id = monotonically_increasing_id().alias("row_id")
    materialized = materialize(
        chunks.select(
            pack_row_struct(chunks, "sequence_id", "offset"), *sort_keys, row_id
        )
    )
    length_counts = dict(
        materialized.groupBy(expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    )
    if 0 in length_counts:
        raise ValueError(
            f"{length_counts[0]} pieces have no length between 1 and {capacity}"
        )
    plan = plan_packing(
        [length_counts.get(length, 0) for length in range(capacity + 1)]
    )
    # Sort only the keys, so the token ids are shuffled just once, in the join with their placements.
    placements = with_sorted_index(materialized.drop("row"), sort_keys, "rank").select(
        "row_id", _lookup_placement(plan).alias("place")
    )
    return (
        materialized.select("row", "row_id")
        .join(placements.hint("shuffle_hash"), "row_id")
        .select("row.*", "place.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def plan_packing(histogram: list[int]) -> list[Placement]:
    """Plan how to pack ``histogram[length]`` chunks of each length, with a capacity of ``len(histogram) - 1``."""
    remaining = list(histogram)
    capacity = len(remaining) - 1
    placements, gaps = _place_large_chunks(remaining, capacity)
    next_sequence = sum(n_sequences for _, _, n_sequences in gaps)
    gaps = sorted([*gaps, (capacity, next_sequence, sum(remaining))])
    for length in range(capacity // 3, 0, -1):
        while remaining[length]:
            gap, first_sequence, n_available = gaps.pop(bisect_left(gaps, (length,)))
            per_sequence = min(gap // length, remaining[length])
            n_filled = min(n_available, remaining[length] // per_sequence)
            placements.append(
                Placement(
                    length, first_sequence, n_filled, per_sequence, capacity - gap
                )
            )
            remaining[length] -= n_filled * per_sequence
            insort(gaps, (gap - per_sequence * length, first_sequence, n_filled))
            if n_filled < n_available:
                insort(gaps, (gap, first_sequence + n_filled, n_available - n_filled))
    return sorted(placements)


def _place_large_chunks(
    remaining: list[int], capacity: int
) -> tuple[list[Placement], list[tuple[int, int, int]]]:
    """Place the large chunks, decrementing their counts in ``remaining`` in place.

    Returns their placements and the leftover space as runs of (gap, first sequence, number of sequences).
    """
    placements, gaps, next_sequence = [], [], 0
    for length in range(capacity, capacity // 3, -1):
        while remaining[length]:
            candidate_lengths = range(min(length, capacity - length), capacity // 3, -1)
            paired_length = next(
                (
                    other
                    for other in candidate_lengths
                    if remaining[other] > (other == length)
                ),
                0,
            )
            n_sequences = remaining[length]
            if paired_length:
                n_sequences = (
                    n_sequences // 2
                    if paired_length == length
                    else min(n_sequences, remaining[paired_length])
                )
                placements.append(
                    Placement(paired_length, next_sequence, n_sequences, 1, length)
                )
                remaining[paired_length] -= n_sequences
            placements.append(Placement(length, next_sequence, n_sequences, 1, 0))
            remaining[length] -= n_sequences
            gaps.append((capacity - length - paired_length, next_sequence, n_sequences))
            next_sequence += n_sequences
    return placements, gaps


def _lookup_placement(plan: list[Placement]) -> Column:
    """Look up a chunk's sequence and offset by its ``rank``. Both the ranks and the plan are ordered by length."""
    length, first_sequence, n_sequences, per_sequence, offset = (
        np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    )
    first_ranks = lengths_to_offsets(n_sequences * per_sequence)

    def locate_chunks(ranks: pa.Array) -> pa.Array:
        idx = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        sequence, slot = np.divmod(
            ranks.to_numpy() - first_ranks[idx], per_sequence[idx]
        )
        return struct_array(
            sequence_id=first_sequence[idx] + sequence,
            offset=offset[idx] + slot * length[idx],
        )

    return arrow_udf(locate_chunks, "struct<sequence_id: bigint, offset: bigint>")(
        "rank"
    )
