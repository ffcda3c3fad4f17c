"""Uniform random shuffle into exactly sized shards, using one exchange and no global sort.

Based on Gustedt, "Efficient sampling of random permutations" (2008). A communication matrix specifies how many rows
each input partition sends to each target partition. Sampling it from the hypergeometric distribution and permuting
locally before and after the exchange makes every row order equally likely.

Target partitions are equal slices of a shard, one per task, so shards can be arbitrarily large. The full matrix is
never materialized: each task derives its own row from the seed.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from lapledger.llm.arrays import struct_array
from lapledger.llm.plumbing import pack_row_struct, ship_library, shuffle_partitions
from lapledger.operators.ordering import row_index_in_partition
from lapledger.runtime import materialize


def shuffle_into_shards(df: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot`` within it. Shard sizes differ by at most one.

    Assignment ignores column values, so nulls, long texts and duplicates are treated like any other row and there is
    no key skew. Empty input gives empty output. Existing ``shard`` and ``slot`` columns are replaced. The order is
    deterministic for a given seed, input partitioning and number of shuffle partitions.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    spark = df.sparkSession
    ship_library(spark)
    # Materialize rows with their positions so that a retried task routes them the same way as the first attempt.
    position_cols = [
        spark_partition_id().alias("source"),
        row_index_in_partition().alias("place"),
    ]
    indexed_df = materialize(
        df.select(pack_row_struct(df, "shard", "slot"), *position_cols)
    )
    row_counts = dict(indexed_df.groupBy("source").count().collect())
    source_sizes = np.array(
        [row_counts.get(source, 0) for source in range(max(row_counts, default=0) + 1)]
    )

    slices_per_shard = -(-max(len(source_sizes), shuffle_partitions(spark)) // shards)
    sizes = np.array(
        [
            _balanced_sizes(size, slices_per_shard)
            for size in _balanced_sizes(source_sizes.sum(), shards)
        ]
    )
    routed_df = indexed_df.withColumn(
        "route", _assign_slice(source_sizes, sizes, seed)
    ).select("row", "source", "place", "route.*")
    window = Window.partitionBy("target").orderBy(
        xxhash64(lit(seed), "source", "place"), "source", "place"
    )
    slot = col("first_slot") + row_number().over(window) - 1
    return routed_df.repartitionById(sizes.size, "target").select(
        "row.*", "shard", slot.alias("slot")
    )


def sample_transfer_counts(
    source_sizes: np.ndarray, capacities: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample how many rows ``source`` sends to each target, given the row counts of all sources and targets.

    The source range is bisected repeatedly, sampling each half's share of the target capacities. Each draw is seeded
    by its position in the bisection tree, so all tasks get the same result for the draws they share.
    """
    low, high = 0, len(source_sizes)
    while high - low > 1:
        mid = (low + high) // 2
        left_counts = _hypergeometric(
            np.random.default_rng([seed, low, high]),
            capacities,
            int(source_sizes[low:mid].sum()),
        )
        low, high, capacities = (
            (low, mid, left_counts)
            if source < mid
            else (mid, high, capacities - left_counts)
        )
    return capacities


def _hypergeometric(
    rng: np.random.Generator, population: np.ndarray, num_draws: int
) -> np.ndarray:
    """Return per-category counts for ``num_draws`` draws without replacement. NumPy's sampler is limited to 1e9 items.

    Each round selects every item with the same probability. If too many are selected, sampling continues within the
    selection; otherwise all are accepted. Items are treated symmetrically, so every subset is equally likely.
    """
    counts = np.zeros_like(population)
    while num_draws:
        selected = rng.binomial(population, num_draws / population.sum())
        if selected.sum() > num_draws:
            population = selected
        else:
            counts = counts + selected
            population = population - selected
            num_draws = num_draws - selected.sum()
    return counts


def _balanced_sizes(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _assign_slice(source_sizes: np.ndarray, sizes: np.ndarray, seed: int) -> Column:
    """Assign each row to a target slice. ``sizes`` is a matrix of row counts indexed by (shard, slice)."""
    shard_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes.shape[1])
    first_slots = (sizes.cumsum(axis=1) - sizes).ravel()

    def route(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def sample_targets(source: int) -> np.ndarray:
            targets = np.repeat(
                np.arange(sizes.size),
                sample_transfer_counts(source_sizes, sizes.ravel(), source, seed),
            )
            return np.random.default_rng([seed, source, source + 1]).permutation(
                targets
            )

        for batch in batches:
            sources, row_indices = (column.to_numpy() for column in batch)
            targets = np.empty(len(row_indices), np.int32)
            for source_id in np.unique(sources):
                targets[sources == source_id] = sample_targets(int(source_id))[
                    row_indices[sources == source_id]
                ]
            yield struct_array(
                target=targets,
                shard=shard_ids[targets],
                first_slot=first_slots[targets],
            )

    return arrow_udf(route, "struct<target: int, shard: int, first_slot: bigint>")(
        "source", "place"
    )
