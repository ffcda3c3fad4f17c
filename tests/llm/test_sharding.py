"""Test that shuffling preserves all rows, balances the shards and produces an unbiased order."""

import zlib
from collections import Counter

import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.sharding import sample_transfer_counts, shuffle_into_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, sample_texts, table
from tests.support import sample_dir, sorted_tuples


def assert_even_and_gapless(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }
    expected = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_transfer_counts_match_both_marginals(scale):
    sources = np.array([5, 0, 17, 1, 7]) * scale
    targets = np.array([10, 0, 11, 9]) * scale
    matrix = np.array(
        [
            sample_transfer_counts(sources, targets, source, seed=3)
            for source in range(5)
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == sources).all()
        and (matrix.sum(axis=0) == targets).all()
    )


def test_transfer_count_follows_hypergeometric_distribution():
    frequencies = Counter(
        sample_transfer_counts(np.array([2, 3, 5]), np.array([4, 6]), 1, seed)[0]
        for seed in range(3000)
    )
    assert [frequencies[k] / 3000 for k in range(4)] == pytest.approx(
        [20 / 120, 60 / 120, 36 / 120, 4 / 120], abs=0.03
    )


@pytest.mark.parametrize("copies, shards", [(7, 8), (1, 40), (0, 3)])
def test_assigns_shard_and_slot_to_edge_case_and_duplicate_rows(spark, copies, shards):
    rows = [(None, text, "mine", 1, 2) for text in EDGE_CASE_TEXTS] * copies
    docs = table(
        spark, "doc_id bigint, text string, row string, `tar.get` int, Shard int", rows
    )
    shuffled = shuffle_into_shards(docs, shards)
    assert shuffled.columns == ["doc_id", "text", "row", "tar.get", "shard", "slot"]
    actual = shuffled.collect()
    assert sorted_tuples(row[:4] for row in actual) == sorted_tuples(
        row[:4] for row in rows
    )
    assert_even_and_gapless(actual, shards)


def test_order_is_deterministic_per_seed_and_uncorrelated_with_input(spark):
    def get_shuffled_ids(seed):
        shuffled = shuffle_into_shards(spark.range(8000, numPartitions=5), 4, seed)
        return np.array(
            [
                row_id
                for *_, row_id in sorted_tuples(shuffled.select("shard", "slot", "id"))
            ]
        )

    ids = get_shuffled_ids(1)
    assert (ids == get_shuffled_ids(1)).all() and (
        ids != get_shuffled_ids(2)
    ).mean() > 0.99
    assert abs(np.corrcoef(ids, np.arange(8000))[0, 1]) < 0.04
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.04


def test_shuffled_shards_query_returns_sizes_and_checksums(spark):
    actual = index_by_id(queries.shuffled_shards(spark, sample_dir("sf0.001")))
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts().items()
    }
    assert {
        doc_id: (row.size, row.text_crc32) for doc_id, row in actual.items()
    } == expected
    assert_even_and_gapless(list(actual.values()), 8)
