"""Tests for the generic operators against plain Python reference implementations."""

import itertools
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from lapledger.operators import ordering, profiling, quantiles, sketches
from lapledger.operators.graph import connected_components
from lapledger.operators.quantiles import exact_quantiles
from lapledger.operators.similarity import find_similar_spellings
from lapledger.runtime import Scratch
from tests.support import make_dataframe, settings, collect_tuples, sorted_tuples

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_index_preserves_order_across_empty_partitions(spark):
    df = spark.range(100, numPartitions=10).filter("id NOT BETWEEN 15 AND 44")
    assert collect_tuples(ordering.with_row_index(df, "n")) == list(
        enumerate([*range(15), *range(45, 100)])
    )


def test_sorted_index_spreads_skewed_key_across_partitions(spark):
    df = spark.range(8000, numPartitions=8).select(
        expr("if(id % 4 = 0, id, 4001) AS key")
    )
    with settings(spark, NO_PARTITION_COALESCING):
        indexed_df = ordering.with_sorted_index(df, ["key"], "n")
    assert collect_tuples(indexed_df) == list(
        enumerate(sorted(key for (key,) in collect_tuples(df)))
    )
    assert (
        max(
            size
            for _, size in collect_tuples(
                indexed_df.groupBy(spark_partition_id()).count()
            )
        )
        < 3000
    )


def test_rank_handles_ties_and_null_group_keys(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 2, None]), rng.choice([0.0, -0.0, 1.5, 9.0]), rng.randrange(3))
        for _ in range(200)
    ]
    df = make_dataframe(spark, "year int, points double, wins int", rows)
    expected = [
        (*row, 1 + sum(other[0] == row[0] and other[1:] > row[1:] for other in rows))
        for row in rows
    ]
    assert sorted_tuples(
        ordering.with_rank(df, ["year"], ["points", "wins"], "rank", True)
    ) == sorted_tuples(expected)


@pytest.mark.parametrize("max_group_rows", [5, quantiles.MAX_SORTED_ROWS])
def test_exact_quantiles_match_numpy(spark, monkeypatch, max_group_rows):
    monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", max_group_rows)
    rng = random.Random(2)
    groups = {
        "one": [3.0],
        "four": [1.0, 2.0, 3.0, 10.0],
        "ties": [0.0] * 300 + [-0.0, 5.0, -5.0],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(200)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-8, 30) for _ in range(301)],
        None: [rng.gauss(90_000, 900) for _ in range(500)],
    }
    probabilities = {"low": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "high": 1.0}
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    actual_df = exact_quantiles(
        make_dataframe(spark, "name string, x double", rows),
        ["name"],
        "x",
        probabilities,
    )
    assert {name: values for name, *values in collect_tuples(actual_df)} == {
        name: pytest.approx(
            list(np.quantile(values, list(probabilities.values()))), rel=1e-13
        )
        for name, values in groups.items()
    }


def test_describe_handles_columns_with_few_or_no_values(spark):
    rows = [(1, 7.0, None), (2, float("nan"), None), (3, None, None), (10, None, None)]
    assert sorted_tuples(
        profiling.describe_numeric(
            make_dataframe(spark, "a int, b double, c int", rows)
        )
    ) == [
        ("a", 4, 4.0, pytest.approx(4.0824829), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("b", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("c", 0, *[None] * 7),
    ]


def test_summaries_of_skewed_narrow_and_signed_columns_match_numpy(spark):
    rng = np.random.default_rng(0)
    columns = {
        "hot": rng.zipf(2, 998) * 1.0,
        "narrow": 1e9 + rng.random(998),
        "signed": rng.normal(0, 50, 998),
    }
    df = make_dataframe(
        spark,
        "hot double, narrow double, signed double",
        np.column_stack(list(columns.values())).tolist(),
    )
    summaries = collect_tuples(profiling.describe_numeric(df))
    assert sorted(name for name, *_ in summaries) == list(columns)
    for name, count, mean, stddev, *quantile_values in summaries:
        values = columns[name]
        assert (count, mean, stddev) == pytest.approx(
            (998, values.mean(), values.std(ddof=1))
        )
        assert quantile_values == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-14
        )
    assert profiling.describe_numeric(
        make_dataframe(spark, "name string", [("a",)])
    ).isEmpty()


def test_distinct_estimates_are_within_five_percent(spark):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "id",
        "string(id % 3000) AS text",
        "get(array('a', 'A', ''), int(id % 4)) AS code",
        "int(NULL) AS none",
    )
    assert collect_tuples(sketches.approx_distinct_counts(df)) == [
        ("id", 200_000, pytest.approx(200_000, rel=0.05)),
        ("text", 200_000, pytest.approx(3000, rel=0.05)),
        ("code", 150_000, 3),
        ("none", 0, 0),
    ]


def test_frequent_values_finds_heavy_hitters_in_long_tailed_data(spark):
    values = (
        [-1] * 20_000 + [-2] * 600 + [-3] * 299 + list(range(39_101)) + [None] * 90_000
    )
    random.Random(3).shuffle(values)
    df = make_dataframe(
        spark, "id bigint, none string", [(value, None) for value in values]
    ).repartition(4)
    assert sorted_tuples(sketches.frequent_values(df, df.columns)) == [
        ("id", "-1", pytest.approx(20_000, abs=300), 60_000),
        ("id", "-2", pytest.approx(600, abs=300), 60_000),
    ]


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:300]
    paired = nodes[300:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *zip(paired[::2], paired[1::2], strict=True),
    ]
    groups = [chain, star, *zip(paired[::2], paired[1::2], strict=True)]
    with Scratch(spark) as scratch:
        actual = sorted_tuples(
            connected_components(
                make_dataframe(spark, "a bigint, b bigint", edges * 2), scratch
            )
        )
    assert actual == sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similar_spellings_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(5)
    rows = [
        (rng.randrange(2), "".join(rng.choices("aé🏁", k=rng.randint(1, 8))))
        for _ in range(250)
    ]
    sorted_rows = sorted(set(rows), key=lambda row: (len(row[1]), row[1]))
    expected = [
        (block, a, b, edits(a, b))
        for (block, a), (other_block, b) in itertools.combinations_with_replacement(
            sorted_rows, 2
        )
        if block == other_block and edits(a, b) <= max_edits
    ]
    actual_df = find_similar_spellings(
        make_dataframe(spark, "block int, name string", rows),
        ["block"],
        "name",
        max_edits,
    )
    assert Counter(collect_tuples(actual_df)) == Counter(expected)
