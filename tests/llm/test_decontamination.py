"""Tests for benchmark decontamination, checked against a brute-force n-gram reference implementation."""

import hashlib
import pickle
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm import queries
from lapledger.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    mark_contamination,
)
from lapledger.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    lower_words,
    random_text,
    sample_rows,
    sample_texts,
    table,
)
from tests.support import sample_dir, collect_tuples, sorted_tuples

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def reference_contamination(texts, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = lower_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 12, min(len(words), 1))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for text in texts:
        words = lower_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield len(words), sorted(hit_positions), sorted(map(str, matched_ids)), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("length, alphabet", [(1, 50), (2, 9), (5, 3), (13, 2)])
def test_pattern_set_finds_all_occurrences(length, alphabet):
    rng = np.random.default_rng(length)
    text = rng.integers(alphabet, size=5000)
    patterns = np.unique(rng.integers(alphabet, size=(30, length)), axis=0)
    pattern_set = PatternSet(
        patterns.ravel(), length * np.arange(len(patterns)), length
    )
    actual = [
        pair
        for batch in pattern_set.find(text)
        for pair in np.column_stack(batch).tolist()
    ]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    assert (
        sorted(actual)
        == np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
        != []
    )


@pytest.mark.parametrize("part_bytes", [150, 10**6])
def test_single_and_multi_pass_search_match_reference_on_edge_cases(spark, part_bytes):
    long_text = random_text(1, 20)
    excerpt = " ".join(long_text.split()[3:16])
    items = [
        (10, long_text),
        (9, long_text),
        (10, long_text),
        (2, "Two, words!"),
        (3, "é"),
        (None, "again again"),
    ]
    items += [(5, None), (6, "?")]
    texts = [
        *EDGE_CASE_TEXTS,
        excerpt.upper().replace(" ", " - "),
        f"{random_text(2, 247)} {excerpt}",
        f"{random_text(2, 248)} {excerpt}",
        excerpt.rpartition(" ")[0],
        excerpt.rpartition(" ")[2],
        *(
            " ".join(
                random.Random(seed).choices(
                    [long_text, excerpt, "two", "words", "x"], k=9
                )
            )
            for seed in range(9)
        ),
    ]
    docs = make_documents(spark, texts).coalesce(1)
    actual = index_by_id(
        mark_contamination(
            docs, table(spark, ITEMS_SCHEMA, items), part_bytes=part_bytes
        )
    )
    assert [actual[doc_id][2:] for doc_id in range(len(texts))] == list(
        reference_contamination(texts, items)
    )
    assert [
        actual[len(EDGE_CASE_TEXTS) + offset].contaminated for offset in range(4)
    ] == [True, True, False, False]


def test_index_distinguishes_items_with_common_suffix_and_stays_compact():
    items = [
        f"{random_text(seed, 30)} which of the following" for seed in range(20_000)
    ]
    index = BenchmarkIndex(pa.array(map(str, range(len(items)))), pa.array(items), 13)
    actual = index.search(
        pa.array([f"{random_text(-1, 5)} which of the following " * 5000, items[77]])
    ).to_pylist()
    assert [(len(row["hit_words"]), row["item_ids"]) for row in actual] == [
        (0, []),
        (34, ["77"]),
    ]
    assert len(pickle.dumps(index)) < 10 * sum(map(len, items))


def test_multi_pass_search_persists_hits_without_text(spark):
    items = [(seed, random_text(seed, 13)) for seed in range(4)]
    texts = [" ".join(text for _, text in items)] * 3 + ["clean"]
    marked = mark_contamination(
        make_documents(spark, texts), table(spark, ITEMS_SCHEMA, items), part_bytes=110
    )
    assert [row[2:] for _, row in sorted(index_by_id(marked).items())] == list(
        reference_contamination(texts, items)
    )
    saved_hits = spark.read.parquet(*marked.inputFiles())
    assert (saved_hits.columns, saved_hits.count()) == (
        ["digest", "hit_words", "item_ids"],
        1,
    )


def test_handles_column_name_collisions_and_duplicate_rows(spark):
    rows = [
        ("clean", "mine", 1, 2),
        ("a test", "mine", 1, 2),
        (None, None, None, None),
    ] * 2
    docs = table(spark, "text string, contaminated string, row int, earlier int", rows)
    items = [(1, "A TEST")]
    assert sorted_tuples(
        drop_contaminated(docs, table(spark, ITEMS_SCHEMA, items))
    ) == sorted_tuples([rows[0], rows[2]] * 2)
    marked = mark_contamination(docs, table(spark, ITEMS_SCHEMA, items))
    assert marked.columns == [
        "text",
        "row",
        "earlier",
        "n_words",
        "hit_words",
        "item_ids",
        "contaminated",
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_tuples(
        mark_contamination(make_documents(spark, ["a"]), table(spark, ITEMS_SCHEMA, []))
    ) == [(0, "a", 1, [], [], False)]
    assert (
        collect_tuples(
            mark_contamination(
                make_documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
            )
        )
        == []
    )


def test_query_returns_counts_and_item_id_checksum(spark):
    texts = sample_texts()
    items = [tuple(item.values()) for item in sample_rows("benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, hit_positions, matched_ids, contaminated) in zip(
            texts, reference_contamination(texts.values(), items), strict=True
        )
    ]
    assert sorted_tuples(
        queries.benchmark_contamination(spark, sample_dir("sf0.001"))
    ) == sorted_tuples(expected)
