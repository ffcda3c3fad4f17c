"""Test that grammar compression and token files round-trip losslessly, for both full and random-access reads."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapledger.llm import queries
from lapledger.llm.grammar import Grammar, _sort_with_indices
from lapledger.llm.token_files import read_documents, read_span, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    sample_texts,
    table,
    tokenizer_file,
)
from tests.support import sample_dir, sorted_tuples
from tests.support import settings as spark_settings

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_token_stream(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER_FILE))
    start = 0
    for doc_id, text in sorted_tuples(rows):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(1, 12),
    st.integers(0, 300),
    st.integers(0, 800),
)
def test_grammar_round_trips_any_sequence_and_slice(pattern, repeats, start, stop):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = Grammar.compress(ids)
    assert grammar.decode().tolist() == pattern * repeats
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_replaces_more_frequent_of_two_overlapping_pairs():
    ids = [
        token for n in range(9) for token in ([1, 2, 3] if n < 4 else [2, 3]) + [10 + n]
    ]
    grammar = Grammar.compress(np.array(ids))
    assert (grammar.first_rule, grammar.rules.tolist(), grammar.lengths.tolist()) == (
        19,
        [[2, 3], [1, 19]],
        [2, 3],
    )


@pytest.mark.parametrize("motif", [[5], list(range(100))])
def test_repetitive_input_compresses_to_few_symbols(motif):
    grammar = Grammar.compress(np.resize(motif, 50_000))
    assert len(grammar.symbols) + grammar.rules.size < 300


@pytest.mark.parametrize("bound", [10, 2**62])
def test_sort_with_indices_works_with_or_without_spare_bits(bound):
    assert [
        part.tolist() for part in _sort_with_indices(np.array([7, 2, 9, 0]), bound)
    ] == [[0, 2, 7, 9], [3, 1, 0, 2]]


def test_edge_case_rows_round_trip_in_order_across_files_and_shards(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, 80, 30) for seed in range(30))]
    rows = [((17 * i) % 43 - 5, text) for i, text in enumerate(texts)] + [
        (None, "no id"),
        (99, "twin"),
    ] * 2
    docs = table(
        spark, "doc_id bigint, text string, part int", [(*row, 1) for row in rows]
    )
    path = str(tmp_path / "ids")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs, path, tokenizer_file(BYTE_TOKENIZER_FILE), shard_tokens=400
        )
    expected = list(reference_token_stream(rows))
    assert (
        len(list((tmp_path / "ids").glob("part-*"))) > 3
        and sorted_tuples(read_documents(spark, path)) == expected
    )

    stream = b"".join(ids for *_, ids in expected)
    for start, stop in [(0, 1), (333, 4321), (len(stream) // 4 - 3, 10**9), (50, 50)]:
        parts = sorted_tuples(read_span(spark, path, start, stop))
        assert b"".join(ids for _, ids in parts) == stream[4 * start : 4 * stop]


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        make_documents(spark, []),
        str(tmp_path / "ids"),
        tokenizer_file(BYTE_TOKENIZER_FILE),
    )
    assert read_documents(spark, str(tmp_path / "ids")).collect() == []


def test_token_file_contents_query_matches_reference(spark):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_token_stream(sample_texts().items())
    ]
    assert (
        sorted_tuples(queries.token_file_contents(spark, sample_dir("sf0.001")))
        == expected
    )
