"""Test language model scores against reference PPM and unigram implementations."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm import queries
from lapledger.llm.ppm import TrieLevel, byte_grams, log_probabilities
from lapledger.llm.scoring import LanguageModel, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    lower_words,
    random_text,
    sample_texts,
    table,
)
from tests.support import sample_dir


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            word for text in texts for word in [*lower_words(text), None]
        )
        self.trie = defaultdict(Counter)
        for (context, byte), count in Counter(
            step for text in texts for step in self.steps(text)
        ).items():
            for start in range(order + 1):
                self.trie[context[start:]][byte] += count

    def steps(self, text):
        data = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                symbol: count
                for symbol, count in self.trie[context[start:]].items()
                if symbol not in excluded
            }
            if counts:
                prob *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return prob
            excluded.update(counts)
        return prob / (256 - len(excluded))

    def scores(self, text):
        counts = [self.words[word] for word in [*lower_words(text), None]]
        total = self.words.total() + 0.1 * (len(self.words) + 1)
        base_score = sum(math.log10((count + 0.1) / total) for count in counts)
        score = sum(math.log10(self.probability(*step)) for step in self.steps(text))
        return len(counts), np.count_nonzero(counts), base_score, score


@pytest.mark.parametrize("context", [b"abr", b"zra", b"zza", b"zzz", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    ngrams, _ = byte_grams(pa.array(["abracadabra", "abrupt", ""]), 3)
    levels = [TrieLevel(ngrams, np.ones(len(ngrams)), depth) for depth in range(4)]
    assert (
        10 ** log_probabilities(levels, (int.from_bytes(context) << 8) + np.arange(256))
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_bytes", [(2, 0), (4, 2000), (6, 10**7)])
def test_scores_are_independent_of_broadcast_threshold(
    spark, tmp_path, order, broadcast_bytes
):
    train_texts = [
        *EDGE_CASE_TEXTS[::2],
        *(random_text(seed, 60, 150) for seed in range(12)),
    ]
    texts = [*EDGE_CASE_TEXTS, random_text(0, 60, 150), random_text(50, 60, 300)]
    LanguageModel.train(
        make_documents(spark, train_texts), str(tmp_path / "model"), order
    )
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    reference = ReferenceLanguageModel(train_texts, order)
    actual = index_by_id(
        score_texts(make_documents(spark, texts), model, broadcast_bytes)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][1:5] == pytest.approx(reference.scores(text))


def test_handles_empty_model_duplicate_rows_and_column_name_collisions(spark):
    model = LanguageModel.train(make_documents(spark, []))
    docs = table(
        spark,
        "id int, text string, words string, score string",
        [(1, "a b", "mine", "old")] * 2,
    )
    expected = {
        "id": 1,
        "words": "mine",
        "n_tokens": 3,
        "n_known": 0,
        "base_score": 0,
        "bits_per_byte": 8,
    }
    expected["score"] = -4 * math.log10(256)
    assert [row.asDict() for row in score_texts(docs, model).collect()] == [
        pytest.approx(expected)
    ] * 2
    assert score_texts(make_documents(spark, []), model).collect() == []


def test_language_model_scores_query_trains_on_90_percent_of_sample(spark):
    texts = sample_texts()
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 4
    )
    actual = index_by_id(queries.language_model_scores(spark, sample_dir("sf0.001")))
    assert (
        actual.keys() == texts.keys()
        and {doc_id for doc_id, row in actual.items() if row.held_out} == held_out
    )
    for doc_id in held_out:
        row = actual[doc_id]
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(texts[doc_id])
        )
        assert row.train_tokens == reference.words.total()
    assert np.median([actual[doc_id].bits_per_byte for doc_id in held_out]) < 3
