"""Test quality metrics against a pure-Python reference, and learned rules against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import expr

from lapledger.llm import queries
from lapledger.llm.decision_list import Condition, learn_rules
from lapledger.llm.quality import (
    EMPTY_QUALITY_RULES,
    QualityRules,
    evaluate_quality,
    drop_low_quality,
    learn_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    random_text,
    sample_texts,
    table,
)
from tests.support import sample_dir, sorted_tuples

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    fragments = ["a ", "b ", "A ", "#* ", "\n", "\t\n", "é|"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.Random(seed).choices(fragments, k=3 * seed))
            for seed in range(60)
        ),
    ]
    texts += [
        f"a b c d e {random_text(0, n_filler)} a b c d e" for n_filler in (39, 40)
    ] + [random_text(0, 9), random_text(0, 10), "a " * 6]
    evaluated = evaluate_quality(make_documents(spark, texts))
    assert sorted_tuples(evaluated.select("doc_id", *METRIC_COLUMNS)) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search(
        "Python|Arrow|Exchange",
        evaluated._jdf.queryExecution().executedPlan().toString(),
    )


def test_learn_rules_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    x, y, z = rng.random((3, 12_000))
    true_labels = ((x > 0.7) & (y <= 0.4)) | (z > 0.9)
    noisy_labels = true_labels ^ (rng.random(12_000) < 0.05)
    rules = learn_rules(
        {"x": x[:6000], "y": y[:6000], "z": z[:6000]}, noisy_labels[:6000]
    )
    held_out = {"x": x[6000:], "y": y[6000:], "z": z[6000:]}
    predicted = np.any(
        [
            np.all([condition.holds(held_out) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert len(rules) <= 4 and (predicted == true_labels[6000:]).mean() > 0.99


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {"x": rng.random(5000), "same": np.ones(5000)}, rng.random(5000) < 0.1
        )
        == []
    )


def test_reports_first_matching_rule_and_leaves_kept_rows_unchanged(spark):
    rules = [
        (Condition("symbols_per_word", True, 0.5), Condition("words", False, 20)),
        (Condition("words", True, 15),),
    ]
    texts = [
        random_text(0, 18).replace("w", "#"),
        random_text(0, 30).replace("w", "#"),
        random_text(0, 12),
        random_text(0, 12),
        None,
    ]
    docs = table(
        spark,
        "text string, kept string, row int",
        [(text, "mine", 1) for text in texts],
    )
    assert [
        (row.kept, row.rejected_by)
        for row in evaluate_quality(docs, QualityRules(rules)).collect()
    ] == [
        (False, "symbols_per_word > 0.5 AND words <= 20"),
        (False, "words > 15"),
        (True, None),
        (True, None),
        (False, None),
    ]
    assert (
        sorted_tuples(drop_low_quality(docs, QualityRules(rules)))
        == [(texts[2], "mine", 1)] * 2
    )


def test_learned_rules_generalize_to_held_out_labels(spark):
    docs, labels = (
        queries.read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id < 500").drop("toxic"))
    held_out = evaluate_quality(
        docs.join(labels.filter("doc_id >= 500"), "doc_id"), rules
    ).collect()
    accuracy = np.mean([row.kept == row.quality for row in held_out])
    assert (
        accuracy > 0.93
        and accuracy
        > np.mean([row.base_failed != row.quality for row in held_out]) + 0.03
    )


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark):
    docs, labels = (
        queries.read_table(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id < 5000"))
    held_out = evaluate_quality(
        docs.join(labels.filter("doc_id >= 5000 AND quality = 1"), "doc_id"), rules
    )
    keep_rates = dict(
        held_out.filter("NOT base_failed")
        .groupBy("toxic")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert keep_rates[0] > 0.98 and keep_rates[1] < 0.25


def test_flagged_words_match_whole_words_ignoring_case_and_punctuation(spark):
    # The insults in these tests are made up.
    texts = [
        'Zorp, "ZORP!" zorp',
        "zorps un-zorp zo rp",
        "(ÉGAD)\n\tzorp.",
        "... !",
        "",
        None,
    ]
    evaluated = evaluate_quality(
        make_documents(spark, texts), QualityRules(flagged_words=("zorp", "égad"))
    )
    assert sorted_tuples(evaluated.select("doc_id", "n_flagged")) == list(
        enumerate([3, 0, 2, 0, 0, 0])
    )


def test_near_duplicates_of_toxic_text_do_not_flag_its_entire_vocabulary(spark):
    # Made-up insults appear in 30 texts with no quality label and in 60 near-duplicates of another text.
    texts = [random_text(seed, 50) for seed in range(200)]
    texts += [f"{random_text(seed, 50)} Zorp!" for seed in range(200, 230)]
    texts += [f"{random_text(999, 300, 10**9)} blarg copy{i}" for i in range(60)]
    labels = [
        (doc_id, 1 if doc_id < 200 else None, int(doc_id >= 200))
        for doc_id in range(len(texts))
    ] + [(200, None, 0)]
    rules = learn_quality_rules(
        make_documents(spark, texts),
        table(spark, f"{LABELS_SCHEMA}, toxic int", labels),
    )
    assert {"zorp", "blarg"} <= set(rules.flagged_words) and len(
        rules.flagged_words
    ) <= 6

    unseen_texts = [
        random_text(1000, 50),
        f"zorp {random_text(1001, 50)}",
        f"{random_text(1002, 50)} blarg",
    ]
    assert sorted_tuples(
        drop_low_quality(make_documents(spark, unseen_texts), rules).select("doc_id")
    ) == [(0,)]


def test_learns_no_rules_without_usable_labels_or_documents(spark):
    labels = table(spark, LABELS_SCHEMA, [(0, None), (None, 0), (1, 0), (1, 1), (9, 0)])
    assert (
        learn_quality_rules(make_documents(spark, [random_text(0, 20), None]), labels)
        == EMPTY_QUALITY_RULES
    )
    assert (
        learn_quality_rules(make_documents(spark, []), table(spark, LABELS_SCHEMA, []))
        == EMPTY_QUALITY_RULES
    )
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_quality_verdicts_query_matches_reference(spark):
    actual = index_by_id(queries.quality_verdicts(spark, sample_dir("sf0.001")))
    expected = {
        doc_id: reference_quality_metrics(text)
        for doc_id, text in sample_texts().items()
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == expected
    assert not any(row.kept and row.base_failed for row in actual.values())
