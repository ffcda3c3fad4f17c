"""Test secret detection rules, the CNN classifier and redaction. All credentials here are fake and grant no access."""

import hashlib
import re
import tracemalloc

import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.char_cnn import ForwardPass, SecretClassifier, initial_weights
from lapledger.llm.secret_examples import generated_findings
from lapledger.llm.secret_patterns import find_candidate_spans, extract_with_context
from lapledger.llm.secret_scan import (
    find_secrets,
    label_by_rules,
    redact_secrets,
    train_secret_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    sample_texts,
    table,
)
from tests.support import sample_dir, collect_tuples, sorted_tuples

HEX_SECRET = "3f9a0c71be5d4428a6e1907cd2b8f315"
PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_secret_scan(text):
    matches = [
        (match.start(1), rank, match.end(1), kind)
        for rank, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_secret_classifier(label_by_rules(make_documents(spark, [])))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in initial_weights(rng).items()
    }
    examples = [("pwd = ", "x7Kq9aaaaaaaa", " é"), ("", "2024-01-05", "")]
    score_gradients = np.array([1.0, -0.5])
    for name, gradient in (
        ForwardPass(weights, examples).gradients(score_gradients).items()
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        scores_plus, scores_minus = (
            ForwardPass(weights | {name: weights[name] + delta}, examples).scores
            for delta in (step, -step)
        )
        assert (scores_plus - scores_minus) @ score_gradients / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_recall_precision_and_calibration_on_unseen_examples(classifier):
    labelled = [
        (
            extract_with_context(text, start, end),
            is_secret and start < value_end and value_start < end,
        )
        for text, value_start, value_end, is_secret in generated_findings(3000, seed=99)
        for start, end in find_candidate_spans(text)
    ]
    is_secret = np.array([label for _, label in labelled])
    probabilities = classifier.probabilities([example for example, _ in labelled])
    predicted = probabilities >= classifier.threshold
    assert predicted[is_secret].mean() > 0.98 and is_secret[predicted].mean() > 0.97
    assert (
        abs(probabilities.mean() - is_secret.mean()) < 0.01
        and ((probabilities - is_secret) ** 2).mean() < 0.01
    )


def test_rule_based_findings_match_reference(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        f"🏁 é TOKEN = '{HEX_SECRET}' and again {HEX_SECRET[:23]} {HEX_SECRET[:24]}",
        'token=abc secret:token=abcdef ApiKey": "short passwd=\tabcdefg ſecret=abcdefg toKen=abcdefg',
        "AKIA" + "X" * 15 + " xAKIA" + "7" * 24,
        "filler " * 20_000 + "deadbeef" * 3,
    ]
    actual = index_by_id(find_secrets(make_documents(spark, texts), classifier))
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in actual[doc_id].secrets if span.kind != "model"
        ] == reference_secret_scan(text)


def test_classifier_detects_secrets_missed_by_rules_without_false_positives(
    spark, classifier
):
    secrets = [
        ("Use {} to log in.", "Zk8qP2vXr7LmT4bN9cWy6HsJ3dFg5aQe"),
        ("export NPM_AUTH={}", "npm_Qw7Er9Ty2Ui4Op6As8Df1Gh3Jk5Lz0XcVb"),
        ("connect to mysql://admin:{}@db.example.org now", "t9#Kp2vLq8w"),
        ('pwd = "{}"', "Rb7!xq2Zm4"),
        ("token = '{}', all of it", HEX_SECRET),
    ]
    benign_texts = [
        "See AbstractSingletonProxyFactory in /usr/share/docs/guide_v2.txt",
        "Order 4929174550382716 shipped on 2024-03-17T09:15:00.000Z from 192.168.104.227",
        "request 123e4567-e89b-12d3-a456-426614174000 was mailed to johanna.84@mail7.example.com",
        "Note: nothing here is private",
        None,
    ]
    texts = [template.format(value) for template, value in secrets] + benign_texts * 2
    docs = table(
        spark, "text string, secrets string", [(text, "mine") for text in texts]
    )
    expected = [
        template.format("[SECRET]") for template, _ in secrets
    ] + benign_texts * 2
    assert collect_tuples(redact_secrets(docs, classifier)) == [
        (text, "mine") for text in expected
    ]
    assert find_secrets(make_documents(spark, []), classifier).collect() == []


def test_fully_redacts_long_texts_with_many_secrets_or_dots(spark, classifier):
    lines = [
        f"é {hashlib.sha1(b'%d' % number).hexdigest()}\n" for number in range(40_000)
    ]
    dots = "1 " + "." * 1_000_000
    redacted = redact_secrets(
        make_documents(spark, ["".join(lines), f"{dots} {HEX_SECRET}"]), classifier
    )
    assert sorted_tuples(redacted) == [
        (0, "é [SECRET]\n" * len(lines)),
        (1, f"{dots} [SECRET]"),
    ]


def test_scores_large_candidate_in_bounded_memory_without_truncation():
    untrained = SecretClassifier(
        initial_weights(np.random.default_rng(0)), 0.1, 0.0, 0.5
    )
    examples = [
        ("a", "b", "c"),
        ("src=", "a" * 70_000 + HEX_SECRET, " end"),
        ("src=", "a" * 70_032, " end"),
    ]
    unchunked_probs = 1 / (
        1 + np.exp(-0.1 * ForwardPass(untrained.weights, examples).scores)
    )
    assert untrained.probabilities(examples) == pytest.approx(unchunked_probs, abs=1e-5)
    assert abs(unchunked_probs[1] - unchunked_probs[2]) > 1e-4

    tracemalloc.start()
    untrained.probabilities([("", HEX_SECRET * 62_500, "")])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100e6


def test_rules_label_only_unambiguous_candidates(spark):
    docs = make_documents(
        spark,
        [
            f"key {HEX_SECRET} card 4929174550382716 maybe Zk8qP2vXr7LmT4bN9c pin: hunter22",
            None,
        ],
    )
    assert sorted_tuples(label_by_rules(docs).select("candidate", "secret")) == [
        (HEX_SECRET, True),
        ("4929174550382716", False),
    ]


def test_secret_findings_query_matches_reference(spark):
    actual = index_by_id(queries.secret_findings(spark, sample_dir("sf0.001")))
    for doc_id, text in sample_texts().items():
        findings = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in reference_secret_scan(text)
        )
        counts = [findings.count(kind) for kind, *_ in PATTERNS]
        assert actual[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(findings.encode()).hexdigest(),
            findings,
        )


def test_secret_findings_query_starts_assignment_span_at_variable_name(spark, tmp_path):
    expected = {
        f"🏁 token = '{HEX_SECRET}'": (1, 0, 1, "assign:2:43,hex:11:43"),
        f"{HEX_SECRET} ApiKey:AKIA{'7' * 16} passwd=short": (
            1,
            1,
            1,
            "hex:0:32,assign:33:60,access:40:60",
        ),
        None: (0, 0, 0, ""),
    }
    make_documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    actual = index_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, (*counts, findings) in enumerate(expected.values()):
        assert actual[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(findings.encode()).hexdigest(),
            findings,
        )
