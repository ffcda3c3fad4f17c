"""Detect and redact credentials, using regex rules for clear cases and a character CNN for all other candidates.

The classifier is small and fixed-size. It is serialized with the tasks, so a scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, inline, length, struct

from lapledger.llm.char_cnn import SecretClassifier
from lapledger.llm.plumbing import bounded_sample, map_text_batches, with_struct_fields
from lapledger.llm.secret_examples import generated_findings
from lapledger.llm.secret_patterns import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    extract_with_context,
    rule_matches,
)
from lapledger.runtime import Scratch

MODEL_KIND = "model"

_SPAN_TYPE = pa.struct(
    dict(
        start=pa.int32(),
        end=pa.int32(),
        kind=pa.string(),
        probability=pa.float64(),
        match_start=pa.int32(),
    )
)
_FINDING_TYPE = pa.struct(
    {
        "before": pa.string(),
        "candidate": pa.string(),
        "after": pa.string(),
        "secret": pa.bool_(),
    }
)
# Words and numbers joined by single separators, as in addresses and dates. Generated keys do not look like this.
_READABLE = re.compile(r"[+/]*[A-Z]?[a-z]*[0-9]*(?:[._/-](?:[a-z]+[0-9]?|[0-9]+))*")


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Build weakly labelled findings (``before``, ``candidate``, ``after``, ``secret``) from an unlabelled corpus.

    A candidate is positive if a regex rule covers it, and negative if it is human-readable and not an assigned
    value. Ambiguous candidates are dropped so the classifier does not learn to ignore secrets that the rules miss.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row_index, text in _prefilter_texts(texts):
            mask = _coverage_mask(text, rule_matches(text))
            for start, end in find_candidate_spans(text):
                before, candidate, after = extract_with_context(text, start, end)
                is_benign = _READABLE.fullmatch(candidate) and not before.rstrip(
                    "\"' "
                ).endswith((":", "="))
                if (is_secret := bool(mask[start:end].all())) or is_benign:
                    findings[row_index].append((before, candidate, after, is_secret))
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    return_type = "array<struct<before: string, candidate: string, after: string, secret: boolean>>"
    return docs.select(inline(map_text_batches(docs, label_batch, return_type)))


def train_secret_classifier(
    findings: DataFrame,
    per_class: int = 1000,
    num_synthetic: int = 8000,
    min_recall: float = 0.99,
    max_length: int = 4096,
) -> SecretClassifier:
    """Train the classifier on labelled findings with the schema returned by ``label_by_rules``.

    The training set holds up to ``per_class`` distinct findings per class, sampled by hash from those of at most
    ``max_length`` characters, plus ``num_synthetic`` synthetic examples in well-known formats. The trained classifier
    accepts candidates of any length. Findings with a null candidate or label are dropped, and null context is treated
    as empty. The threshold is chosen to reach at least ``min_recall`` on the held-out secrets.
    """
    valid_df = (
        findings.select("before", "candidate", "after", "secret")
        .fillna("", ["before", "after"])
        .dropna()
    )
    valid_df = valid_df.filter(
        length(concat("before", "candidate", "after")) <= max_length
    )
    with Scratch(findings.sparkSession) as scratch:
        distinct_df = scratch.save(valid_df.distinct())
        samples = [
            bounded_sample(distinct_df.filter(cond), per_class).collect()
            for cond in ("secret", "NOT secret")
        ]
    labelled = [(tuple(row[:3]), row.secret) for sample in samples for row in sample]
    for text, value_start, value_end, is_secret in generated_findings(num_synthetic):
        for start, end in find_candidate_spans(text):
            labelled.append(
                (
                    extract_with_context(text, start, end),
                    is_secret and start < value_end and value_start < end,
                )
            )
    examples = [example for example, _ in labelled]
    labels = np.array([label for _, label in labelled], bool)
    return SecretClassifier.fit(examples, labels, min_recall)


def find_secrets(docs: DataFrame, classifier: SecretClassifier) -> DataFrame:
    """Add or replace a ``secrets`` column listing the secrets found in each row's full ``text``.

    Each secret has ``start`` and ``end`` (exclusive) offsets in code points, a ``kind`` and a ``probability``. The
    kinds ``assign``, ``access`` and ``hex`` come from the regex rules and may overlap. The classifier adds the kind
    ``model`` for candidates not already covered. Secrets are sorted by start, then by kind in the order listed here.

    ``match_start`` is the start of the full match: the key name's offset for ``assign``, otherwise ``start``.

    Null or empty text has no secrets. Rows are scanned independently, including duplicates.
    """
    schema = "array<struct<start: int, end: int, kind: string, probability: double, match_start: int>>"
    secrets = map_text_batches(
        docs,
        lambda texts: pa.array(_scan(texts, classifier), pa.list_(_SPAN_TYPE)),
        schema,
    )
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def redact_secrets(
    docs: DataFrame, classifier: SecretClassifier, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text``, merging overlapping spans. Other content and null text are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _scan(texts, classifier), strict=True)
        redacted = [
            _replace_spans(text.as_py(), spans, replacement) if spans else None
            for text, spans in scanned
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", coalesce(map_text_batches(docs, redact_batch, "string"), "text")
    )


def _replace_spans(text: str, spans: Iterable[tuple], replacement: str) -> str:
    segments, cursor = [], 0
    for start, end, *_ in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])


def _scan(texts: pa.Array, classifier: SecretClassifier) -> list[list[tuple]]:
    """Return each text's secrets as (start, end, kind, probability, match_start), sorted by start."""
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    masks, candidates, examples = {}, [], []
    for row_index, text in _prefilter_texts(texts):
        spans[row_index] = [
            (*secret, 1.0, match_start) for *secret, match_start in rule_matches(text)
        ]
        masks[row_index] = _coverage_mask(text, spans[row_index])
        for start, end in find_candidate_spans(text):
            candidates.append((row_index, start, end))
            examples.append(extract_with_context(text, start, end))
    for (row_index, start, end), probability in zip(
        candidates, classifier.probabilities(examples), strict=True
    ):
        if (
            probability >= classifier.threshold
            and not masks[row_index][start:end].all()
        ):
            masks[row_index][start:end] = True
            spans[row_index].append((start, end, MODEL_KIND, probability, start))
    return [sorted(row_spans, key=lambda span: span[0]) for row_spans in spans]


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (row index, text) pairs for the texts that may contain a secret."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist(), strict=True
    )


def _coverage_mask(text: str, spans: Iterable[tuple]) -> np.ndarray:
    mask = np.zeros(len(text), bool)
    for start, end, *_ in spans:
        mask[start:end] = True
    return mask
