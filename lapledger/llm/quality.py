"""Document quality filtering: fixed rules for short or repetitive texts, then a decision list learnt from labels.

The decision list rejects low-quality texts first and toxic texts second. Structural statistics cannot detect
toxicity, so one statistic counts flagged words: words associated with toxic documents in the labelled data.

Statistics and rules are row-level built-in expressions, so evaluating a corpus requires neither a shuffle nor
Python on the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lapledger.llm.decision_list import Rule, first_matching_rule, learn_rules
from lapledger.llm.plumbing import (
    bounded_sample,
    pack_row_struct,
    let,
    with_struct_fields,
)
from lapledger.runtime import Scratch

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 5

# Minimum z-score to flag a word, against the null hypothesis that texts containing it are toxic half of the time.
_FLAG_SIGNIFICANCE = 3.0
# Flag only each text's top-scoring words, so near-duplicates of one text do not get its whole vocabulary flagged.
_FLAGS_PER_TEXT = 5


@dataclass(frozen=True)
class QualityRules:
    """Ordered rejection rules, and the words counted by their ``flagged_words`` statistic."""

    rules: Sequence[Rule] = ()
    flagged_words: Sequence[str] = ()


EMPTY_QUALITY_RULES = QualityRules()


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = 10_000
) -> QualityRules:
    """Learn rules that detect low-quality and toxic documents among those that pass the fixed rules.

    ``labels`` has a ``doc_id``, a ``quality`` (0 for poor, 1 for good) and optionally ``toxic`` (1 if toxic, else 0).
    Without ``toxic``, only quality rules are learnt. Rules and flagged words are fitted on at most ``sample_size``
    labelled documents, sampled by hash. Null labels and labels with no matching document are ignored. Conflicting
    labels for a document resolve to the worse one. Returns no rules if the data supports none.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("int(min(quality) = 0) AS poor"),
            expr(
                f"int({'max(toxic) = 1' if 'toxic' in labels.columns else 'NULL'}) AS toxic"
            ),
        )
    )
    sampled_labels = bounded_sample(
        doc_labels.dropna(how="all", subset=["poor", "toxic"]), sample_size
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.save(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
        flagged_words = _learn_flagged_words(sample)
        counts = explode(array(_text_counts(col("text"), flagged_words))).alias(
            "counts"
        )
        training_docs = sample.select("doc_id", "poor", "toxic", counts).filter(
            ~_fails_fixed_rules(col("counts"))
        )
        statistics = _rule_statistics(col("counts"))
        example = F.min(array(col("poor"), col("toxic"), *statistics.values()))
        rows = training_docs.groupBy(xxhash64("doc_id")).agg(example).collect()
    poor, toxic, *features = (
        np.array([values for _, values in sorted(rows)], float)
        .reshape(-1, len(statistics) + 2)
        .T
    )

    rules = []
    for label in (poor, toxic):
        has_label = ~np.isnan(label)
        examples = {
            name: column[has_label]
            for name, column in zip(statistics, features, strict=True)
        }
        rules += learn_rules(examples, label[has_label] == 1)
    return QualityRules(tuple(rules), flagged_words)


def evaluate_quality(
    docs: DataFrame, quality_rules: QualityRules = EMPTY_QUALITY_RULES
) -> DataFrame:
    """Add ``text`` counts and the quality verdict to every row, replacing any columns with the same names.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_lines`` the non-blank lines,
    ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words`` the words in five-word windows that
    occur more than once. ``n_flagged`` counts the flagged words, ignoring case and surrounding ASCII punctuation.
    ``base_failed`` is true if a fixed rule rejects the text. Otherwise, ``rejected_by`` names the first learnt rule
    that does. ``kept`` is true if no rule rejects it.

    A null or empty text has all-zero counts and is rejected. Rows are evaluated independently, including duplicates.
    """
    return with_struct_fields(docs, _quality_verdict(quality_rules))


def drop_low_quality(
    docs: DataFrame, quality_rules: QualityRules = EMPTY_QUALITY_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns."""
    return (
        evaluate_quality(docs.select(pack_row_struct(docs), "text"), quality_rules)
        .filter("kept")
        .select("row.*")
    )


def _learn_flagged_words(sample: DataFrame) -> tuple[str, ...]:
    """Find words that occur in significantly more toxic than non-toxic documents, keeping the top few per document."""
    words = array_distinct(
        transform(regexp_extract_all("text", lit(_WORD), 0), _normalize_word)
    )
    doc_words = sample.filter("toxic IS NOT NULL").select(
        "doc_id", "toxic", explode(words).alias("word")
    )
    z_scores = doc_words.groupBy("word").agg(
        expr("sum(2 * toxic - 1) / sqrt(count(*)) AS evidence")
    )
    candidates = doc_words.filter("toxic = 1").join(
        z_scores.filter(f"word != '' AND evidence >= {_FLAG_SIGNIFICANCE}"), "word"
    )
    rank = dense_rank().over(
        Window.partitionBy("doc_id").orderBy(desc("evidence"), "word")
    )
    flagged = (
        candidates.withColumn("rank", rank)
        .filter(f"rank <= {_FLAGS_PER_TEXT}")
        .select("word")
        .distinct()
    )
    return tuple(sorted(word for (word,) in flagged.collect()))


def _normalize_word(word: Column) -> Column:
    return lower(btrim(word, lit(string.punctuation)))


def _quality_verdict(quality_rules: QualityRules) -> Column:
    def with_verdict(counts: Column) -> Column:
        base_failed = _fails_fixed_rules(counts)
        rejected_by = when(
            ~base_failed,
            first_matching_rule(quality_rules.rules, _rule_statistics(counts)),
        )
        result = counts.withField("base_failed", base_failed).withField(
            "rejected_by", rejected_by
        )
        return result.withField("kept", ~base_failed & rejected_by.isNull())

    return let(_text_counts(col("text"), quality_rules.flagged_words), with_verdict)


def _fails_fixed_rules(counts: Column) -> Column:
    return (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )


def _rule_statistics(counts: Column) -> dict[str, Column]:
    """Return the statistics available to learnt rules. These rules are only applied to texts that contain words."""
    return {
        "words": counts.n_words,
        "mean_word_length": try_divide(counts.word_chars, counts.n_words),
        "words_per_line": try_divide(counts.n_words, counts.n_lines),
        "symbols_per_word": try_divide(counts.n_symbols, counts.n_words),
        "digit_share": try_divide(counts.n_digits, counts.word_chars),
        "repeated_line_share": try_divide(counts.n_dup_lines, counts.n_lines),
        "repeated_word_share": try_divide(counts.n_repeat_words, counts.n_words),
        "flagged_words": counts.n_flagged,
        "flagged_word_share": try_divide(counts.n_flagged, counts.n_words),
    }


def _text_counts(text: Column, flagged_words: Sequence[str]) -> Column:
    text = coalesce(text, lit(""))

    def compute_counts(parsed: Column) -> Column:
        counts = {
            "n_words": size(parsed.words),
            "word_chars": F.length(array_join(parsed.words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_lines": size(parsed.lines),
            "n_dup_lines": size(parsed.lines) - size(array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_words(parsed.words),
            "n_flagged": size(
                F.filter(
                    parsed.words,
                    lambda word: _normalize_word(word).isin(list(flagged_words)),
                )
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(_WORD), 0)
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    return let(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by sliding windows that occur more than once.

    Windows are compared by hash first, so texts with no repeats, which are the majority, skip the sort. Only windows
    that share a hash are then compared by their words.
    """

    def hash_window(start: Column) -> Column:
        return xxhash64(
            *(get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )

    def build_text_window(start: Column) -> Column:
        return _window_struct(
            array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " "), start
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = _repeated_starts(transform(hashes, _window_struct))
        repeat_starts = sort_array(
            _repeated_starts(transform(candidate_starts, build_text_window))
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(repeat_starts, count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    return when(
        size(words) > _REPEAT_WINDOW,
        let(transform(starts, hash_window), count_from_hashes),
    ).otherwise(0)


def _window_struct(window: Column, start: Column) -> Column:
    return struct(window.alias("window"), start.alias("start"))


def _repeated_starts(windows: Column) -> Column:
    """Return the ``start`` of every entry whose ``window`` occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (get(sorted_windows, i - 1).window == entry.window) | (
                get(sorted_windows, i + 1).window == entry.window
            )

        return F.filter(sorted_windows, is_duplicate).start

    return let(sort_array(windows), find_duplicate_starts)
