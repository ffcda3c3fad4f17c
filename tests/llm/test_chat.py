"""Tests for conversation prefix deduplication and rendering. All conversations here are synthetic."""

import random
import re

import pytest

from lapledger.llm import queries
from lapledger.llm.chat import ChatTemplate, format_chats
from tests.llm.corpus import index_by_id, sample_rows, table
from tests.support import sample_dir

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


def reference_prefix_dedup(chats):
    """Count occurrences of each conversation that is not a strict prefix of another, keyed by its lowest ID."""
    return {
        conv_id: list(chats.values()).count(turns)
        for conv_id, turns in chats.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in chats.items()
        )
    }


@pytest.mark.parametrize("block_turns", [2, 512])
def test_removes_prefix_and_duplicate_conversations(spark, block_turns):
    rng = random.Random(0)
    turn_choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = {
        conv_id: rng.choices(turn_choices, k=rng.randint(1, 5))
        for conv_id in range(200)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    parts = sorted(
        format_chats(
            table(spark, TURNS_SCHEMA, rows + rows[:99]), PLAIN_TEMPLATE, block_turns
        ).collect()
    )
    assert {part.conv_id: part.n_copies for part in parts} == reference_prefix_dedup(
        chats
    )
    for conv_id in reference_prefix_dedup(chats):
        expected_text = "".join(f"[{role}]{text};" for role, text in chats[conv_id])
        assert (
            "".join(part.text for part in parts if part.conv_id == conv_id)
            == expected_text
        )
    assert max(part.n_turns for part in parts) == min(block_turns, 5)


@pytest.mark.parametrize("block_turns", [2, 512])
def test_turn_numbers_only_affect_ordering(spark, block_turns):
    rng = random.Random(1)
    chats = {
        conv_id: rng.choices([("user", "a"), ("assistant", "b")], k=rng.randint(1, 6))
        for conv_id in range(80)
    }
    turn_numbers = {
        conv_id: sorted(rng.sample(rng.choice([range(9), range(-9000, 9000)]), 6))
        for conv_id in chats
    }
    rows = [
        (conv_id, turn_numbers[conv_id][i], *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    parts = sorted(
        format_chats(
            table(spark, TURNS_SCHEMA, rows), PLAIN_TEMPLATE, block_turns
        ).collect()
    )
    assert {part.conv_id: part.n_copies for part in parts} == reference_prefix_dedup(
        chats
    )
    for conv_id in reference_prefix_dedup(chats):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert "".join(part.text for part in conv_parts) == "".join(
            f"[{role}]{text};" for role, text in chats[conv_id]
        )
        assert [part.part for part in conv_parts] == list(
            range(len(conv_parts) if len(chats[conv_id]) > block_turns else 1)
        )


def test_handles_nulls_and_ties_and_computes_trained_spans(spark):
    rows = [
        (1, 0, "user", "🏁?"),
        (1, 1, "assistant", "é" * 70_000),
        (1, None, "assistant", "last"),
        (1, 2, None, None),
        (2, 0, "user", None),
        (3, 0, "user", ""),
        (3, 1, "user", "tie"),
        (3, 1, "user", "eit"),
        (None, 0, "user", "lost"),
    ]
    formatted = format_chats(
        table(
            spark,
            f"{TURNS_SCHEMA}, block int, high int",
            [(*row, 1, 2) for row in rows],
        )
    )
    actual = index_by_id(formatted, "conv_id")
    assert {conv_id: row.n_turns for conv_id, row in actual.items()} == {
        1: 4,
        2: 1,
        3: 3,
    }
    assert re.findall(r"<\|im_start\|>(\w+)\n", actual[1].text) == [
        "user",
        "assistant",
        "unknown",
        "assistant",
    ]
    span_texts = [actual[1].text[start:end] for start, end in actual[1].trained_spans]
    assert span_texts == ["é" * 70_000 + "<|im_end|>\n", "last<|im_end|>\n"]
    assert not re.search(
        "Python|InArrow|Cartesian",
        formatted._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, TURNS_SCHEMA, [])).collect() == []


def test_query_matches_reference_dedup_on_sample(spark):
    chats = {}
    for row in sorted(sample_rows("conversations"), key=lambda row: row["turn"]):
        chats.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    actual = queries.formatted_chats(spark, sample_dir("sf0.001")).collect()
    assert {row.conv_id: row.n_copies for row in actual} == reference_prefix_dedup(
        chats
    )
