"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

Many logs store a snapshot of the conversation after every exchange. Each turn gets a rolling hash of all preceding
turns. A conversation whose full hash matches one of these prefix hashes is removed with an anti-join.

Only hashes are compared. Turns are partitioned into blocks by turn number, so no conversation has to fit in a single
task, and prefix hashes are deduplicated before the join to avoid skew from common prefixes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    dense_rank,
    expr,
    length,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from lapledger.llm.plumbing import let
from lapledger.runtime import Scratch, materialize

# Hash of a turn sequence: the turn count and two 64-bit halves, each the XOR of position-dependent turn hashes.
_HASH_COLUMNS = ["depth", "high", "low"]
_BLOCK_KEY = ["conv_id", "block"]
_PART_KEY = ["conv_id", "part"]
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn as ``before_role + role + after_role + text + after_text``."""

    before_role: str
    after_role: str
    after_text: str
    trained_role: str = "assistant"


CHAT_ML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_chats(
    conversations: DataFrame, template: ChatTemplate = CHAT_ML, block_turns: int = 512
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the lowest id among duplicates.

    The input has one row per turn: ``conv_id``, the ``turn`` number, ``role`` and ``text``. Turn numbers only define
    the order; they may start anywhere and have gaps. The result has ``conv_id``, ``part``, ``n_turns``, ``n_copies``
    (the number of identical conversations), the rendered ``text``, and ``trained_spans``: the code point ranges of the
    trained role's texts, including the end marker. A conversation of up to ``block_turns`` turns is returned as
    part 0, and a longer one is split into parts of roughly that size.

    Rows with a null ``conv_id`` are dropped, and duplicate rows count once. Null turn numbers sort last, and ties on
    the turn number are broken by hash. A null role is rendered as ``unknown`` and a null text as an empty string.
    Other columns are ignored, and empty input produces an empty result.
    """
    turns = _hash_turns(conversations, block_turns)
    with Scratch(conversations.sparkSession) as scratch:
        turn_hashes = scratch.save(turns.drop("role", "text").distinct())
        blocks = scratch.save(_block_offsets(turn_hashes, block_turns))
        deduplicated = _deduplicate_prefixes(
            scratch.save(_hash_with_positions(turn_hashes, blocks))
        )
        output_parts = materialize(
            blocks.select(_PART_KEY).distinct().join(deduplicated, "conv_id")
        )
        # Few conversations have multiple parts. Materialize their blocks separately to join without shuffling text.
        overflow_blocks = materialize(blocks.filter("part > 0").drop("start"))

    sorted_turns = sort_array(
        collect_set(struct("turn", "high", "low", "role", "text"))
    ).alias("turns")
    chats = (
        turns.join(overflow_blocks, _BLOCK_KEY, "left")
        .fillna({"part": 0})
        .groupBy(_PART_KEY)
        .agg(sorted_turns)
        .join(output_parts, _PART_KEY)
    )
    return chats.select(
        *_PART_KEY, size("turns").alias("n_turns"), "n_copies", *_render(template)
    )


def _hash_turns(conversations: DataFrame, block_turns: int) -> DataFrame:
    turns = conversations.filter("conv_id IS NOT NULL")
    turns = turns.selectExpr(
        "conv_id", f"nvl(bigint(turn), {_MAX_LONG}) AS turn", "role", "text"
    )
    return turns.withColumn(
        "digest", sha2(to_json(struct("role", "text")), 256)
    ).selectExpr(
        "conv_id",
        "turn",
        f"turn div {block_turns} AS block",
        "nvl(role, 'unknown') AS role",
        "nvl(text, '') AS text",
        "bigint(conv(left(digest, 15), 16, 10)) AS high",
        "bigint(conv(right(digest, 15), 16, 10)) AS low",
    )


def _block_offsets(turn_hashes: DataFrame, block_turns: int) -> DataFrame:
    """Compute each block's ``part`` and ``start`` offset (the number of preceding turns)."""
    conv_window = Window.partitionBy("conv_id")
    start = F.sum("count").over(conv_window.orderBy("block")) - col("count")
    part = dense_rank().over(conv_window.orderBy(expr(f"start div {block_turns}"))) - 1
    return (
        turn_hashes.groupBy(_BLOCK_KEY)
        .count()
        .select(*_BLOCK_KEY, start.alias("start"))
        .withColumn("part", part)
    )


def _hash_with_positions(turn_hashes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rehash each turn with its position in the conversation (``place``) to make the hash order-sensitive."""
    position = col("start") + row_number().over(
        Window.partitionBy(_BLOCK_KEY).orderBy("turn", "high", "low")
    )
    with_positions = turn_hashes.join(blocks, _BLOCK_KEY).withColumn("place", position)
    return with_positions.selectExpr(
        *_BLOCK_KEY,
        "place",
        "1L AS depth",
        "xxhash64(place, high, low) AS high",
        "xxhash64(low, high, place) AS low",
    )


def _deduplicate_prefixes(turn_hashes: DataFrame) -> DataFrame:
    """Return the lowest ``conv_id`` and ``n_copies`` for each turn sequence that is not a prefix of a longer one."""
    block_hashes = turn_hashes.groupBy(_BLOCK_KEY).agg(*_hash_aggregates())
    block_prefixes = block_hashes.select(
        *_BLOCK_KEY,
        _prefix_hash(Window.partitionBy("conv_id").orderBy("block")).alias("carry"),
    )
    prefixes = turn_hashes.select(
        *_BLOCK_KEY,
        _prefix_hash(Window.partitionBy(_BLOCK_KEY).orderBy("place")).alias("near"),
    )
    prefixes = prefixes.join(block_prefixes, _BLOCK_KEY).selectExpr(
        "carry.depth + near.depth AS depth",
        "carry.high ^ near.high AS high",
        "carry.low ^ near.low AS low",
    )
    conv_hashes = block_hashes.groupBy("conv_id").agg(*_hash_aggregates())
    distinct_convs = conv_hashes.groupBy(_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return distinct_convs.join(
        prefixes.filter("depth > 0").distinct(), _HASH_COLUMNS, "left_anti"
    ).select("conv_id", "n_copies")


def _hash_aggregates() -> list[Column]:
    return [
        F.sum("depth").alias("depth"),
        bit_xor("high").alias("high"),
        bit_xor("low").alias("low"),
    ]


def _prefix_hash(window: WindowSpec) -> Column:
    """Return the rolling hash of all preceding rows, excluding the current row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = (
        bit_xor(half).over(running_window).bitwiseXOR(col(half)).alias(half)
        for half in ("high", "low")
    )
    return struct(
        (F.sum("depth").over(running_window) - col("depth")).alias("depth"), *halves
    )


def _render(template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn.role, lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn.text, lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        def update_state(start: Column) -> Column:
            end = start + length(render_body(turn))
            extended_spans = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == template.trained_role, extended_spans).otherwise(
                acc.spans
            )
            return struct(end.alias("end"), spans.alias("spans"))

        return let(acc.end + length(render_header(turn)), update_state)

    initial_state = expr(
        "struct(0 AS end, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    text = array_join(
        transform("turns", lambda turn: concat(render_header(turn), render_body(turn))),
        "",
    )
    return [
        text.alias("text"),
        aggregate("turns", initial_state, accumulate_spans).spans.alias(
            "trained_spans"
        ),
    ]
