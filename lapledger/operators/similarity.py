"""An exact edit-distance self-join that avoids an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, levenshtein

from lapledger.functions.values import typed_literal


def find_similar_spellings(
    df: DataFrame, blocking_cols: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Find pairs of strings (``text_a``, ``text_b``) that share a blocking key and are at most ``max_edits`` apart.

    Each pair is returned once with its Levenshtein ``distance``, including self-pairs. If a string is split into
    ``max_edits + 1`` segments, any match must contain one of them unchanged at nearly the same offset, so only
    strings that share such a segment are compared (Li et al., "Pass-Join", 2011).
    """
    distinct_df = df.select(*blocking_cols, text_col).distinct()
    num_segments = max_edits + 1
    index_specs = [
        {"longer_by": 0, "piece": segment, "shift": 0}
        for segment in range(num_segments)
    ]
    probe_specs = [
        {"longer_by": length_diff, "piece": segment, "shift": shift}
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]

    def explode_segments(alias: str, specs: list[dict[str, int]]) -> DataFrame:
        start, end = (
            f"int({segment} * base_length div {num_segments})"
            for segment in ("piece", "(piece + 1)")
        )
        return (
            distinct_df.select(
                "*",
                inline(
                    typed_literal(
                        specs, "array<struct<longer_by: int, piece: int, shift: int>>"
                    )
                ),
            )
            .withColumn("base_length", expr(f"length({text_col}) - longer_by"))
            .filter(f"base_length >= 0 AND {start} + shift >= 0")
            .selectExpr(
                *blocking_cols,
                "base_length",
                "piece",
                f"substr({text_col}, {start} + shift + 1, {end} - {start}) AS letters",
                f"{text_col} AS {alias}",
            )
        )

    # Force a sort-merge join: Spark's size estimate ignores the row explosion and could trigger a broadcast.
    return (
        explode_segments("text_a", index_specs)
        .hint("merge")
        .join(
            explode_segments("text_b", probe_specs),
            [*blocking_cols, "base_length", "piece", "letters"],
        )
        .filter("length(text_a) < length(text_b) OR text_a <= text_b")
        .select(
            *blocking_cols,
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
