"""Detect documents with n-gram overlap against a benchmark, to keep evaluation data out of the training set.

The benchmark's n-grams are indexed in Wu-Manber tables and broadcast, so each task searches its partition without a
shuffle. A benchmark too large to broadcast is split into parts. Each additional part costs one scan that saves only
its hits, and a single join attaches those hits to their documents.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lapledger.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    struct_array,
)
from lapledger.llm.plumbing import (
    pack_row_struct,
    let,
    map_text_batches,
    with_struct_fields,
)
from lapledger.llm.wu_manber import PatternSet
from lapledger.operators.frames import union_all
from lapledger.runtime import Scratch, materialize

WINDOW = 13
MIN_PERCENT = 5
# The index uses 28 bytes per word, or about six times the size of typical text.
PART_BYTES = 16 << 20

# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HIT_COLUMNS = ("hit_words", "item_ids")
_SEARCH_RESULT_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<bigint>, item_ids: array<string>>"
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the benchmark items (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. An n-gram is ``window`` consecutive words of an item, or the whole
    item if it is shorter. A document word is a hit if it falls within any matching n-gram. The added columns, which
    overwrite existing ones of the same name, are ``n_words``, ``hit_words`` (zero-based positions), ``item_ids``
    (sorted strings) and ``contaminated``: true if there are hits and they cover at least ``min_percent`` of the words.

    Null text is treated as empty in both tables. Items with a null id produce hits but are not listed. Duplicate
    documents are each annotated, and duplicate items count once. Each broadcast covers up to about ``part_bytes`` of items.
    """
    annotated = _detect_contamination(docs, benchmark, window, min_percent, part_bytes)
    output_cols = ["n_words", "hit_words", "item_ids", "contaminated"]
    return annotated.select(
        col("row").dropFields(*output_cols).alias("row"), *output_cols
    ).select("row.*", *output_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag as contaminated, preserving the input columns."""
    return (
        _detect_contamination(docs, benchmark, window, min_percent, part_bytes)
        .filter("NOT contaminated")
        .select("row.*")
    )


class BenchmarkIndex:
    """N-gram index of benchmark items, with one pattern set per length so short items do not slow the search."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words, offsets = split_words(texts, _SEPARATORS)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = item_ids
        self._sets: list[tuple[PatternSet, pa.Array]] = []
        word_ids = encoded.indices.to_numpy()
        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            ngram_counts = n_words[items] - length + 1
            starts, pattern_ids = _distinct_windows(
                word_ids, concat_ranges(offsets[items], ngram_counts), length
            )
            pattern_idx, item_idx = np.divmod(
                np.unique(pattern_ids * len(texts) + np.repeat(items, ngram_counts)),
                len(texts),
            )
            items_by_pattern = list_array(
                item_idx.astype(np.int32), lengths_to_offsets(np.bincount(pattern_idx))
            )
            self._sets.append((PatternSet(word_ids, starts, length), items_by_pattern))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching item ids for each text."""
        words, offsets = split_words(texts, _SEPARATORS)
        word_ids = (
            pc.index_in(words, value_set=self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.zeros((0, 2), np.int64)]
        for patterns, items_by_pattern in self._sets:
            for starts, pattern_ids in patterns.find(word_ids):
                text_idx = np.searchsorted(offsets, starts, "right") - 1
                in_bounds = starts + patterns.length <= offsets[text_idx + 1]
                for word_offset in range(patterns.length):
                    is_hit[starts[in_bounds] + word_offset] = True
                text_idx, pattern_ids = np.unique(
                    [text_idx[in_bounds], pattern_ids[in_bounds]], axis=1
                )
                items = items_by_pattern.take(pattern_ids)
                text_item_pairs.append(
                    np.column_stack(
                        [np.repeat(text_idx, items.value_lengths()), items.flatten()]
                    )
                )

        text_idx, item_idx = np.unique(np.concatenate(text_item_pairs), axis=0).T
        hit_positions = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hit_positions, offsets)
        return struct_array(
            n_words=np.diff(offsets),
            hit_words=list_array(
                hit_positions - np.repeat(offsets[:-1], np.diff(hit_offsets)),
                hit_offsets,
            ),
            item_ids=list_array(
                self._item_ids.take(item_idx),
                np.searchsorted(text_idx, np.arange(len(offsets))),
            ),
        )


def _distinct_windows(
    word_ids: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate n-grams word by word, returning one start offset per distinct n-gram and the inverse indices."""
    pattern_ids = np.zeros(len(starts), np.int64)
    for word_offset in range(length):
        distinct_keys, pattern_ids = np.unique(
            pattern_ids << 32 | word_ids[starts + word_offset], return_inverse=True
        )
    pattern_starts = np.empty(len(distinct_keys), np.int32)
    pattern_starts[pattern_ids] = starts
    return pattern_starts, pattern_ids


def _detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    part_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its contamination columns."""

    def add_contaminated_flag(result: Column) -> Column:
        n_hits = size(result["hit_words"]).cast("bigint")
        return result.withField(
            "contaminated",
            (n_hits > 0) & (100 * n_hits >= min_percent * result["n_words"]),
        )

    def merge_previous_hits(result: Column) -> Column:
        merged = {
            name: coalesce(array_union(name, result[name]), result[name])
            for name in _HIT_COLUMNS
        }
        hit_cols = (
            sort_array(array_distinct(array_compact(values))).alias(name)
            for name, values in merged.items()
        )
        return struct(result["n_words"].alias("n_words"), *hit_cols)

    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    *previous_parts, last_part = _partition_benchmark(benchmark, part_bytes)
    digest = sha2("text", 256).alias("digest")
    if previous_parts:
        hits = _hits_by_digest(docs.select("text", digest), previous_parts, window)
        packed_docs = (
            docs.select(pack_row_struct(docs), digest)
            .join(hits, "digest", "left")
            .select("row", "row.text", *_HIT_COLUMNS)
        )
    else:
        packed_docs = docs.select(
            pack_row_struct(docs),
            "text",
            *(
                lit(None).cast(_SEARCH_RESULT_SCHEMA)[name].alias(name)
                for name in _HIT_COLUMNS
            ),
        )
    return with_struct_fields(
        packed_docs,
        let(
            let(_search_part(packed_docs, last_part, window), merge_previous_hits),
            add_contaminated_flag,
        ),
    )


def _hits_by_digest(
    docs: DataFrame, parts: Sequence[DataFrame], window: int
) -> DataFrame:
    """Aggregate hits from the given benchmark parts by text digest. Texts without hits are omitted."""
    with Scratch(docs.sparkSession) as scratch:
        part_hits = (
            with_struct_fields(docs, _search_part(docs, part, window)).filter(
                "size(hit_words) > 0"
            )
            for part in parts
        )
        hits = union_all(
            scratch.save(df.select("digest", *_HIT_COLUMNS).distinct())
            for df in part_hits
        )
        return materialize(
            hits.groupBy("digest").agg(
                *(flatten(collect_list(name)).alias(name) for name in _HIT_COLUMNS)
            )
        )


def _search_part(docs: DataFrame, items: DataFrame, window: int) -> Column:
    item_ids, texts = (
        column.cast(pa.string()).combine_chunks() for column in items.toArrow().columns
    )
    index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(item_ids, texts, window)
    )
    return map_text_batches(
        docs, lambda batch: index.value.search(batch), _SEARCH_RESULT_SCHEMA
    )


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more parts, based on their total size in bytes."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    n_parts = 1 + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // part_bytes
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_parts)) == part)
        for part in range(n_parts)
    ]
