"""Score text likelihood under corpus language models: byte-level PPM and a word-unigram baseline.

The model consists of two unpruned count tables over all training texts and can be arbitrarily large. Scoring
broadcasts a bounded set of the most frequent words and n-grams, which resolves nearly every byte map-side. Rare
words and n-grams are joined with the count tables, so the text is never shuffled and the joins have no hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from lapledger.llm.arrays import (
    list_array,
    find_indices,
    split_words,
    struct_array,
    text_batches,
)
from lapledger.llm.plumbing import (
    pack_row_struct,
    map_text_batches,
    ship_library,
    shuffle_partitions,
)
from lapledger.llm.ppm import (
    MAX_ORDER,
    MIN_ORDER,
    TrieLevel,
    byte_grams,
    log_probabilities,
)
from lapledger.operators.skew import join_aggregate
from lapledger.runtime import new_output_path, materialize

# Additive smoothing constant for the baseline, applied to both seen and unseen words.
SMOOTHING = 0.1

_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score", "bits_per_byte")
# The end-of-text token is represented by the empty word.
_END_TOKEN = b""
_COUNTS_SCHEMA = pa.schema(
    {"word": pa.binary(), "gram": pa.int64(), "count": pa.int64()}
)
_COUNTS_PER_TASK = 1 << 20
# Each input byte expands to an 8-byte n-gram, so use smaller batches than usual.
_BATCH_BYTES = 2 << 20
_GRAMS_PER_GROUP = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Word and byte n-gram count tables, with the total token count, vocabulary size and number of texts."""

    order: int
    words: DataFrame
    grams: DataFrame
    tokens: int
    vocabulary: int
    texts: int

    @classmethod
    def train(
        cls, docs: DataFrame, path: str | None = None, order: int = 4
    ) -> "LanguageModel":
        """Train on the ``text`` column, treating nulls as empty, and write the model to a new directory."""
        if not MIN_ORDER <= order <= MAX_ORDER:
            raise ValueError(
                f"the order must be from {MIN_ORDER} to {MAX_ORDER}, not {order}"
            )
        spark = docs.sparkSession
        ship_library(spark)
        path = path or new_output_path(spark)
        schema = "word binary, gram bigint, count bigint"
        partial_counts = docs.select("text").mapInArrow(
            lambda batches: _count_words_and_ngrams(batches, order), schema
        )
        counts = partial_counts.groupBy("word", "gram").agg(
            F.sum("count").alias("count")
        )
        counts.withColumn("order", lit(order)).write.parquet(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        counts = spark.read.parquet(path)
        words, ngrams = (
            counts.select(key, "count").dropna() for key in ("word", "gram")
        )
        order, *totals = (
            counts.filter("word IS NOT NULL")
            .selectExpr(
                f"nvl(max(order), {MIN_ORDER})",
                "nvl(sum(count), 0)",
                "count(*)",
                "nvl(sum(if(word = X'', count, 0)), 0)",
            )
            .first()
        )
        return cls(order, words, ngrams, *totals)


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Replace ``text`` with the following score columns, overwriting any existing columns with the same names.

    - ``n_tokens``: word count (split on ASCII whitespace, ASCII-lowercased) plus one end token
    - ``n_known``: number of those tokens in the model's vocabulary
    - ``base_score``: unigram log10 probability of the tokens, with additive smoothing
    - ``score``: PPM log10 probability of the text's exact bytes and the end token
    - ``bits_per_byte``: PPM code length per byte, counting the end token; comparable across text lengths

    Null text is scored as empty, and duplicate rows are each scored. A model trained on no texts treats all bytes
    as equally likely. ``broadcast_bytes`` caps each of the two broadcast tables and does not affect the results.
    """
    trie = _Trie(model)
    frequent_words = _most_frequent(model.words, "length(word) + 12", broadcast_bytes)
    word_weight = log10(col("count") / SMOOTHING + 1)
    lookup_tables = (
        frequent_words.select("word", word_weight).toArrow(),
        trie.predict(_most_frequent(model.grams, "16", broadcast_bytes)).toArrow(),
    )
    lookup_columns = [
        [column.combine_chunks() for column in table.columns] for table in lookup_tables
    ]
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(lookup_columns)
    order = model.order

    def score_frequent(texts: pa.Array) -> pa.Array:
        words, ngrams = broadcast_lookups.value
        return struct_array(
            words=_sum_frequent(*split_words(texts), *words),
            grams=_sum_frequent(*byte_grams(texts, order), *ngrams),
        )

    field_type = "struct<n: bigint, weight: double, rare: array<{}>>"
    partial_schema = f"struct<words: {field_type.format('binary')}, grams: {field_type.format('bigint')}>"
    partial_scores = map_text_batches(
        docs, score_frequent, partial_schema, _BATCH_BYTES
    )
    partial_df = docs.select(
        pack_row_struct(docs, "text", *_SCORE_COLUMNS), partial_scores.alias("partial")
    )
    partial_df = materialize(
        partial_df.select("row", "partial.*", monotonically_increasing_id().alias("id"))
    )

    rare_words = partial_df.select("id", explode("words.rare").alias("word")).join(
        model.words, "word"
    )
    rare_ngrams = partial_df.select("id", explode("grams.rare").alias("gram"))
    rare_ngrams = join_aggregate(
        rare_ngrams, trie.predict(rare_ngrams.select("gram").distinct()), ["gram"]
    )
    word_totals = rare_words.groupBy("id").agg(
        count("*").alias("known"), F.sum(word_weight).alias("word_weight")
    )
    ngram_totals = rare_ngrams.groupBy("id").agg(F.sum("weight").alias("gram_weight"))

    # Every token starts from the out-of-vocabulary log probability; known tokens add their weight to it.
    oov_log_prob = math.log10(
        SMOOTHING / (model.tokens + SMOOTHING * (model.vocabulary + 1))
    )
    end_weight = math.log10(model.texts / SMOOTHING + 1)
    scores_df = partial_df.select(
        "id",
        "row",
        (col("words.n") + 1).alias("n_tokens"),
        (col("words.n") - F.size("words.rare") + int(model.texts > 0)).alias("n_known"),
        ((col("words.n") + 1) * oov_log_prob + col("words.weight") + end_weight).alias(
            "base_score"
        ),
        col("grams.weight").alias("score"),
        col("grams.n").alias("n_grams"),
    )
    score = col("score") + zeroifnull("gram_weight")
    return (
        scores_df.join(word_totals, "id", "left")
        .join(ngram_totals, "id", "left")
        .select(
            "row.*",
            "n_tokens",
            (col("n_known") + zeroifnull("known")).alias("n_known"),
            (col("base_score") + zeroifnull("word_weight")).alias("base_score"),
            score.alias("score"),
            (-score * math.log2(10) / col("n_grams")).alias("bits_per_byte"),
        )
    )


class _Trie:
    """Context trie with its top levels (at most 65,536 counts) sent to every task and its subtrees hash-partitioned."""

    def __init__(self, model: LanguageModel):
        spark = model.grams.sparkSession
        ship_library(spark)
        bigram_stats = (
            model.grams.groupBy(expr("gram & 65535"))
            .agg(F.sum("count"), count("*"))
            .toArrow()
        )
        bigrams, counts, distinct_counts = (
            column.to_numpy() for column in bigram_stats
        )
        num_groups = max(
            int(distinct_counts.sum()) // _GRAMS_PER_GROUP, shuffle_partitions(spark)
        )
        self._model = model
        self._top = [TrieLevel(bigrams, counts, depth) for depth in range(MIN_ORDER)]
        self._group = (
            f"pmod(xxhash64(shiftright(gram, 8) & 65535), {num_groups}) AS subtrees"
        )

    def predict(self, query_df: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with its log10 probability as ``weight``."""
        top_levels, order = self._top, self._model.order

        def predict_group(queries: pa.Table, model_counts: pa.Table) -> pa.Table:
            ngrams = model_counts["gram"].to_numpy()
            counts = model_counts["count"].to_numpy()
            levels = top_levels + [
                TrieLevel(ngrams, counts, depth)
                for depth in range(MIN_ORDER, order + 1)
            ]
            return pa.table(
                {
                    "gram": queries["gram"],
                    "weight": log_probabilities(levels, queries["gram"].to_numpy()),
                }
            )

        grouped_queries = query_df.selectExpr("gram AS gram", self._group).groupBy(
            "subtrees"
        )
        grouped_counts = self._model.grams.selectExpr(
            "gram", "count", self._group
        ).groupBy("subtrees")
        return grouped_queries.cogroup(grouped_counts).applyInArrow(
            predict_group, "gram bigint, weight double"
        )


def _count_words_and_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word and n-gram counts within a task, flushing partial counts to bound memory use."""

    def count_values(key: str, values: pa.Array) -> pa.Table:
        distinct, counts = values.value_counts().flatten()
        null_columns = dict.fromkeys(_COUNTS_SCHEMA.names, pa.nulls(len(counts)))
        return pa.table(null_columns | {key: distinct, "count": counts}).cast(
            _COUNTS_SCHEMA
        )

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(["word", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(_COUNTS_SCHEMA.names).to_batches()

    buffer = [_COUNTS_SCHEMA.empty_table()]
    for batch in batches:
        for _, texts in text_batches(batch["text"], _BATCH_BYTES):
            if sum(map(len, buffer)) > _COUNTS_PER_TASK:
                yield from merge_counts(buffer)
                buffer.clear()
            buffer.append(
                count_values(
                    "word",
                    pa.concat_arrays(
                        [split_words(texts)[0], pa.repeat(_END_TOKEN, len(texts))]
                    ),
                )
            )
            buffer.append(count_values("gram", pa.array(byte_grams(texts, order)[0])))
    yield from merge_counts(buffer)


def _most_frequent(counts: DataFrame, row_bytes_expr: str, max_bytes: int) -> DataFrame:
    """Return the highest-count rows, taking whole frequency buckets while they fit within ``max_bytes``."""
    bucket_col = expr("floor(4 * log2(count))")
    min_bucket = math.inf
    for bucket, size in sorted(
        counts.groupBy(bucket_col).agg(expr(f"sum({row_bytes_expr})")).collect(),
        reverse=True,
    ):
        max_bytes -= size
        if max_bytes < 0:
            break
        min_bucket = bucket
    return counts.filter(bucket_col >= min_bucket)


def _sum_frequent(
    keys: np.ndarray | pa.Array,
    offsets: np.ndarray,
    top_keys: pa.Array,
    weights: pa.Array,
) -> pa.Array:
    """Return each text's key count, the total weight of its frequent keys, and its remaining rare keys."""
    encoded = pa.array(keys).dictionary_encode()
    lookup_indices = find_indices(encoded.dictionary, top_keys)
    codes = encoded.indices.to_numpy()
    rare_indices = np.flatnonzero((lookup_indices < 0)[codes])
    lengths = np.diff(offsets)
    sums = np.zeros(len(lengths))
    sums[lengths > 0] = np.add.reduceat(
        np.append(weights, 0.0)[lookup_indices][codes], offsets[:-1][lengths > 0]
    )
    rare_keys = list_array(
        encoded.dictionary.take(codes[rare_indices]),
        np.searchsorted(rare_indices, offsets),
    )
    return struct_array(n=lengths, weight=sums, rare=rare_keys)
