"""Queries that run the corpus operators on the tables in a data directory, replacing large outputs with checksums.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``conversations``, each as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
)

from lapledger.llm.chat import format_chats
from lapledger.llm.decontamination import mark_contamination
from lapledger.llm.jaccard import similarity_groups
from lapledger.llm.licenses import scan_licenses
from lapledger.llm.packing import tokenize_and_chunk, pack_chunks
from lapledger.llm.quality import evaluate_quality, learn_quality_rules
from lapledger.llm.scoring import LanguageModel, score_texts
from lapledger.llm.secret_patterns import RULES
from lapledger.llm.secret_scan import (
    MODEL_KIND,
    find_secrets,
    label_by_rules,
    train_secret_classifier,
)
from lapledger.llm.sharding import shuffle_into_shards
from lapledger.llm.token_files import read_documents, write_token_files
from lapledger.runtime import new_output_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximal conversations, formatted for training."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards with equal row counts."""
    return shuffle_into_shards(_read_texts(spark, data_dir), shards, seed).selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_chunks(
        checksummed_chunks(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")
    )


def checksummed_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk the documents, adding a checksum of each chunk's token ``ids``."""
    chunks = tokenize_and_chunk(
        docs, _tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), end_id=0
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a count and checksum of the matched items."""
    return mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates and near-duplicates."""
    return similarity_groups(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the fixed rules and those learnt from the labels."""
    docs = _read_texts(spark, data_dir)
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a checksum of the rule matches.

    A span covers the full match, so for an assignment it includes the name. Spans are sorted by start, then by kind.
    """

    def build_span(secret: Column) -> Column:
        rank = array_position(lit([*RULES, MODEL_KIND]), secret.kind)
        text = concat_ws(":", secret.kind, secret.match_start, secret.end)
        return struct(secret.match_start, rank, text.alias("text"))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(sort_array(transform(secrets, build_span))["text"], ",")

    docs = _read_texts(spark, data_dir)
    return find_secrets(docs, train_secret_classifier(label_by_rules(docs))).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(secrets, each -> each.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in RULES
        ),
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret.kind != MODEL_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence of each row in the additional ``files`` table, which has ``path`` and ``text`` columns."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as compressed token files, then read them back with a checksum in place of the token ids."""
    output_path = output_path or new_output_path(spark)
    write_token_files(
        _read_texts(spark, data_dir),
        output_path,
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"),
        end_id=2,
    )
    return (
        read_documents(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split. Documents with a null id are also held out."""
    held_out = expr("nvl(crc32(string(doc_id)) % 10 = 0, true)")
    docs = _read_texts(spark, data_dir).withColumn("held_out", held_out)
    model = LanguageModel.train(docs.filter("NOT held_out"))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
