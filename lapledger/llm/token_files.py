"""Store a corpus as grammar-compressed token ids, supporting full scans and random access.

The token ids of all documents form one stream, sorted by ascending ``doc_id``. The stream is split into shards at
document boundaries, and each shard has its own Re-Pair grammar. A shard is stored as one Parquet row, which provides
atomic commits and works on any file system that Spark supports:

- ``part``, ``start``, ``n_tokens``: the file index, the shard's token offset within that file, and its token count
- ``doc_ids``, ``doc_lengths``: the shard's documents, in order
- ``first_rule``: the lowest symbol that is not a token id
- ``rules``, ``lengths``, ``symbols``: each rule's symbol pair, its expanded length in tokens, and the compressed
  sequence. These are 32-bit integers stored as four byte planes, least significant plane first.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, least, lit, spark_partition_id

from lapledger.functions.values import typed_literal
from lapledger.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    batch_slices,
    text_batches,
)
from lapledger.llm.grammar import Grammar
from lapledger.llm.plumbing import ship_library
from lapledger.llm.tokens import ENCODE_BATCH_BYTES, shared_encoder

_SHARD_SCHEMA = (
    "start bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "first_rule bigint, rules binary, lengths binary, symbols binary"
)

# Rows are megabytes in size, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 2,
    shard_tokens: int = 1 << 19,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    A shard holds up to ``shard_tokens`` tokens, or a single longer document. Null or empty text encodes to just
    ``end_id``. Null document ids sort first, and rows with duplicate ids are all written, in unspecified order. Other
    columns are ignored. Empty input produces a directory that reads back as empty.
    """
    ship_library(docs.sparkSession)
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_offset = 0
        for batch in batches:
            for rows, texts in text_batches(batch["text"], ENCODE_BATCH_BYTES):
                ids, offsets = get_encoder().encode(texts, end_id)
                for shard in batch_slices(offsets, shard_tokens):
                    bounds = offsets[shard.start : shard.stop + 1]
                    grammar = Grammar.compress(ids[bounds[0] : bounds[-1]])
                    yield _shard_row(
                        file_offset + bounds[0],
                        batch["doc_id"][rows][shard],
                        np.diff(bounds),
                        grammar,
                    )
                file_offset += len(ids)

    # Break ties on the source partition so that a heavily duplicated doc_id is spread across tasks.
    texts = docs.select(
        col("doc_id").cast("bigint"), "text", spark_partition_id().alias("origin")
    )
    shards = texts.orderBy("doc_id", "origin").mapInArrow(compress, _SHARD_SCHEMA)
    shards.withColumn("part", spark_partition_id()).write.options(
        **_PARQUET_OPTIONS
    ).save(path, "parquet")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and little-endian uint32 ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            lengths = shard["doc_lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            ids = binary_array(grammar.decode().astype("<u4", copy=False), offsets)
            starts = shard["start"].as_py() + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )

    return _read_shards(spark, path).mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Decode only the tokens in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            shard_start = shard["start"].as_py()
            ids = grammar.extract(max(start - shard_start, 0), stop - shard_start)
            yield pa.record_batch(
                {
                    "start": [max(start, shard_start)],
                    "ids": [ids.astype("<u4").tobytes()],
                }
            )

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return (
        _read_shards(spark, path, start, stop)
        .filter(overlaps)
        .mapInArrow(extract, "start bigint, ids binary")
    )


def _read_shards(
    spark: SparkSession, path: str, start: int = 0, stop: float = np.inf
) -> DataFrame:
    """Read shards from the files that overlap a token range, converting ``start`` to a global stream offset."""
    ship_library(spark)
    shards = spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(path)
    part_sizes = dict(shards.groupBy("part").sum("n_tokens").collect())
    part_offsets = list(
        accumulate(
            (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
            initial=0,
        )
    )
    part_filter = col("part").between(
        bisect_right(part_offsets, start) - 1, bisect_left(part_offsets, stop) - 1
    )
    offset = get(typed_literal(part_offsets, "array<bigint>"), "part")
    return shards.filter(part_filter).withColumn("start", col("start") + offset)


def _shard_row(
    start: int, doc_ids: pa.Array, doc_lengths: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    list_offsets = np.array([0, len(doc_ids)])
    return pa.record_batch(
        {
            "start": [start],
            "n_tokens": [doc_lengths.sum()],
            "doc_ids": list_array(doc_ids, list_offsets),
            "doc_lengths": list_array(doc_lengths, list_offsets),
            "first_rule": [grammar.first_rule],
            "rules": [_to_byte_planes(grammar.rules)],
            "lengths": [_to_byte_planes(grammar.lengths)],
            "symbols": [_to_byte_planes(grammar.symbols)],
        }
    )


def _deserialize_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            rules, lengths, symbols = (
                _from_byte_planes(shard[name])
                for name in ("rules", "lengths", "symbols")
            )
            yield shard, Grammar(
                shard["first_rule"].as_py(), rules.reshape(-1, 2), lengths, symbols
            )


def _to_byte_planes(values: np.ndarray) -> bytes:
    return b"".join(
        (values >> shift).astype(np.uint8).tobytes() for shift in (0, 8, 16, 24)
    )


def _from_byte_planes(planes: pa.BinaryScalar) -> np.ndarray:
    return (
        np.stack(np.split(np.frombuffer(planes.as_buffer(), np.uint8), 4), axis=1)
        .view("<u4")
        .ravel()
    )
