"""Near-duplicate detection with an exact, vertically partitioned Jaccard self-join on word shingles.

Shingles are range-partitioned into fragments by their 64-bit hash (Rong et al., "Fast and scalable distributed set
similarity joins for big data analytics", 2017). Each document's shingle set is split into one segment per fragment.
Overlaps are counted per segment and summed per pair.

Most pairs are pruned before that step, with no false negatives:

1. Documents with identical sets form an equivalence class, represented by its lowest id.
2. The first fragments are enough to show that most documents have too many unique shingles to match any other.
3. Similar sets must share one of their rarest shingles, early enough in both (the prefix and positional filters).

Sets are compared by hash. For documents of a thousand shingles, a false match occurs about once in 10^13 pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    nvl,
    octet_length,
    posexplode,
)

from lapledger.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    text_batches,
)
from lapledger.llm.plumbing import (
    pack_row_struct,
    freeing_shuffles,
    ship_library,
    shuffle_partitions,
)
from lapledger.llm.shingles import shingle_sets
from lapledger.operators.graph import connected_components
from lapledger.operators.skew import join_aggregate, with_aggregates
from lapledger.runtime import Scratch, materialize

_FRAGMENT_BITS = 3
_NUM_FRAGMENTS = 1 << _FRAGMENT_BITS
_SHINGLES_PER_BUCKET = 1 << 20
_SKETCH_LONGS = 16
# Documents that share a shingle are joined in tiles of about this many rows per side, however frequent the shingle.
_TILE = 256

_PAIR_KEY = ["doc_id", "other_id"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs a width of at least 1 and a percentage from 1 to 100"
            )

    def reached(self, overlap: str) -> Column:
        """Return whether sets of ``size`` and ``other_size`` with the given overlap meet the similarity threshold."""
        return expr(
            f"{100 + self.percent} * ({overlap}) >= {self.percent} * (size + other_size)"
        )


NEAR_DUPLICATE_SIMILARITY = SimilarityConfig()


def similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Null texts and texts without words match
    nothing. Rows with a null id are dropped. Rows that share an id are treated as one document, using the largest
    shingle set if their texts differ. Other columns are ignored, and empty input produces an empty result.

    To avoid all-pairs comparison within a group of near duplicates, each document is first compared with the hub
    (most representative document) of each of its rare shingles. A second pass checks only pairs not yet connected.
    """
    with freeing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        members, sets, postings = _build_index(docs, similarity, scratch)
        hub_pairs = scratch.save(_hub_candidate_pairs(postings, similarity))
        components = connected_components(
            _links(hub_pairs, sets, similarity).select(*_PAIR_KEY), scratch
        )

        labelled = _with_component_id(postings, "doc_id", components)
        remaining_pairs = _cross_component_pairs(
            labelled, sets, similarity, scratch
        ).join(_symmetrize_pairs(hub_pairs), _PAIR_KEY, "left_anti")
        new_edges, metrics = scratch.save_measured(
            _links(remaining_pairs, sets, similarity).select(*_PAIR_KEY)
        )
        if metrics["rows"]:
            components = connected_components(components.union(new_edges), scratch)
        groups = _with_component_id(members, "class_id", components)
        return materialize(
            groups.select("doc_id", col("size").alias("n_shingles"), "component_id")
        )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes (identical shingle sets), and the document-to-class mapping.

    Input is handled as in ``similarity_groups``. Each pair has two class ids, ``doc_id`` < ``other_id``, and their
    ``jaccard`` similarity. The mapping has ``doc_id`` and ``class_id``. A group of n distinct near duplicates can
    produce up to n * (n - 1) / 2 pairs.
    """
    with freeing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        members, sets, postings = _build_index(docs, similarity, scratch)
        pairs = _cross_component_pairs(
            postings.withColumn("component_id", col("doc_id")),
            sets,
            similarity,
            scratch,
        )
        return materialize(_links(pairs, sets, similarity)), materialize(
            members.select("doc_id", "class_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep one row per near-duplicate group (the lowest id), preserving all columns. Rows with a null id are kept."""
    representatives = similarity_groups(docs, similarity).filter(
        "doc_id = component_id"
    )
    retained_docs = docs.select(pack_row_struct(docs), "doc_id").join(
        representatives, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(
            octet_length("row.text").desc(), "row.text"
        )
    )
    return (
        retained_docs.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's class, plus the shingle sets and prefix postings of classes that may have a match."""
    ship_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    summaries = _map_shingle_sets(
        texts, similarity, _summarize_sets, "doc_id bigint, size bigint, digest binary"
    )
    largest_sets = summaries.groupBy("doc_id").agg(
        expr("max(struct(size, digest)) AS set"), expr("count(*) AS copies")
    )
    documents, metrics = scratch.save_measured(
        largest_sets.select("doc_id", "set.*", "copies"), shingles=F.sum("size")
    )

    classes = (
        documents.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"))
    )
    members = join_aggregate(documents, classes, ["digest"], "left").withColumn(
        "class_id", nvl("class_id", "doc_id")
    )
    members = scratch.save(members)

    # The count for a duplicated id may combine several texts, so it cannot be used for pruning.
    unique_counts = _count_unique(texts, similarity, metrics["shingles"] or 0)
    candidate_filter = (
        f"copies > 1 OR 100 * (size - nvl(unique, 0)) >= {similarity.percent} * size"
    )
    representatives = (
        members.filter("doc_id = class_id AND size > 0")
        .join(unique_counts, "doc_id", "left")
        .filter(candidate_filter)
    )
    candidate_texts = texts.join(
        scratch.save(representatives.select("doc_id", "digest")).hint("shuffle_hash"),
        "doc_id",
    ).distinct()
    schema = "doc_id bigint, size bigint, segments array<array<bigint>>, sketch array<bigint>"
    sets = scratch.save(
        _map_shingle_sets(candidate_texts, similarity, _split_into_segments, schema)
    )
    postings = scratch.save(_prefix_postings(sets, similarity))
    return members, sets, scratch.save(_with_hubs(postings, similarity))


def _map_shingle_sets(
    texts: DataFrame,
    similarity: SimilarityConfig,
    batch_fn: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of rows with its shingles and offsets. Sets are cheaper to recompute than store."""

    def map_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for row_slice, text_batch in text_batches(record_batch["text"]):
                yield batch_fn(
                    record_batch[row_slice], *shingle_sets(text_batch, similarity.width)
                )

    return texts.mapInArrow(map_batches, schema)


def _summarize_sets(
    rows: pa.RecordBatch, shingles: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    digests = pa.array(
        map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1])), pa.binary()
    )
    return pa.record_batch(
        {"doc_id": rows["doc_id"], "size": np.diff(offsets), "digest": digests}
    )


def _fragment_ids(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _FRAGMENT_BITS)).view(np.int64)


def _split_into_segments(
    rows: pa.RecordBatch, shingles: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Split each set into one segment per fragment and build a bitmap sketch in which each shingle flips one bit."""
    row_indices = offsets_to_parent_indices(offsets)
    row_offsets = np.arange(len(rows) + 1)
    n_bits = 64 * _SKETCH_LONGS
    sizes = np.bincount(
        row_indices * _NUM_FRAGMENTS + _fragment_ids(shingles),
        minlength=len(rows) * _NUM_FRAGMENTS,
    )
    segments = list_array(
        list_array(shingles.view(np.int64), lengths_to_offsets(sizes)),
        row_offsets * _NUM_FRAGMENTS,
    )
    bit_indices = (shingles % np.uint64(n_bits)).view(np.int64)
    sketches = np.zeros(len(rows) * _SKETCH_LONGS, np.int64)
    np.bitwise_xor.at(
        sketches, row_indices * _SKETCH_LONGS + bit_indices // 64, 1 << bit_indices % 64
    )

    summaries = _summarize_sets(rows, shingles, offsets)
    sets = summaries.drop_columns("digest").append_column("segments", segments)
    sets = sets.append_column(
        "sketch", list_array(sketches, row_offsets * _SKETCH_LONGS)
    )
    return sets.filter(pc.equal(summaries["digest"], rows["digest"]))


def _count_unique(
    texts: DataFrame, similarity: SimilarityConfig, total_shingles: int
) -> DataFrame:
    """Compute ``unique`` per ``doc_id``: a lower bound on the number of its shingles that occur in no other row.

    The scanned fragments cover nearly twice the fraction of a set needed to rule out a match. Shingles are shuffled
    as 32-bit fingerprints into buckets of bounded size, where a collision only lowers the bound. Shingles are
    deduplicated per batch, so even one that occurs in every document causes little skew.
    """
    n_fragments = min(
        _NUM_FRAGMENTS, 1 + 3 * _NUM_FRAGMENTS * (100 - similarity.percent) // 200
    )
    min_buckets = total_shingles * n_fragments // _NUM_FRAGMENTS // _SHINGLES_PER_BUCKET
    n_buckets = max(min_buckets, 4 * shuffle_partitions(texts.sparkSession))

    def bucket_shingles(
        rows: pa.RecordBatch, shingles: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        selected = np.flatnonzero(_fragment_ids(shingles) < n_fragments)
        keys = (shingles[selected] >> 32) % np.uint64(n_buckets) << 32 | shingles[
            selected
        ] & 0xFFFFFFFF
        keys, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        doc_ids = pa.array(
            rows["doc_id"].to_numpy()[
                offsets_to_parent_indices(offsets)[selected[first_indices]]
            ],
            mask=counts > 1,
        )
        bucket_offsets = run_offsets(keys >> 32)
        fingerprints = list_array(keys.astype(np.int32), bucket_offsets)
        bucket_ids = (keys[bucket_offsets[:-1]] >> 32).astype(np.int64)
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "marks": fingerprints,
                "holders": list_array(doc_ids, bucket_offsets),
            }
        )

    def count_unique_in_bucket(bucket: pa.Table) -> pa.Table:
        fingerprints, doc_ids = (
            bucket[name].combine_chunks().flatten() for name in ("marks", "holders")
        )
        order = np.argsort(fingerprints.to_numpy())
        runs = run_offsets(fingerprints.to_numpy()[order])
        counts = (
            doc_ids.take(order[runs[:-1][np.diff(runs) == 1]])
            .drop_null()
            .value_counts()
        )
        return pa.table(counts.flatten(), ["doc_id", "unique"])

    bucketed = _map_shingle_sets(
        texts,
        similarity,
        bucket_shingles,
        "bucket bigint, marks array<int>, holders array<bigint>",
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        count_unique_in_bucket, "doc_id bigint, unique bigint"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("unique").alias("unique"))


def _prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build postings for the shared shingles in each set's prefix, with the set ordered by ascending frequency.

    ``rest`` is the suffix length: the number of shingles from this one to the end of the set.
    """
    exploded = sets.select(
        "doc_id", "size", explode(flatten("segments")).alias("shingle")
    )
    shared = join_aggregate(
        exploded, exploded.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    doc_window = Window.partitionBy("doc_id")
    suffix_length = F.row_number().over(doc_window.orderBy(desc("count"), "shingle"))
    unique_ratio = 1 - count("*").over(doc_window) / col("size")
    ranked = shared.select(
        "shingle",
        "doc_id",
        "size",
        suffix_length.cast("bigint").alias("rest"),
        unique_ratio.alias("oddness"),
    )
    return ranked.filter(f"100 * rest >= {similarity.percent} * size")


def _with_hubs(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each shingle's ``hub``: the document in its posting list with the lowest fraction of unique shingles.

    Also prunes postings whose suffix is too short to match even the smallest set in the list, as is the case for
    pages that only share boilerplate.
    """
    hub = expr(
        "min(struct(oddness, doc_id AS other_id, size AS other_size, rest AS other_rest))"
    )
    postings_with_hubs = with_aggregates(
        postings, ["shingle"], {"hub": hub, "other_size": F.min("size")}
    )
    return postings_with_hubs.filter(similarity.reached("rest")).drop(
        "oddness", "other_size"
    )


def _hub_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = postings.select("doc_id", "size", "rest", "hub.*").filter(
        "doc_id != other_id"
    )
    return (
        pairs.filter(similarity.reached("least(rest, other_rest)"))
        .select(*_PAIR_KEY)
        .distinct()
    )


def _cross_component_pairs(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Generate candidate pairs whose ``component_id`` differs, with the lower id first.

    For each shingle, only documents outside its largest component are used to probe for matches.
    """
    component_counts = postings.groupBy("shingle", "component_id").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        expr("max(struct(count, component_id)).component_id AS largest"),
        expr(f"ceil(sum(count) / {_TILE}) AS columns"),
        expr(f"ceil((sum(count) - max(count)) / {_TILE}) AS lines"),
    )
    candidate_postings = join_aggregate(
        postings.drop("hub"), shingle_stats.filter("lines > 0"), ["shingle"]
    )
    candidate_postings = scratch.save(
        candidate_postings.join(sets.select("doc_id", "sketch"), "doc_id")
    )

    left = candidate_postings.filter("component_id != largest").selectExpr(
        "*",
        "pmod(xxhash64(doc_id), lines) AS line",
        "explode(sequence(0, columns - 1)) AS column",
    )
    right = candidate_postings.selectExpr(
        "shingle",
        "doc_id AS other_id",
        *(
            f"{name} AS other_{name}"
            for name in ("size", "rest", "sketch", "component_id")
        ),
        "pmod(xxhash64(doc_id), columns) AS column",
        "explode(sequence(0, lines - 1)) AS line",
    )
    # The Hamming distance between sketches is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(_SKETCH_LONGS)
    )
    return (
        left.join(right, ["shingle", "line", "column"])
        .filter("other_component_id = largest OR component_id < other_component_id")
        .filter(similarity.reached("least(rest, other_rest)"))
        .filter(similarity.reached(f"(size + other_size - ({hamming_distance})) div 2"))
        .selectExpr(
            "least(doc_id, other_id) AS doc_id",
            "greatest(doc_id, other_id) AS other_id",
        )
        .distinct()
    )


def _links(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold, computing overlap per fragment and summing it."""
    segments = sets.select(
        "doc_id", "size", posexplode("segments").alias("fragment", "segment")
    )
    segments = segments.filter("size(segment) > 0")
    other_segments = segments.toDF(
        "other_id", "other_size", "fragment", "other_segment"
    )
    return (
        pairs.withColumn(
            "fragment", expr(f"explode(sequence(0, {_NUM_FRAGMENTS - 1}))")
        )
        .join(segments, ["doc_id", "fragment"])
        .join(other_segments, ["other_id", "fragment"])
        .groupBy(*_PAIR_KEY, "size", "other_size")
        .agg(expr("sum(size(array_intersect(segment, other_segment))) AS overlap"))
        .filter(similarity.reached("overlap"))
        .selectExpr(*_PAIR_KEY, "overlap / (size + other_size - overlap) AS jaccard")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) AS (doc_id, other_id)"
    )


def _with_component_id(
    rows: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Look up the ``component_id`` of each node in ``node_col``, defaulting to the node's own id."""
    labelled = rows.join(components.toDF(node_col, "component_id"), node_col, "left")
    return labelled.withColumn("component_id", nvl("component_id", node_col))
