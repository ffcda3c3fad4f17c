"""Detect the licence of every file in a tree, from its own header or else from the nearest ancestor licence file.

Headers and licence files are matched to templates by the cosine similarity of their TF-IDF vectors over unigrams and
bigrams. The vectors are stored as sparse rows and joined on the term. Inheritance is resolved by joining each
directory's ancestors to the directories that contain a licence file. Only built-in expressions are used, and the
only text shuffled is the extracted legal passages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from lapledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lapledger.llm.plumbing import pack_row_struct, let
from lapledger.operators.frames import records_to_dataframe
from lapledger.operators.skew import join_aggregate
from lapledger.runtime import materialize

UNRECOGNISED = "NOASSERTION"

_RESULT_COLUMNS = ("license", "similarity", "evidence", "license_path")
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
_LEGAL_WORD = r"(?i)licen[cs]|copyright|rights reserved|permission|distribut|warrant|public domain|released under|\bCC"
# Lines with a legal keyword belong to the same header if at most two other lines separate them.
_MAX_STEP = 3
# IDF for out-of-vocabulary terms (those in no template), such as the names of copyright holders.
_UNKNOWN_TERM_WEIGHT = 2.0


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect each file's licence from its ``text`` and slash-separated ``path``.

    Drops ``text`` and adds these columns, replacing any with the same names:

    - ``license``: the identifier of the most similar template. A grant takes precedence over "all rights reserved".
    - ``similarity``: the cosine similarity to that template, at least ``min_similarity``
    - ``evidence``: ``header``, ``license file`` or ``inherited``
    - ``license_path``: the file in which the licence was found

    A header is any block of lines with legal keywords, anywhere in the text. A licence file that matches no template
    gets ``NOASSERTION``, which is inherited too, since the file still overrides those higher in the tree. Ties,
    including those between licence files in one directory, are broken by identifier and then by path. All four
    columns are null if there is no evidence.

    A null text has no header, and a null path inherits nothing. Every row gets a result, including duplicates.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    directory_parts = array_remove(split(regexp_replace("path", "[^/]*$", ""), "/"), "")
    parsed_files = files.select(
        pack_row_struct(files, "text", *_RESULT_COLUMNS),
        monotonically_increasing_id().alias("id"),
        "path",
        array_join(directory_parts, "/").alias("directory"),
        is_license_file.alias("is_license_file"),
        _legal_passages(coalesce("text", lit("")), is_license_file).alias("passages"),
    )
    parsed_files = materialize(parsed_files)
    declared = materialize(
        _detect_declared_licenses(parsed_files, templates, min_similarity)
    )

    inherited = _resolve_inherited_licenses(
        parsed_files.select("directory").dropna().distinct(),
        declared.filter("is_license_file"),
    )
    joined = parsed_files.drop("passages").join(
        declared.select("id", "found"), "id", "left"
    )
    joined = join_aggregate(joined, inherited, ["directory"], "left").withColumn(
        "best", coalesce("found", "inherited")
    )
    evidence = expr(
        "CASE WHEN found IS NOT NULL THEN if(is_license_file, 'license file', 'header') "
        "WHEN inherited IS NOT NULL THEN 'inherited' END AS evidence"
    )
    return joined.select(
        "row.*",
        "best.license",
        "best.similarity",
        evidence,
        col("best.path").alias("license_path"),
    )


def _legal_passages(text: Column, is_license_file: Column) -> Column:
    """Extract the candidate passages to match against the templates.

    These are each line with a legal keyword (alone and with the next line), each block of such lines, and the full
    text of a licence file.
    """

    def extract_passages(lines: Column) -> Column:
        def build_passages(legal_indices: Column) -> Column:
            def is_boundary(line_idx: Column, neighbour_idx: Column) -> Column:
                return neighbour_idx.isNull() | (
                    F.abs(line_idx - neighbour_idx) > _MAX_STEP
                )

            starts = F.filter(
                legal_indices,
                lambda line_idx, i: is_boundary(line_idx, get(legal_indices, i - 1)),
            )
            ends = F.filter(
                legal_indices,
                lambda line_idx, i: is_boundary(line_idx, get(legal_indices, i + 1)),
            )
            blocks = zip_with(
                starts,
                ends,
                lambda start, end: F.slice(lines, start + 1, end - start + 1),
            )
            headers = transform(blocks, lambda block: array_join(block, "\n"))
            line_pairs = transform(
                legal_indices,
                lambda line_idx: array_join(F.slice(lines, line_idx + 1, 2), "\n"),
            )
            return concat(
                transform(legal_indices, lambda line_idx: lines[line_idx]),
                line_pairs,
                headers,
            )

        line_indices = transform(
            lines, lambda line, i: when(line.rlike(_LEGAL_WORD), i)
        )
        return let(array_compact(line_indices), build_passages)

    full_text = array_compact(array(when(is_license_file, text)))
    return array_union(let(split(text, "\n"), extract_passages), full_text)


def _term_frequencies(passages: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the log-scaled ``tf`` of each unigram and bigram per ``passage``. Version 3.0 is normalized to 3."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    normalized = regexp_replace(
        replace(lower("passage"), lit("licenc"), lit("licens")), r"(?<=\d)\.0\b", ""
    )
    terms = let(
        regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0), append_bigrams
    )
    grouped = passages.select(*key_cols, explode(terms).alias("term")).groupBy(
        *key_cols, "term"
    )
    return grouped.agg((1 + log(count("*"))).alias("tf"))


def _l2_normalized_weight(*key_cols: str) -> Column:
    """Return a term's TF-IDF weight, L2-normalized within its passage."""
    weight = col("tf") * col("idf")
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_cols)))


def _template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from each ``term`` to its ``idf`` and its weight in every template containing it.

    Computing the IDF from the templates keeps a file's licence independent of the rest of the corpus.
    """
    records = [
        {"template": i, "license": spdx, "passage": text}
        for i, (spdx, text) in enumerate(templates)
    ]
    passages = records_to_dataframe(
        spark, records, "template int, license string, passage string"
    )
    terms = _term_frequencies(passages, "template", "license")
    terms = terms.withColumn(
        "idf", 1 + log(len(templates) / count("*").over(Window.partitionBy("term")))
    )
    terms = terms.withColumn("template_weight", _l2_normalized_weight("template"))
    postings = collect_list(struct("template", "license", "template_weight")).alias(
        "uses"
    )
    return terms.groupBy("term", "idf").agg(postings)


def _detect_declared_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the files that declare a licence, with a ``found`` struct that sorts the best match first."""
    passages = files.select("id", posexplode("passages").alias("number", "passage"))
    # Safe to broadcast: the index scales with the templates, which already fit in memory, not with the corpus.
    index = broadcast(_template_index(files.sparkSession, templates))
    terms = _term_frequencies(passages.repartition("id"), "id", "number").join(
        index, "term", "left"
    )
    terms = terms.fillna({"idf": _UNKNOWN_TERM_WEIGHT}).withColumn(
        "weight", _l2_normalized_weight("id", "number")
    )
    similarities = (
        terms.select("id", "number", "weight", inline("uses"))
        .groupBy("id", "number", "template", "license")
        .agg(expr("round(sum(weight * template_weight), 9) AS similarity"))
        .filter(col("similarity") >= min_similarity)
    )
    rank = (
        (col("license") == ALL_RIGHTS_RESERVED).cast("int") - col("similarity")
    ).alias("rank")
    best_matches = similarities.groupBy("id").agg(
        F.min(struct(rank, "license", "similarity")).alias("best")
    )
    joined = files.select("id", "path", "directory", "is_license_file").join(
        best_matches, "id", "left"
    )
    return joined.filter("is_license_file OR best IS NOT NULL").selectExpr(
        "id",
        "directory",
        "is_license_file",
        f"struct(nvl(best.rank, 1) AS rank, nvl(best.license, '{UNRECOGNISED}') AS license, best.similarity, path)"
        " AS found",
    )


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Resolve the ``inherited`` licence of each ``directory`` from the nearest licence file in it or an ancestor."""
    declared = license_files.groupBy(col("directory").alias("ancestor")).agg(
        F.min("found").alias("found")
    )
    depths = sequence(lit(0), size(split("directory", "/")))
    ancestors = directories.select("directory", explode(depths).alias("depth"))
    ancestors = ancestors.withColumn(
        "ancestor", expr("substring_index(directory, '/', depth)")
    )
    candidates = join_aggregate(ancestors, declared, ["ancestor"])
    return candidates.groupBy("directory").agg(
        max_by("found", "depth").alias("inherited")
    )
