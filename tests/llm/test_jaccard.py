"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from lapledger.llm import jaccard, queries
from lapledger.llm.jaccard import (
    NEAR_DUPLICATE_SIMILARITY,
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from lapledger.runtime import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_words,
    random_text,
    sample_texts,
    table,
)
from tests.support import sample_dir, sorted_tuples


def shingles(text, width):
    words = lower_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, threshold_percent):
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, intersection / union)
        for a, b, intersection, union in pairs
        if intersection and 100 * intersection >= threshold_percent * union
    ]


def reference_clusters(texts, similarity=NEAR_DUPLICATE_SIMILARITY):
    shingle_sets = {
        doc_id: shingles(text, similarity.width) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in find_similar_pairs(shingle_sets, similarity.percent):
        low, high = sorted([labels[a], labels[b]])
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )


def generate_near_duplicates(seed):
    """Generate texts by making small edits to earlier ones, so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        random_text(seed + i, length).split()
        for i, length in enumerate([12, 30, 60, 60, 150])
    ]
    for _ in range(220):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(4)] = rng.choices("abc", k=rng.randrange(4))
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity", [NEAR_DUPLICATE_SIMILARITY, SimilarityConfig(width=2, percent=93)]
)
def test_similarity_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "_TILE", 8)
    words = random_text(99, 104).split()
    boundary_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts = [
        *generate_near_duplicates(1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
    ]
    expected = reference_clusters(dict(enumerate(texts)), similarity)
    assert (
        sorted_tuples(similarity_groups(make_documents(spark, texts), similarity))
        == expected
    )


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(2)
    similarity = SimilarityConfig(percent=60)
    shingle_sets = [shingles(text, 5) for text in texts]
    edges, classes = similar_pairs(make_documents(spark, texts), similarity)
    assert sorted_tuples(classes) == [
        (doc_id, shingle_sets.index(shingle_set))
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert sorted_tuples(edges) == find_similar_pairs(
        {shingle_sets.index(shingle_set): shingle_set for shingle_set in shingle_sets},
        60,
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts, original_links = [], jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_links(pairs, *args),
    )
    words = random_text(3, 150).split()
    texts = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 + 1 :]])
        for i in range(1000)
    ]
    assert {
        row.component_id
        for row in similarity_groups(make_documents(spark, texts)).collect()
    } == {0}
    assert sum(pair_counts) < 5 * len(texts)


def test_pages_sharing_only_boilerplate_produce_no_postings(spark):
    pages = [
        random_text(6, 174) + "".join(f" own{page}x{word}" for word in range(30))
        for page in range(300)
    ]
    with Scratch(spark) as scratch:
        _, shingle_sets, postings = jaccard._build_index(
            make_documents(spark, pages), NEAR_DUPLICATE_SIMILARITY, scratch
        )
        assert (shingle_sets.count(), postings.count()) == (300, 0)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    text = random_text(4, 100)
    rows = [
        (7, text),
        (2, text + " more"),
        (2, text + " more"),
        (9, "a"),
        (9, random_text(5, 9)),
        (None, text),
        (8, None),
    ]
    docs = table(
        spark,
        "doc_id bigint, text string, size int, component_id int",
        [(*row, 1, 2) for row in rows],
    )
    assert sorted_tuples(drop_near_duplicates(docs)) == sorted_tuples(
        (*rows[i], 1, 2) for i in (1, 4, 5, 6)
    )


def test_empty_input_returns_no_groups(spark):
    assert similarity_groups(make_documents(spark, [])).collect() == []


def test_near_copy_groups_query_matches_reference(spark):
    assert sorted_tuples(
        queries.near_copy_groups(spark, sample_dir("sf0.001"))
    ) == reference_clusters(sample_texts())
