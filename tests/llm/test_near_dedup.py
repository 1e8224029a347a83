"""Test near-duplicate clustering against brute-force Jaccard similarity of shingle sets."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest

from tests.llm import corpus
from tests.support import collect_rows, collect_sorted_rows
from tillstar.llm import frames, near_dedup, queries
from tillstar.llm.near_dedup import drop_near_duplicates, near_duplicates, plan_search

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows, threshold_pct):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text) for _, text in rows]
    valid_indices = [i for i in range(len(rows)) if sets[i] and ids[i] is not None]

    def is_similar(a, b):
        min_size, max_size = sorted((len(sets[a]), len(sets[b])))
        overlap = (
            len(sets[a] & sets[b]) if 100 * min_size >= threshold_pct * max_size else 0
        )
        return 100 * overlap >= threshold_pct * (min_size + max_size - overlap)

    min_ids = corpus.expected_component_ids(
        ids, [p for p in combinations(valid_indices, 2) if is_similar(*p)]
    )
    return Counter(
        (doc_id, len(s), min_id, doc_id == min_id)
        for doc_id, s, min_id in zip(ids, sets, min_ids)
    )


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    result = collect_rows(queries.duplicate_documents(spark, sample_corpus))
    assert Counter(result) == brute_force_near_duplicates(
        corpus.sample_rows(sample_corpus), 85
    )


def test_clusters_spanning_multiple_blocks_match_brute_force(spark, monkeypatch):
    """Cover a clique, a star without its center, a chain, and documents sharing only a passage."""
    monkeypatch.setattr(near_dedup, "_DOCUMENTS_PER_BLOCK", 8)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(3)
    clique, star, chain, passage = (corpus.random_words(rng, 200) for _ in range(4))
    texts = [corpus.mutate_words(rng, clique, 1) for _ in range(60)]
    texts += [corpus.mutate_words(rng, star, rng.randint(2, 4)) for _ in range(60)]
    texts += [chain := corpus.mutate_words(rng, chain, 3) for _ in range(40)]
    texts += [passage + corpus.random_words(rng, 45) for _ in range(120)]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))

    result = near_duplicates(corpus.documents(spark, rows), recall=0.9999, leaf_size=8)
    assert Counter(collect_rows(result)) == brute_force_near_duplicates(rows, 80)


def test_detects_pairs_at_threshold_and_none_below(spark):
    def make_pair(pair_id, extra_words):
        words = [f"p{pair_id}w{i}" for i in range(89 + extra_words)]
        return [(2 * pair_id, " ".join(words[:89])), (2 * pair_id + 1, " ".join(words))]

    rows = [row for i in range(1500) for row in make_pair(i, 15 if i < 1000 else 16)]
    duplicates = collect_sorted_rows(
        near_duplicates(corpus.documents(spark, rows), 0.85).filter("NOT kept")
    )
    assert len(duplicates) >= 997
    assert all(
        doc_id < 2000 and min_id == doc_id - 1 for doc_id, _, min_id, _ in duplicates
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = corpus.edge_case_rows()
    rows += [(100 + i, text and text.upper() + " ") for i, (_, text) in enumerate(rows)]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    expected = brute_force_near_duplicates(rows, 80)
    assert Counter(collect_rows(near_duplicates(docs))) == expected

    deduped = drop_near_duplicates(docs).collect()
    corpus.assert_columns_preserved(deduped)
    assert Counter(row.doc_id for row in deduped) == Counter(
        r[0] for r in expected.elements() if r[3]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    prefix = " ".join(f"w{n}" for n in range(40))
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", f"concat('{prefix} own', id) AS text"
    )
    assert collect_sorted_rows(
        near_duplicates(docs).groupBy("component_id").count()
    ) == [(0, 12_000)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(corpus.documents(spark, [])).collect() == []


def test_higher_recall_uses_more_trees_and_lower_sketch_threshold():
    (fewer_trees, strict_cutoff), (more_trees, loose_cutoff) = plan_search(
        0.8, 0.9
    ), plan_search(0.8, 0.999)
    assert (
        fewer_trees < more_trees
        and loose_cutoff < strict_cutoff < 0.8 * near_dedup.MINHASHES
    )
    assert plan_search(1, 0.999) == (1, near_dedup.MINHASHES)
    with pytest.raises(ValueError):
        plan_search(0.8, 1)
