"""Test I-Match fingerprints against their underlying term sets."""

import math
import random
from collections import Counter
from statistics import mean

import pytest

from tests.llm import corpus
from tests.support import make_df, collect_sorted_rows
from tillstar.llm.fingerprints import build_lexicon, fingerprint_similarity

IDF_RANGE = (math.log(4), math.log(100))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [corpus.random_words(rng, 250) for _ in range(297)]


@pytest.fixture(scope="module")
def band(texts):
    doc_freq = Counter(word for words in texts for word in set(words))
    return {
        word
        for word, n in doc_freq.items()
        if IDF_RANGE[0] <= math.log(len(texts) / n) <= IDF_RANGE[1]
    }


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return build_lexicon(
        corpus.documents(spark, enumerate(map(" ".join, texts))), *IDF_RANGE
    )


def compute_similarities(spark, lexicon, texts, other_texts):
    rows = [
        (" ".join(left), " ".join(right)) for left, right in zip(texts, other_texts)
    ]
    pairs = lexicon.fingerprint(make_df(spark, "text string, other string", rows))
    pairs = lexicon.fingerprint(pairs, "other", "theirs")
    return [
        value
        for (value,) in collect_sorted_rows(
            pairs.select(fingerprint_similarity("fingerprint", "theirs"))
        )
    ]


def test_fingerprint_depends_only_on_term_set_within_idf_range(
    spark, texts, band, lexicon
):
    assert lexicon.size == len(band) > 500
    variants = [
        [f"{w.upper()}," for w in sorted(band.intersection(t))] + ["typo w1"]
        for t in texts
    ]
    assert set(compute_similarities(spark, lexicon, texts, variants)) == {1}


def test_adding_one_term_preserves_some_large_subset_hashes(
    spark, texts, band, lexicon
):
    rows = [
        (i, " ".join(texts[0] + [term]))
        for i, term in enumerate(["", *band - set(texts[0])])
    ]
    result = lexicon.fingerprint(corpus.documents(spark, rows))
    hashes = [
        fingerprint.split("-") for _, _, fingerprint in collect_sorted_rows(result)
    ]
    for edited_hashes in hashes[1:]:
        assert edited_hashes[0] != hashes[0][0]
        assert 2 <= sum(a == b for a, b in zip(edited_hashes[1:9], hashes[0][1:9])) <= 3


def test_similarity_decreases_with_edit_size(spark, texts, lexicon):
    def mean_splice_similarity(offset):
        spliced = [
            left[:offset] + right[offset:] for left, right in zip(texts, texts[1:])
        ]
        return mean(compute_similarities(spark, lexicon, texts, spliced))

    small_edit, half_replaced, unrelated = map(mean_splice_similarity, (245, 125, 0))
    assert 1 > small_edit > 0.6 > half_replaced > 4 * unrelated
    assert unrelated < 0.02


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = corpus.edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result = build_lexicon(docs).fingerprint(docs).collect()
    corpus.assert_columns_preserved(result)
    assert len(result) == len(rows)
    pairs = {((row.text or "").strip(), row.fingerprint) for row in result}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_empty_input_returns_empty_lexicon_and_no_rows(spark):
    docs = corpus.documents(spark, [])
    lexicon = build_lexicon(docs)
    assert (lexicon.size, lexicon.fingerprint(docs).collect()) == (0, [])
    assert compute_similarities(spark, lexicon, [[], ["a"]], [[], ["b"]]) == [0, 1]


def test_rejects_lexicon_exceeding_max_terms(spark, texts):
    with pytest.raises(ValueError, match="lower max_idf"):
        build_lexicon(
            corpus.documents(spark, enumerate(map(" ".join, texts))),
            *IDF_RANGE,
            max_terms=9,
        )


def test_lexicon_lookup_is_single_projection_without_per_row_copy(
    spark, sample_corpus, lexicon
):
    result = lexicon.fingerprint(
        spark.read.parquet(f"{sample_corpus}/documents.parquet")
    )
    plan = result._jdf.queryExecution().optimizedPlan()
    assert (plan.nodeName(), plan.child().nodeName()) == ("Project", "LogicalRelation")
