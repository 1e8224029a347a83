"""Tests for the quality classifier against a reference formula and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import make_df, collect_sorted_rows, sql_rows
from tillstar.llm import queries
from tillstar.llm.quality import (
    RATIO_FEATURES,
    FEATURES,
    fit_quality,
    extract_text_features,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_features_match_hand_computed_values():
    text = "Buy buy buy buy\nnow! 42 ###"
    features = extract_text_features(pa.array([text]))[0]
    assert np.expm1(features[:3]) == pytest.approx([7, 3, 3.5])
    assert dict(zip(RATIO_FEATURES, np.sin(features[3:]) ** 2)) == pytest.approx(
        {
            "capitals": 1 / 15,
            "digits": 2 / 21,
            "stops": 1 / 21,
            "symbols": 3 / 21,
            "short_words": 6 / 7,
            "wordlike_words": 5 / 7,
            "distinct_words": 5 / 7,
            "commonest_word": 2 / 7,
            "stuttered_words": 2 / 7,
            "repeated_word_pairs": 1 / 7,
        }
    )
    assert (
        extract_text_features(pa.array(["Buy", "", text, "###"]))[2] == features
    ).all()


def test_scores_match_regularized_gaussian_posterior(spark, sample_corpus):
    rows = corpus.sample_rows(sample_corpus)[:120]
    targets = np.array([doc_id % 3 > 0 for doc_id, _ in rows])
    features = extract_text_features(pa.array([text for _, text in rows]))
    priors = (np.bincount(targets) + 1) / (len(rows) + 2)
    covariances = [np.cov(features[targets == label].T, bias=True) for label in (0, 1)]
    pooled_cov = priors[0] * covariances[0] + priors[1] * covariances[1]

    def weighted_density(label):
        cov = 0.8 * (0.7 * covariances[label] + 0.3 * pooled_cov)
        cov += 0.2 * np.diag(np.maximum(features.var(axis=0), 1e-4))
        centered = features - features[targets == label].mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(cov), centered
        )
        return (
            priors[label] * np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(cov))
        )

    labels = [(doc_id, int(label)) for (doc_id, _), label in zip(rows, targets)]
    ignored_labels = [labels[0], (None, 1), (5, None), (6, 7), (10**9, 0)]
    docs = corpus.documents(spark, rows)
    model = fit_quality(
        docs,
        make_df(spark, LABELS_SCHEMA, labels + ignored_labels),
        pooling=0.3,
        shrinkage=0.2,
    )
    scores = [score for _, _, score in collect_sorted_rows(model.score(docs))]
    assert scores == pytest.approx(
        weighted_density(1) / (weighted_density(0) + weighted_density(1)), abs=1e-6
    )
    assert features.shape[1] == len(FEATURES)


def test_held_out_predictions_match_labels(spark, sample_corpus):
    true_labels = dict(sql_rows(sample_corpus, "SELECT doc_id, quality FROM labels"))
    result = queries.quality_scores(spark, sample_corpus).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in result
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = corpus.edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, i % 2) for i, (doc_id, _) in enumerate(rows)]
    )
    model = fit_quality(docs, labels)

    scored_rows = model.score(docs).collect()
    corpus.assert_columns_preserved(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0}

    filtered_rows = model.keep_good(
        docs.withColumn("score", F.lit("theirs")), 0.3
    ).collect()
    assert [row.score for row in filtered_rows] == ["theirs"] * sum(
        row.score >= 0.3 for row in scored_rows
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_missing_class_falls_back_to_smoothed_prior(spark, labels, score):
    docs = corpus.documents(
        spark, [(1, "some words"), (2, "OTHER!! WORDS!!"), (3, "7")]
    )
    model = fit_quality(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 3
    )
    assert model.score(docs.limit(0)).collect() == []
