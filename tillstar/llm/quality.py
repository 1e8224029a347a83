"""Document quality classification using regularised discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over document-level features. Junk differs from prose in many
directions in feature space, so a linear decision boundary is insufficient and each class needs its
own covariance. Shrinkage keeps the model stable with few labels or a zero-variance feature.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import matrix_to_list_array, map_text_chunks
from tillstar.llm.frames import unique_column_name
from tillstar.llm.text import (
    CAPITAL,
    DIGIT,
    CHAR_CLASSES,
    LETTER,
    NEWLINE,
    STOP,
    SYMBOL,
    classify_characters,
    count_term_frequencies,
    split_words,
)

# Sizes get a log transform and ratios an arcsine square root transform, to be closer to Gaussian.
SIZE_FEATURES = ("words", "word_length", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "wordlike_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_word_pairs",
)
FEATURES = (*SIZE_FEATURES, *RATIO_FEATURES)

_SHORT_WORD_LENGTH = 3


class _Gaussian(NamedTuple):
    """Class parameters: mean, inverse Cholesky factor of the covariance, and log(prior / sqrt(det))."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier whose class covariances are factorised once, at fit time."""

    junk: _Gaussian
    good: _Gaussian

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that each ``text`` is of good quality.

        Text that is null or has no words scores 0. Each row is scored independently on its full
        text, so duplicates get the same score. Columns other than ``output_col`` pass through, and
        empty input returns no rows.
        """
        junk, good = self.junk, self.good

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            log_odds = good.log_density(features) - junk.log_density(features)
            has_words = features[:, FEATURES.index("words")] > 0
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)) * has_words)

        return docs.withColumn(output_col, map_text_chunks(predict_proba, "double"))

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged and without a shuffle."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) >= min_score)
            .drop(score_col)
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> QualityModel:
    """Fit on every document whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the overall feature variances by ``shrinkage``. Null ids and labels are ignored. Labels are
    deduplicated but documents are not, and a document with both labels contributes to both classes.
    A class with no examples reuses the other's mean and covariance, so all texts score the smoothed
    prior of the good class.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    moments = _class_moments(docs, labels)
    class_counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    class_stats = [
        _mean_and_covariance(matrix if matrix[0, 0] else total_moments)
        for matrix in moments
    ]
    pooled_covariance = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_stats)
    )
    variances = np.diag(
        np.maximum(np.diag(_mean_and_covariance(total_moments)[1]), 1e-4)
    )

    def build_gaussian(
        prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> _Gaussian:
        covariance = (1 - pooling) * covariance + pooling * pooled_covariance
        factor = np.linalg.cholesky(
            (1 - shrinkage) * covariance + shrinkage * variances
        )
        return _Gaussian(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    return QualityModel(
        *(build_gaussian(prior, *stats) for prior, stats in zip(priors, class_stats))
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of transformed ``FEATURES`` per text."""
    num_texts = len(texts)
    char_classes, offsets = classify_characters(texts)
    flat_indices = (
        np.repeat(np.arange(num_texts) * len(CHAR_CLASSES), np.diff(offsets))
        + char_classes
    )
    char_counts = (
        np.bincount(flat_indices, minlength=num_texts * len(CHAR_CLASSES))
        .reshape(num_texts, len(CHAR_CLASSES))
        .T
    )
    non_space_counts = char_counts[: SYMBOL + 1].sum(axis=0)

    vocabulary, codes, row_indices = split_words(texts)
    is_short = pc.utf8_length(vocabulary).to_numpy() <= _SHORT_WORD_LENGTH
    is_wordlike = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    term_rows, _, term_counts = count_term_frequencies(row_indices, codes)
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, term_rows, term_counts)

    bigram_starts = np.flatnonzero(row_indices[1:] == row_indices[:-1])
    bigrams = pa.array(
        (codes[bigram_starts].astype(np.int64) << 32) | codes[bigram_starts + 1]
    )
    bigram_codes = bigrams.dictionary_encode().indices.to_numpy()
    bigram_rows, _, bigram_counts = count_term_frequencies(
        row_indices[bigram_starts], bigram_codes
    )

    def sum_by_row(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, minlength=num_texts)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    word_counts = sum_by_row(row_indices)
    features = {
        "words": word_counts,
        "word_length": safe_divide(non_space_counts, word_counts),
        "words_per_line": safe_divide(word_counts, char_counts[NEWLINE] + 1),
        "capitals": safe_divide(
            char_counts[CAPITAL], char_counts[CAPITAL] + char_counts[LETTER]
        ),
        "digits": safe_divide(char_counts[DIGIT], non_space_counts),
        "stops": safe_divide(char_counts[STOP], non_space_counts),
        "symbols": safe_divide(char_counts[SYMBOL], non_space_counts),
        "short_words": safe_divide(
            sum_by_row(row_indices, is_short[codes]), word_counts
        ),
        "wordlike_words": safe_divide(
            sum_by_row(row_indices, is_wordlike[codes]), word_counts
        ),
        "distinct_words": safe_divide(sum_by_row(term_rows), word_counts),
        "commonest_word": safe_divide(np.maximum(max_term_counts - 1, 0), word_counts),
        "stuttered_words": safe_divide(
            sum_by_row(
                row_indices[bigram_starts],
                codes[bigram_starts] == codes[bigram_starts + 1],
            ),
            word_counts,
        ),
        "repeated_word_pairs": safe_divide(
            sum_by_row(bigram_rows, bigram_counts - 1), word_counts
        ),
    }
    log_sizes = [np.log1p(features[name]) for name in SIZE_FEATURES]
    return np.column_stack(
        log_sizes + [np.arcsin(np.sqrt(features[name])) for name in RATIO_FEATURES]
    )


def _class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per class, giving its count, sums and cross-products."""
    features = map_text_chunks(
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "array<double>",
    )
    doc_features = docs.select("doc_id", F.array_prepend(features, 1.0).alias("point"))
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    outer_product = F.flatten(
        F.transform("point", lambda x: F.transform("point", lambda y: x * y))
    )
    sums = (
        doc_features.join(valid_labels, "doc_id")
        .select("quality", F.posexplode(outer_product).alias("cell", "product"))
        .groupBy("quality", "cell")
        .agg(F.sum("product"))
    )
    dim = len(FEATURES) + 1
    moments = np.zeros((2, dim * dim))
    for quality, cell, value in sums.collect():
        moments[quality, cell] = value
    return moments.reshape(2, dim, dim)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
