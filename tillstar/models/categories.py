"""Impute missing book categories with a naive Bayes classifier trained on the catalogue.

The model is a table of (token, label) weights and is applied by a join, so neither the vocabulary
nor the set of labels has to fit in one machine's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.parsing import empty_to_null
from tillstar.operators.joins import join_aggregated
from tillstar.sources.scratch import materialize

# One in every N books is held out from training for evaluation.
HOLDOUT_EVERY = 5
# Weight of per-label token frequencies relative to catalogue-wide frequencies.
SMOOTHING_ODDS = 1.0


def predict_categories(books: DataFrame) -> DataFrame:
    """Return each book's ``role`` (train, test or unlabelled), normalised ``label`` and ``predicted`` label."""
    label = empty_to_null(F.lower(F.trim("category")))
    role = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("book_id") % HOLDOUT_EVERY == 0, "test")
        .otherwise("train")
    )
    book_features = books.select(
        "book_id", role.alias("role"), label.alias("label"), _tokens().alias("tokens")
    )
    tokens = book_features.withColumn("token", F.explode("tokens"))
    is_training = F.col("role") == "train"

    priors = materialize(
        book_features.filter(is_training)
        .groupBy("label")
        .agg(F.log(F.count("*")).alias("prior"))
    )
    label_weights = (
        tokens.select("book_id", "token")
        .join(_compute_token_weights(tokens.filter(is_training)), "token")
        .groupBy("book_id", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    score = F.round(F.col("prior") + F.col("weight"), 9)
    top_labels = (
        label_weights.join(priors, "label")
        .groupBy("book_id")
        .agg(F.max(_scored_label(score)).alias("guess"))
    )
    # Labels with no matching tokens score only their prior, so only the most frequent can rank first.
    majority_class = priors.agg(F.max(_scored_label(F.col("prior")))).scalar()
    return book_features.join(top_labels, "book_id", "left").select(
        "book_id",
        "role",
        "label",
        F.greatest("guess", majority_class)["label"].alias("predicted"),
    )


def _scored_label(score: Column) -> Column:
    return F.struct(score.alias("score"), "label")


def _tokens() -> Column:
    """Build feature tokens from all title words, author, publisher, and bucketed price and page count."""

    def bucketize(col_name: str) -> Column:
        return F.floor(2 * F.log2(col_name))

    attributes = {
        "author": F.lower(F.trim("author")),
        "publisher": F.lower(F.trim("publisher")),
        "price": bucketize("base_price"),
        "pages": bucketize("pages"),
    }
    title_words = F.regexp_extract_all(
        F.lower(F.coalesce("title", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    attribute_tokens = [
        F.concat(F.lit(f"{name}:"), value.cast("string"))
        for name, value in attributes.items()
    ]
    return F.array_union(title_words, F.array_compact(F.array(*attribute_tokens)))


def _compute_token_weights(training_tokens: DataFrame) -> DataFrame:
    """Compute log-likelihood gains with Jelinek-Mercer smoothing, so unseen pairs have zero weight."""
    counts = materialize(training_tokens.groupBy("token", "label").count())
    token_totals = counts.groupBy("token").agg(F.sum("count").alias("token_total"))
    label_totals = counts.groupBy("label").agg(F.sum("count").alias("label_total"))
    total = counts.agg(F.sum("count")).scalar()
    lift = (F.col("count") / F.col("label_total")) / (F.col("token_total") / total)
    joined = join_aggregated(
        join_aggregated(counts, token_totals, "token"), label_totals, "label"
    )
    return materialize(
        joined.select("token", "label", F.log1p(SMOOTHING_ODDS * lift).alias("weight"))
    )
