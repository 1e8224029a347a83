"""Book affinity: market basket analysis, buyer similarity and purchase sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.graph import page_rank
from tillstar.operators.ordering import with_lag
from tillstar.operators.overlap import find_frequent_pairs, find_similar_pairs
from tillstar.sources.scratch import materialize


def find_bought_together(transactions: DataFrame) -> DataFrame:
    """Find book pairs that co-occur in at least two baskets, with confidence and lift."""
    basket_key = F.struct("user_id", "timestamp").alias("group")
    basket_items = materialize(
        transactions.select(basket_key, F.col("book_id").alias("item")).distinct()
    )
    num_baskets = basket_items.agg(
        F.count_distinct("group.user_id", "group.timestamp")
    ).scalar()
    item_counts = materialize(basket_items.groupBy("item").count())

    pairs = (
        find_frequent_pairs(basket_items)
        .toDF("book_a", "book_b", "baskets")
        .join(item_counts.toDF("book_a", "with_a"), "book_a")
        .join(item_counts.toDF("book_b", "with_b"), "book_b")
    )
    confidence_a_to_b = F.col("baskets") / F.col("with_a")
    return pairs.select(
        "book_a",
        "book_b",
        "baskets",
        confidence_a_to_b.alias("confidence_a_to_b"),
        (F.col("baskets") / F.col("with_b")).alias("confidence_b_to_a"),
        (confidence_a_to_b * num_baskets / F.col("with_b")).alias("lift"),
    )


def find_similar_books(
    transactions: DataFrame, threshold: float = 0.3, min_buyers: int = 5
) -> DataFrame:
    """Find all book pairs whose buyer sets have a Jaccard similarity of at least ``threshold``."""
    book_buyers = transactions.select(
        F.col("book_id").alias("item"), F.col("user_id").alias("group")
    )
    pairs = find_similar_pairs(
        materialize(book_buyers.distinct()), threshold, min_buyers
    )
    return pairs.toDF("book_a", "book_b", "buyers_a", "buyers_b", "similarity")


def count_purchase_transitions(transactions: DataFrame) -> DataFrame:
    """Count how often (``weight``) a user bought ``source`` and next a different ``target``."""
    with_previous = with_lag(
        transactions,
        ["timestamp", "transaction_id"],
        F.col("book_id"),
        "source",
        within=["user_id"],
    )
    return (
        with_previous.filter(F.col("source") != F.col("book_id"))
        .groupBy("source", F.col("book_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def compute_book_pagerank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each sold book in the purchase transition graph. Scores sum to 1."""
    nodes = transactions.select(F.col("book_id").alias("node")).distinct()
    scores = page_rank(
        nodes, count_purchase_transitions(transactions), iterations, damping
    )
    return scores.withColumnRenamed("node", "book_id")
