"""Book recommendations based on clusters of consecutively purchased books.

Clustering uses every edge between consecutive purchases and produces a fixed-width model: one
cluster per book. A book's score for a user is the number of books the user owns in its cluster,
times its share of that cluster's readers, plus its share of all readers. The top-k list is exact
for that score, while the number of candidates stays linear in the number of purchases.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_aggregated, union_all
from tillstar.operators.ordering import with_row_number
from tillstar.operators.ranking import top_k_per_group
from tillstar.plans.affinity import count_purchase_transitions
from tillstar.sources.scratch import materialize

CANDIDATES_PER_TASK = 1_000_000


def cluster_books(transactions: DataFrame, iterations: int = 3) -> DataFrame:
    """Assign a ``cluster`` to each ``book_id`` purchased directly before or after another book.

    Uses label propagation: each book starts in its own cluster and, on every iteration, moves to
    the cluster where its edge weight most exceeds the weight expected by chance. This prevents a
    bestseller, which is linked to everything, from pulling all books into one cluster.
    """
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    both_directions = F.array(F.struct("source", "target"), reverse_edge)
    edges = materialize(
        count_purchase_transitions(transactions)
        .select(F.inline(both_directions), "weight")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    degrees = materialize(edges.groupBy("source").agg(F.sum("weight").alias("degree")))
    expected = (
        F.col("degree") / degrees.agg(F.sum("degree")).scalar() * F.col("other_degree")
    )
    # Decimals make the sums below exact, so partitioning cannot change the result of a near tie.
    excess = (F.col("weight") - expected).cast("decimal(24,9)").alias("excess")
    scored_edges = materialize(
        edges.join(degrees, "source")
        .join(degrees.toDF("target", "other_degree"), "target")
        .select(F.col("source").alias("book_id"), "target", excess)
    )
    clusters = degrees.select("source", "source").toDF("book_id", "cluster")
    for _ in range(iterations):
        votes = join_aggregated(
            scored_edges, clusters.toDF("target", "cluster"), "target"
        )
        totals = votes.groupBy("book_id", "cluster").agg(
            F.sum("excess").alias("excess")
        )
        best_cluster = F.max(F.struct("excess", "cluster"))["cluster"].alias("cluster")
        clusters = totals.groupBy("book_id").agg(best_cluster)
    return materialize(clusters)


def recommend(transactions: DataFrame, count: int = 10) -> DataFrame:
    """Return each buyer's top ``count`` unowned books, with ``rank`` and ``score``."""
    owned = materialize(transactions.select("user_id", "book_id").distinct())
    books = _rank_books_by_popularity(owned, cluster_books(transactions))
    user_books = materialize(
        owned.join(books.drop("share", "overall_share"), "book_id")
    )

    candidate_dfs = [
        _get_unowned_candidates(
            user_books, books, ["cluster"], "place", F.count("user_id"), count
        ),
        # Books found only in the overall ranking need no affinity: either the user has none for
        # that cluster, or the cluster already supplies ``count`` better candidates.
        _get_unowned_candidates(
            user_books, books, [], "overall_place", F.lit(0), count
        ),
    ]
    # Spark sizes tasks by compressed input bytes, a poor estimate of the candidates' memory use.
    # Repartition based on row count before any sort or aggregation.
    parallelism = transactions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(owned.count() * count / CANDIDATES_PER_TASK)
    )
    candidates = (
        union_all(candidate_dfs)
        .repartition(num_partitions, "user_id", "book_id")
        .groupBy("user_id", "book_id")
        .agg(
            F.max("score").alias("score"), F.min("overall_place").alias("overall_place")
        )
        .join(owned, ["user_id", "book_id"], "left_anti")
    )
    top_books = top_k_per_group(
        candidates, ["user_id"], [F.desc("score"), "overall_place"], count
    )
    return top_books.select("user_id", "rank", "book_id", "score")


def evaluate_recommendations(
    recommendations: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Return one row of evaluation counts for the holdout transactions.

    ``returning_users`` counts users with recommendations who made a purchase, and ``hits`` counts
    those who purchased a recommended book.
    """
    purchases = holdout_df.select("user_id", "book_id").distinct()
    # Force a sort-merge join: recommendations compress so well that Spark would otherwise
    # broadcast millions of rows.
    user_hits = (
        purchases.join(recommendations.hint("merge"), ["user_id", "book_id"], "left")
        .groupBy("user_id")
        .agg(F.count("rank").alias("followed"))
        .join(recommendations.select("user_id").distinct(), "user_id")
    )
    return user_hits.agg(
        F.count("*").alias("returning_users"),
        F.count_if(F.col("followed") > 0).alias("hits"),
    )


def _rank_books_by_popularity(owned: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute each book's rank (``place``) and ``share`` of readers, per cluster and overall."""
    readers = owned.groupBy("book_id").agg(F.count("*").alias("readers"))
    readers = readers.join(clusters, "book_id", "left")
    readers = materialize(
        readers.withColumn("cluster", F.coalesce("cluster", "book_id"))
    )
    popularity_order = [-F.col("readers"), "book_id"]
    ranked = materialize(with_row_number(readers, popularity_order, "overall_place"))
    ranked = with_row_number(ranked, popularity_order, "place", within=["cluster"])
    totals = readers.groupBy("cluster").agg(F.sum("readers").alias("total"))
    shares = {
        "share": F.col("readers") / F.col("total"),
        "overall_share": F.col("readers") / readers.agg(F.sum("readers")).scalar(),
    }
    books = join_aggregated(ranked, totals, "cluster").withColumns(shares)
    return materialize(books.drop("readers", "total"))


def _get_unowned_candidates(
    user_books: DataFrame,
    books: DataFrame,
    within: list[str],
    rank_col: str,
    affinity: Column,
    count: int,
) -> DataFrame:
    """Return a scored superset of the top ``count`` unowned books per user and ``within`` group.

    These books are in the first ``count`` ranks or the ``count`` ranks after an owned book, and
    their rank never exceeds the number of owned books plus ``count``. ``affinity`` is an aggregate
    expression over the user's books in the group.
    """
    keys = ["user_id", *within]
    stats = user_books.groupBy(*keys).agg(
        (F.count("*") + count).alias("lowest_place"), affinity.alias("affinity")
    )
    owned = join_aggregated(user_books, stats, keys).filter(
        F.col(rank_col) < F.col("lowest_place")
    )
    start_ranks = stats.withColumn("start", F.lit(0)).union(
        owned.select(*stats.columns, rank_col)
    )
    score = F.round(F.col("affinity") * F.col("share") + F.col("overall_share"), 12)
    # Prevent a broadcast: Spark's size estimate ignores that each book appears ``count`` times.
    next_books = _get_next_ranked_books(books, within, rank_col, count).hint("merge")
    return (
        join_aggregated(start_ranks, next_books, [*within, "start"])
        .select("user_id", "lowest_place", "affinity", F.inline("following"))
        .filter(F.col(rank_col) <= F.col("lowest_place"))
        .select("user_id", "book_id", "overall_place", score.alias("score"))
    )


def _get_next_ranked_books(
    books: DataFrame, within: list[str], rank_col: str, count: int
) -> DataFrame:
    """Collect up to ``count`` books after each ``start`` (a rank or 0) into ``following``."""
    start_ranks = F.sequence(
        F.greatest(F.col(rank_col) - count, F.lit(0)), F.col(rank_col) - 1
    )
    book = F.struct("book_id", "place", "overall_place", "share", "overall_share")
    return (
        books.withColumn("start", F.explode(start_ranks))
        .groupBy(*within, "start")
        .agg(F.collect_list(book).alias("following"))
    )
