"""Tests for model quality on held-out data and model invariants on edge cases."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.made_up_shop import OLTP_TRANSACTIONS_SCHEMA
from tests.support import final_plan, make_df, collect_sorted_rows, sql_rows
from tillstar.functions.calendar import timestamp_ntz_literal
from tillstar.models import recommender
from tillstar.models.categories import predict_categories
from tillstar.models.forecast import forecast_revenue
from tillstar.models.recommender import (
    cluster_books,
    evaluate_recommendations,
    recommend,
)
from tillstar.models.repeat_purchase import predict_repeat_purchases
from tillstar.models.segments import segment_buyers
from tillstar.queries import models
from tillstar.queries.inputs import stored
from tillstar.warehouse.specs import BOOKS, TRANSACTIONS


def fetch_books_by_user(shop, condition):
    books_by_user = defaultdict(set)
    purchases_sql = f"SELECT user_id, book_id FROM oltp_transactions WHERE {condition}"
    for user, book in sql_rows(shop, purchases_sql):
        books_by_user[user].add(book)
    return books_by_user


def before(sales_df, cutoff):
    return sales_df.where(F.col("timestamp") < timestamp_ntz_literal(cutoff))


@pytest.fixture
def one_sale(spark):
    return make_df(
        spark,
        OLTP_TRANSACTIONS_SCHEMA,
        [(1, 1, 1, Decimal(5), dt.datetime(2023, 12, 30))],
    )


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, large_shop
):
    train_books, test_books = (
        fetch_books_by_user(large_shop, f"timestamp {op} '{models.CUTOFF}'")
        for op in ("<", ">=")
    )
    buyer_counts = Counter(book for books in train_books.values() for book in books)
    popular_books = sorted(buyer_counts, key=lambda book: (-buyer_counts[book], book))
    baseline = {
        user: set(
            islice(
                (book for book in popular_books if book not in train_books[user]), 10
            )
        )
        for user in train_books
    }

    recommended = defaultdict(set)
    for user, _, book, _ in models.recommend_books(spark, large_shop).collect():
        recommended[user].add(book)
    hits, baseline_hits = (
        sum(bool(predictions[user] & test_books[user]) for user in train_books)
        for predictions in (recommended, baseline)
    )
    assert all(len(recommended[user] - train_books[user]) == 10 for user in train_books)
    assert hits > 1.25 * baseline_hits


@pytest.mark.parametrize("tasks", [70, 140])
def test_partition_count_scales_with_purchase_count(spark, monkeypatch, tasks):
    monkeypatch.setattr(recommender, "CANDIDATES_PER_TASK", 50)
    sales = [
        (sale, sale // 5, sale % 37, Decimal(5), dt.datetime(2023, 1, 1))
        for sale in range(5 * tasks)
    ]
    recommendations_df = recommend(make_df(spark, OLTP_TRANSACTIONS_SCHEMA, sales))
    partition_counts = re.findall(
        r"book_id#\w+, (\d+)\), REPARTITION_BY_NUM", final_plan(recommendations_df)
    )
    assert partition_counts == [str(max(tasks, spark.sparkContext.defaultParallelism))]
    recommended = {(user, book) for user, _, book, _ in recommendations_df.collect()}
    assert len(recommended - {sale[1:3] for sale in sales}) == 10 * tasks


def test_evaluation_does_not_broadcast_recommendations(spark):
    recommendations = [(1, 1, 7), (1, 2, 8), (2, 1, 7), (3, 1, 7), (None, 1, 7)]
    recommendations_df = make_df(
        spark, "user_id bigint, rank int, book_id bigint", recommendations
    )
    purchases = [(1, 7), (1, 7), (1, 8), (2, 8), (2, None), (4, 7), (None, 7)]
    hits_df = evaluate_recommendations(
        recommendations_df, make_df(spark, "user_id bigint, book_id bigint", purchases)
    )
    assert not re.search(r"BroadcastHashJoin .*book_id", final_plan(hits_df))
    assert collect_sorted_rows(hits_df) == [(2, 1)]


@pytest.mark.parametrize("shop", ["sample_shop", "odd_shop"])
def test_recommendations_match_brute_force_scoring(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    sales_df = stored(spark, data_dir, TRANSACTIONS)
    books_by_user = fetch_books_by_user(data_dir, "true")
    buyer_counts = Counter(book for books in books_by_user.values() for book in books)
    cluster_by_book = {book: book for book in buyer_counts} | dict(
        cluster_books(sales_df).collect()
    )
    cluster_totals = Counter(cluster_by_book[book] for book in buyer_counts.elements())
    total_purchases = buyer_counts.total()

    scores_by_user = defaultdict(list)
    for user, rank, book, score in collect_sorted_rows(recommend(sales_df)):
        assert rank == len(scores_by_user[user]) + 1 and book not in books_by_user[user]
        scores_by_user[user].append(score)
    for user, books in books_by_user.items():
        affinity = Counter(cluster_by_book[book] for book in books)
        expected_scores = {
            book: buyer_counts[book]
            * (affinity[cluster] / cluster_totals[cluster] + 1 / total_purchases)
            for book, cluster in cluster_by_book.items()
        }
        assert scores_by_user[user] == pytest.approx(
            sorted(
                (expected_scores[b] for b in expected_scores.keys() - books),
                reverse=True,
            )[:10]
        )


def test_clustering_retains_low_weight_edges_of_bestseller(spark):
    """Each of 500 users buys the bestseller and then one book that no other user buys."""
    purchases_expr = "posexplode(array(0, id)) AS (at, book_id)"
    sales_df = spark.range(1, 501).selectExpr("id AS user_id", purchases_expr)
    sales_df = sales_df.withColumns(
        {"timestamp": F.col("at"), "transaction_id": F.col("at")}
    )
    clusters_df = cluster_books(sales_df).where("book_id > 0")
    assert [count for _, count in clusters_df.groupBy("cluster").count().collect()] == [
        500
    ]


def test_hits_count_distinct_users(spark):
    recommendations_df = make_df(
        spark,
        "user_id int, rank int, book_id int",
        [(1, 1, 7), (1, 2, 8), (2, 1, 7), (3, 1, 7)],
    )
    held_out_df = make_df(
        spark, "user_id int, book_id int", [(1, 7), (1, 7), (1, 8), (2, 9), (4, 7)]
    )
    assert collect_sorted_rows(
        evaluate_recommendations(recommendations_df, held_out_df)
    ) == [(2, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, data_root, scale
):
    buyers = np.array(
        collect_sorted_rows(models.customer_segments(spark, str(data_root / scale)))
    )
    features, segments = np.log1p(buyers[:, 1:4].clip(0)), buyers[:, 4].astype(int)
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_identical_buyers_share_a_segment(one_sale):
    sales_df = one_sale.union(one_sale.withColumn("user_id", F.lit(2)))
    assert collect_sorted_rows(segment_buyers(sales_df)) == [
        (1, 0, 1, 5.0, 0),
        (2, 0, 1, 5.0, 0),
    ]


@pytest.mark.parametrize("shop", ["sample_shop", "large_shop"])
def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(
    spark, request, shop
):
    scored_pdf = models.repeat_purchase_model(
        spark, request.getfixturevalue(shop)
    ).toPandas()
    positives = scored_pdf.bought_again.sum()
    total = len(scored_pdf)
    rank_sum = scored_pdf.probability.rank()[scored_pdf.bought_again].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * (total - positives)
    ) >= 0.78
    assert scored_pdf.probability.mean() == pytest.approx(positives / total, abs=0.12)


def test_sales_after_cutoff_affect_labels_but_not_probabilities(spark, odd_shop):
    sales_df = stored(spark, odd_shop, TRANSACTIONS)
    full_result, truncated_result = (
        collect_sorted_rows(predict_repeat_purchases(df, models.CUTOFF))
        for df in (sales_df, before(sales_df, models.CUTOFF))
    )
    assert [row[2] for row in full_result] == pytest.approx(
        [row[2] for row in truncated_result], abs=1e-9
    )
    labels_sql = """SELECT user_id, count(*) FILTER (timestamp < '2024-01-01') AS earlier,
                    bool_or(timestamp >= '2024-01-01' AND timestamp < '2024-03-31')
                  FROM oltp_transactions GROUP BY user_id HAVING earlier > 0 ORDER BY user_id"""
    assert [(user, count, label) for user, count, _, label in full_result] == sql_rows(
        odd_shop, labels_sql
    )


def test_training_periods_control_lookback_window(one_sale):
    old_sale_df = one_sale.withColumn(
        "timestamp", timestamp_ntz_literal(dt.date(2023, 3, 1))
    )
    prediction_dfs = [
        predict_repeat_purchases(old_sale_df, models.CUTOFF, training_periods=n)
        for n in (1, 3)
    ]
    assert [df.first().probability for df in prediction_dfs] == [1 / 3, 1 / 5]


def test_probability_defaults_to_half_with_insufficient_history(one_sale):
    assert collect_sorted_rows(predict_repeat_purchases(one_sale, models.CUTOFF)) == [
        (1, 1, 0.5, False)
    ]


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, large_shop):
    daily_revenue_sql = """SELECT category, timestamp::DATE, sum(amount)::DOUBLE
               FROM oltp_transactions LEFT JOIN oltp_books USING (book_id) GROUP BY ALL"""
    revenue = Counter(
        {
            (category, day): total
            for category, day, total in sql_rows(large_shop, daily_revenue_sql)
        }
    )
    error = naive_error = 0
    for category, day, forecast, actual in models.revenue_forecast(
        spark, large_shop
    ).collect():
        assert actual == pytest.approx(revenue[category, day])
        baseline_day = models.FORECAST_START + dt.timedelta(
            (day - models.FORECAST_START).days % 7 - 7
        )
        error += abs(forecast - actual)
        naive_error += abs(revenue[category, baseline_day] - actual)
    assert error < 0.9 * naive_error


def test_prior_year_seasonal_peak_increases_forecast(spark, odd_shop):
    def compute_mean_forecast(peak_amount):
        start = dt.datetime.combine(models.FORECAST_START, dt.time())
        amounts = {
            days_ago: peak_amount if 330 < days_ago < 372 else 100
            for days_ago in range(1, 500)
        }
        rows = [
            (n, 1, 1, Decimal(amount), start - dt.timedelta(n))
            for n, amount in amounts.items()
        ]
        sales_df = make_df(spark, OLTP_TRANSACTIONS_SCHEMA, rows)
        books_df = stored(spark, odd_shop, BOOKS)
        forecast_df = forecast_revenue(sales_df, books_df, start.date())
        return forecast_df.agg(F.avg("forecast_revenue")).first()[0]

    assert (
        compute_mean_forecast(100) == pytest.approx(100)
        and compute_mean_forecast(300) > 200
    )


def test_future_sales_do_not_leak_into_forecast(spark, odd_shop):
    sales_df = stored(spark, odd_shop, TRANSACTIONS)
    books_df = stored(spark, odd_shop, BOOKS)
    start = models.FORECAST_START
    full_result, truncated_result = (
        collect_sorted_rows(
            forecast_revenue(df, books_df, start).drop("actual_revenue")
        )
        for df in (sales_df, before(sales_df, start))
    )
    assert full_result == truncated_result
    assert Counter(row[0] for row in full_result)[None] == 28
    assert all(0 <= forecast < float("inf") for _, _, forecast in full_result)


@pytest.mark.parametrize("shop", ["sample_shop", "large_shop"])
def test_category_model_meets_accuracy_threshold_on_held_out_books(
    spark, request, shop
):
    books_pdf = models.predict_book_category(
        spark, request.getfixturevalue(shop)
    ).toPandas()
    held_out_pdf = books_pdf[books_pdf.role == "test"]
    assert (held_out_pdf.predicted == held_out_pdf.label).mean() >= 0.6
    assert set(books_pdf.predicted) <= set(books_pdf[books_pdf.role == "train"].label)


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_shop):
    books_df = stored(spark, odd_shop, BOOKS)
    is_held_out = F.col("book_id") % 5 == 0
    relabelled_df = books_df.withColumn(
        "category", F.when(is_held_out, "Other").otherwise(F.col("category"))
    )
    original_result, relabelled_result = (
        collect_sorted_rows(predict_categories(df).select("book_id", "predicted"))
        for df in (books_df, relabelled_df)
    )
    assert original_result == relabelled_result and {
        label for _, label in original_result
    } <= {"crime", "café"}
    untrained_predictions_df = predict_categories(books_df.where(is_held_out))
    assert collect_sorted_rows(
        untrained_predictions_df.select("predicted").distinct()
    ) == [(None,)]
