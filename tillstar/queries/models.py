"""Models trained on the stored transaction history and book catalogue."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.calendar import timestamp_ntz_literal
from tillstar.models.categories import predict_categories
from tillstar.models.forecast import forecast_revenue
from tillstar.models.recommender import evaluate_recommendations, recommend
from tillstar.models.repeat_purchase import predict_repeat_purchases
from tillstar.models.segments import segment_buyers
from tillstar.queries.inputs import stored
from tillstar.sources.scratch import materialize
from tillstar.warehouse.specs import BOOKS, TRANSACTIONS

log = logging.getLogger(__name__)

CUTOFF = datetime.date(2024, 1, 1)
FORECAST_START = datetime.date(2024, 3, 4)


def recommend_books(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Recommend ten books per buyer from sales before the cutoff, and log hits on later sales."""
    sales = stored(spark, data_dir, TRANSACTIONS)
    is_before_cutoff = F.col("timestamp") < timestamp_ntz_literal(cutoff)
    recommendations = materialize(recommend(sales.filter(is_before_cutoff)))
    returning_users, hits = evaluate_recommendations(
        recommendations, sales.filter(~is_before_cutoff)
    ).first()
    log.info("%d of %d returning buyers bought a suggested book", hits, returning_users)
    return recommendations


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(stored(spark, data_dir, TRANSACTIONS))


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = CUTOFF,
    training_periods: int = 4,
) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase within 90 days, to identify churn risk.

    The model is fitted on at most ``training_periods`` labelled examples per buyer.
    """
    sales = stored(spark, data_dir, TRANSACTIONS)
    return predict_repeat_purchases(sales, cutoff, training_periods=training_periods)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start_date: datetime.date = FORECAST_START
) -> DataFrame:
    """Return a four-week forecast of daily revenue per category, alongside the actuals."""
    return forecast_revenue(
        stored(spark, data_dir, TRANSACTIONS),
        stored(spark, data_dir, BOOKS),
        start_date,
    )


def predict_book_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's category from its title and other attributes."""
    return predict_categories(stored(spark, data_dir, BOOKS))
