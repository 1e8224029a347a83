"""Repeat purchase prediction using logistic regression on each buyer's purchase history."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.plans.summaries import sales_date
from tillstar.sources.scratch import materialize


def predict_repeat_purchases(
    transactions: DataFrame,
    cutoff: datetime.date,
    horizon_days: int = 90,
    training_periods: int = 4,
) -> DataFrame:
    """Predict each existing buyer's purchase ``probability`` within the horizon after the cutoff.

    The model trains on earlier snapshot dates whose horizon ended by the cutoff. The returned
    ``bought_again`` is the actual outcome; it is for evaluation and does not affect the model.

    ``training_periods`` limits the training set to one example per buyer at each of that many
    snapshot dates, spaced one horizon apart. Each example uses the buyer's full history up to that
    date. Four 90-day periods cover every season.
    """
    daily_counts = materialize(transactions.groupBy("user_id", sales_date()).count())
    horizon = datetime.timedelta(days=horizon_days)
    train_dates = [
        cutoff - horizon * period for period in range(1, training_periods + 1)
    ]
    probability = _fit_probability_model(
        materialize(_build_user_histories(daily_counts, train_dates, horizon_days))
    )
    return _build_user_histories(daily_counts, [cutoff], horizon_days).select(
        "user_id", "past_purchases", probability.alias("probability"), "bought_again"
    )


def _build_user_histories(
    daily_counts: DataFrame, snapshot_dates: Sequence[datetime.date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``bought_again`` label per user and snapshot date."""
    days_ago = F.datediff("viewpoint", "date")

    def mask_future(value: Column) -> Column:
        return F.when(days_ago > 0, value)

    return (
        daily_counts.withColumn("viewpoint", F.explode(F.lit(list(snapshot_dates))))
        .filter(days_ago > -horizon_days)
        .groupBy("user_id", "viewpoint")
        .agg(
            F.sum(mask_future(F.col("count"))).alias("past_purchases"),
            F.count(mask_future(days_ago)).alias("visits"),
            F.min(mask_future(days_ago)).alias("days_since_last"),
            F.max(mask_future(days_ago)).alias("days_since_first"),
            F.sum(mask_future(F.pow(0.5, days_ago / horizon_days))).alias(
                "recent_visits"
            ),
            F.bool_or(days_ago <= 0).alias("bought_again"),
        )
        .filter(F.col("visits") > 0)
    )


def _features() -> list[Column]:
    missed_intervals = (
        F.col("days_since_last") * F.col("visits") / (F.col("days_since_first") + 30)
    )
    columns = (
        "past_purchases",
        "visits",
        "days_since_last",
        "days_since_first",
        "recent_visits",
    )
    return [F.log1p(value) for value in (*columns, missed_intervals)]


def _fit_probability_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the Laplace-smoothed positive rate if either class is missing.
    """
    num_rows, num_positive = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if num_positive in (0, num_rows):
        return F.lit((num_positive + 1) / (num_rows + 2))

    labelled = train_df.select(
        array_to_vector(F.array(*_features())).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=0.001).fit(labelled)
    terms = (
        feature * float(weight)
        for feature, weight in zip(_features(), model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
