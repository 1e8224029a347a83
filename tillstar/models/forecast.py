"""Forecast daily revenue per category by scaling shop-wide trend and seasonality to its level."""

from __future__ import annotations

import datetime
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.plans.sales import with_category
from tillstar.plans.summaries import sales_date
from tillstar.sources.scratch import materialize

YEARLY_HARMONICS = 6

_DAYS_PER_YEAR = 365.25
# Ridge penalty in equivalent days of data. Shrinks coefficients to stabilise fits on short histories.
_RIDGE_DAYS = 5


def forecast_revenue(
    transactions: DataFrame,
    books: DataFrame,
    start_date: datetime.date,
    horizon_days: int = 28,
    level_half_life: float = 90,
    seasonality_half_life: float = 730,
) -> DataFrame:
    """Return daily forecast and actual revenue from ``start_date`` for each category with prior sales.

    Most categories have too little data to fit their own seasonality, so all share a shop-wide
    model of trend and weekly and yearly seasonality. A category's level is the ratio of its revenue
    to that model's values over the days since its first sale. Both estimates use the full history
    with exponentially decaying weights; half-lives are in days. Sales on or after ``start_date``
    are used only for evaluation.
    """
    day_offset = F.datediff(sales_date(), F.lit(start_date))
    daily_book_sales = (
        transactions.filter(day_offset < horizon_days)
        .groupBy("book_id", day_offset.alias("day"))
        .agg(F.sum("amount").alias("amount"))
    )
    daily_revenue = materialize(
        with_category(daily_book_sales, books)
        .groupBy(F.struct("category").alias("series"), "day")
        .agg(F.sum("amount").alias("revenue"))
    )
    history = daily_revenue.filter(F.col("day") < 0)
    dense_series = (
        history.groupBy("series")
        .agg(F.min("day").alias("first_day"))
        .select(
            "series",
            F.explode(F.sequence("first_day", F.lit(horizon_days - 1))).alias("day"),
        )
        .join(daily_revenue, ["series", "day"], "left")
        .withColumn("revenue", F.zeroifnull("revenue").cast("double"))
        .withColumn("pattern", _fit_seasonality(history, seasonality_half_life))
    )
    weight = F.when(F.col("day") < 0, F.pow(2.0, F.col("day") / level_half_life))
    level = F.try_divide(
        F.sum(weight * F.col("revenue")), F.sum(weight * F.col("pattern"))
    )
    forecast = F.round(F.greatest(F.col("level") * F.col("pattern"), F.lit(0.0)), 2)
    return (
        dense_series.filter(F.col("day") >= 0)
        .join(dense_series.groupBy("series").agg(level.alias("level")), "series")
        .select(
            "series.category",
            F.date_add(F.lit(start_date), F.col("day")).alias("date"),
            forecast.alias("forecast_revenue"),
            F.col("revenue").alias("actual_revenue"),
        )
    )


def _fit_seasonality(history: DataFrame, half_life: float) -> Column:
    """Fit a weighted ridge regression to shop-wide log revenue and return a multiplier based on ``day``.

    The fit uses one row per calendar day with positive revenue. Only relative values are meaningful.
    """
    years = F.col("day") / _DAYS_PER_YEAR
    terms = [
        years,
        *[(F.pmod("day", F.lit(7)) == weekday).cast("double") for weekday in range(7)],
    ]
    for harmonic in range(1, YEARLY_HARMONICS + 1):
        terms += [trig_fn(2 * math.pi * harmonic * years) for trig_fn in (F.sin, F.cos)]

    daily_totals = (
        history.groupBy("day")
        .agg(F.sum("revenue").alias("revenue"))
        .filter("revenue > 0")
    )
    observed = np.array(
        sorted(daily_totals.select("day", F.log("revenue"), F.lit(1), *terms).collect())
    )
    if not len(observed):
        return F.lit(1.0)
    age_days = observed[-1, 0] - observed[:, 0]
    log_revenue = observed[:, 1]
    features = observed[:, 2:]
    weighted_features = features.T * 0.5 ** (age_days / half_life)
    penalty = np.diag([0, *[_RIDGE_DAYS] * len(terms)])
    _, *coefficients = np.linalg.solve(
        weighted_features @ features + penalty, weighted_features @ log_revenue
    ).tolist()
    return F.exp(
        sum(coefficient * term for coefficient, term in zip(coefficients, terms))
    )
