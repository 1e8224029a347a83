"""Queries that serve the shop's dashboard. Invalid parameters raise ``ValueError``."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import format_utc_midnight, time_text
from tillstar.functions.money import exact_sum
from tillstar.operators.ranking import top_k, top_k_per_group
from tillstar.plans.summaries import bestseller_order

MAX_TOP_BOOKS = 100
MAX_PURCHASES = 5000
MAX_TREND_DAYS = 36_500


def parse_date(text: str) -> datetime.date:
    """Parse a request's date parameter, which must be a valid ISO date."""
    try:
        return datetime.date.fromisoformat(text)
    except (TypeError, ValueError) as error:
        raise ValueError(f"{text!r} is not a real date written yyyy-mm-dd") from error


def validate_limit(limit: int, maximum: int) -> None:
    """Raise ``ValueError`` unless ``limit`` is an integer from 1 to ``maximum``."""
    if (
        isinstance(limit, bool)
        or not isinstance(limit, int)
        or not 1 <= limit <= maximum
    ):
        raise ValueError(
            f"the limit must be a whole number from 1 to {maximum}, not {limit!r}"
        )


def _as_double(name: str) -> Column:
    return F.col(name).cast("double").alias(name)


def sales_on_date(daily_sales: DataFrame, date: str) -> DataFrame:
    """Return the daily summary row for a date, or an empty result if it had no sales."""
    return sales_by_date(daily_sales.filter(F.col("date") == parse_date(date)))


def sales_by_date(daily_sales: DataFrame) -> DataFrame:
    """Return the ``sales_on_date`` result for every date with sales."""
    return daily_sales.filter(F.col("date").isNotNull()).select(
        "date_key",
        F.col("date").cast("string"),
        _as_double("revenue"),
        "num_transactions",
        "active_users",
    )


def sales_trend(daily_sales: DataFrame, date: str, limit: int = 365) -> DataFrame:
    """Return the latest ``limit`` daily summary rows on or before a date, newest first."""
    validate_limit(limit, MAX_TREND_DAYS)
    recent_days = (
        daily_sales.filter(F.col("date") <= parse_date(date))
        .orderBy(F.desc("date"))
        .limit(limit)
    )
    return recent_days.select(
        "date_key", "date", _as_double("revenue"), "num_transactions", "active_users"
    )


def top_books(
    book_sales: DataFrame, catalogue: DataFrame | None, limit: int = 5
) -> DataFrame:
    """Return the best-selling books with their ``rank``, restricted to ``catalogue`` if given."""
    validate_limit(limit, MAX_TOP_BOOKS)
    if catalogue is not None:
        book_sales = book_sales.join(
            catalogue.select("book_id").distinct(), "book_id", "left_semi"
        )
    ranked = top_k(book_sales, bestseller_order(), limit)
    return ranked.select(
        "rank", "book_id", _as_double("revenue"), "num_sales", "unique_buyers"
    )


def dashboard(sales: DataFrame, best_sellers: DataFrame) -> DataFrame:
    """Union the ``sales_on_date`` and ``top_books`` results, labelled by ``section``."""
    daily_section = sales.select(
        F.lit("daily").alias("section"),
        F.lit(1).alias("rank"),
        "date",
        F.lit(None).cast("bigint").alias("book_id"),
        "revenue",
        F.col("num_transactions").alias("num_sales"),
        F.col("active_users").alias("num_users"),
    )
    books_section = best_sellers.withColumnRenamed("unique_buyers", "num_users")
    return daily_section.unionByName(
        books_section.withColumn("section", F.lit("top_books")),
        allowMissingColumns=True,
    )


def get_purchases_from_star(
    fact: DataFrame,
    users: DataFrame,
    books: DataFrame,
    dates: DataFrame,
    limit: int = 100,
    user_id: int | None = None,
) -> DataFrame:
    """Return the purchases with the highest transaction ids per user, optionally for one user.

    The star schema stores only dates, so every timestamp is midnight. The limit is applied before
    the joins, so the high-volume walk-in user does not skew them.
    """
    validate_limit(limit, MAX_PURCHASES)
    users = users.select("user_sk", "user_id")
    if user_id is not None:
        users = users.filter(F.col("user_id") == user_id)
        # Filter on a literal surrogate key to push the predicate down to Parquet or the database.
        fact = fact.filter(
            F.col("user_sk").isin([row.user_sk for row in users.head(1)])
        )
    latest = top_k_per_group(fact, ["user_sk"], [F.desc("transaction_id")], limit)
    enriched = (
        latest.join(users, "user_sk")
        .join(books.select("book_sk", "book_id"), "book_sk")
        .join(dates.select("date_sk", "date"), "date_sk")
    )
    return _purchases(enriched, format_utc_midnight(F.col("date")))


def purchase_totals(
    fact: DataFrame, users: DataFrame, books: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return each buyer's fact table totals and their purchase with the highest transaction id."""
    totals = fact.groupBy("user_sk").agg(
        F.count("*").alias("num_purchases"),
        exact_sum(F.col("amount")).alias("revenue"),
        F.max("transaction_id").alias("last_transaction_id"),
        *[F.max_by(key, "transaction_id").alias(key) for key in ("book_sk", "date_sk")],
    )
    enriched = (
        totals.join(users.select("user_sk", "user_id"), "user_sk")
        .join(
            books.select("book_sk", F.col("book_id").alias("last_book_id")), "book_sk"
        )
        .join(dates.select("date_sk", F.col("date").alias("last_date")), "date_sk")
    )
    return enriched.select(
        "user_id",
        "num_purchases",
        "revenue",
        "last_transaction_id",
        "last_book_id",
        "last_date",
    )


def get_recent_purchases(
    transactions: DataFrame, limit: int = 100, user_id: int | None = None
) -> DataFrame:
    """Return the latest cleaned transactions per user, or for one user; null timestamps first."""
    validate_limit(limit, MAX_PURCHASES)
    if user_id is not None:
        transactions = transactions.filter(F.col("user_id") == user_id)
    order = [
        F.desc_nulls_first("timestamp"),
        F.desc_nulls_last("transaction_id"),
        F.desc("line_no"),
    ]
    latest = top_k_per_group(transactions, ["user_id"], order, limit)
    return _purchases(latest, time_text(F.col("timestamp")))


def _purchases(ranked: DataFrame, timestamp: Column) -> DataFrame:
    return ranked.select(
        "user_id",
        "rank",
        "transaction_id",
        "book_id",
        _as_double("amount"),
        timestamp.alias("timestamp"),
    )
