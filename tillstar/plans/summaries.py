"""Sales summaries of cleaned or stored transactions.

Distinct buyers are counted exactly with a two-stage aggregation, which avoids skew from
high-volume dates and bestsellers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import date_key, month_start
from tillstar.functions.money import exact_sum
from tillstar.operators.joins import union_all

# Audit column names, in the field order of ``ProcessedDelivery``.
AUDIT_COLUMNS = (
    "users_rows",
    "books_rows",
    "transactions_rows",
    "daily_summary_rows",
    "top_books_rows",
)


class ProcessedDelivery(NamedTuple):
    """A delivery ready to load: three cleaned datasets and two summaries."""

    users: DataFrame
    books: DataFrame
    transactions: DataFrame
    daily_sales: DataFrame
    book_sales: DataFrame

    @classmethod
    def of(
        cls, users: DataFrame, books: DataFrame, transactions: DataFrame
    ) -> ProcessedDelivery:
        """Add the summaries to cleaned or stored datasets."""
        return cls(
            users,
            books,
            transactions,
            daily_sales(transactions),
            book_sales(transactions),
        )

    def cleaned(self) -> dict[str, DataFrame]:
        """Return the three cleaned datasets, keyed by name."""
        return {
            "users": self.users,
            "books": self.books,
            "transactions": self.transactions,
        }


def sales_date() -> Column:
    """Return the transaction's calendar date, aliased as ``date``."""
    return F.to_date("timestamp").alias("date")


def sales_month() -> Column:
    """Return the first day of the transaction's month, aliased as ``month``."""
    return month_start("timestamp").alias("month")


def sales_totals(
    row_count_alias: str = "num_sales", user_count_alias: str = "unique_buyers"
) -> list[Column]:
    """Return aggregates for ``revenue`` (rounded to cents), row count and distinct user count."""
    return [
        exact_sum(F.col("amount"), decimals=2).alias("revenue"),
        F.count("*").alias(row_count_alias),
        F.count_distinct("user_id").alias(user_count_alias),
    ]


def bestseller_order() -> list[Column]:
    """Return sort keys for descending revenue, then sales count, with book id as the tiebreaker."""
    return [F.desc("revenue"), F.desc("num_sales"), F.asc("book_id")]


def daily_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate revenue, transactions and active users by date, sorted ascending, nulls first."""
    totals = transactions.groupBy(sales_date()).agg(
        *sales_totals("num_transactions", "active_users")
    )
    key = date_key(F.col("date")).alias("date_key")
    return totals.select(
        key, "revenue", "num_transactions", "active_users", "date"
    ).orderBy("date")


def book_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate revenue, sales and buyers per book, catalogued or not, bestsellers first."""
    return (
        transactions.groupBy("book_id")
        .agg(*sales_totals())
        .orderBy(*bestseller_order())
    )


def daily_book_sales(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate revenue, sales, buyers and ``extra_aggs`` by date and book.

    Rows with a missing timestamp or amount are excluded.
    """
    valid_sales = transactions.dropna(subset=["timestamp", "amount"])
    return valid_sales.groupBy(sales_date(), "book_id").agg(
        *sales_totals(), *extra_aggs
    )


def build_load_audit(processed: ProcessedDelivery) -> DataFrame:
    """Build one audit row with each dataset's row count, the total and a zero-rows flag."""
    labels = union_all(
        df.select(F.lit(name).alias("dataset"))
        for name, df in zip(AUDIT_COLUMNS, processed)
    )
    return labels.agg(
        *[F.count_if(F.col("dataset") == name).alias(name) for name in AUDIT_COLUMNS],
        F.count("*").alias("total_rows"),
        (F.count("*") == 0).alias("zero_rows"),
    )
