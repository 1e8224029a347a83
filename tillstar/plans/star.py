"""Star schema with three dimension tables and the transaction fact table.

Surrogate keys are assigned in natural key order, so they are deterministic regardless of
partitioning. Adding dimension members shifts the keys, so the schema is always fully rebuilt.
Inputs with a ``line_no`` may contain duplicate keys and are deduplicated to the latest version;
stored tables already have one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import calendar_parts, date_key
from tillstar.functions.money import to_cents
from tillstar.operators.dedupe import deduplicate
from tillstar.operators.ordering import with_row_number
from tillstar.plans.cleaning import Delivery, get_paid_sales
from tillstar.plans.summaries import sales_date
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize


@dataclass(frozen=True)
class StarSchema:
    """Star schema built from a delivery, for analysis outside a warehouse."""

    transactions: DataFrame
    users: DataFrame
    books: DataFrame

    @classmethod
    def of(cls, delivery: Delivery) -> StarSchema:
        """Materialize the cleaned transactions and the user and book dimensions for reuse."""
        tasks = {
            "transactions": lambda: materialize(delivery.transactions),
            "users": lambda: materialize(dim_user(delivery.users)),
            "books": lambda: materialize(dim_book(delivery.books)),
        }
        return cls(**run_concurrently(delivery.users.sparkSession, tasks))

    @property
    def dates(self) -> DataFrame:
        """The date dimension."""
        return dim_date(self.transactions)

    @property
    def fact(self) -> DataFrame:
        """The transaction fact table."""
        return fact_transactions(self.transactions, self.users, self.books)


def dim_user(users: DataFrame) -> DataFrame:
    """Build the user dimension, excluding social security numbers."""
    attributes = ["name", "email", "location", "signup_date"]
    return _build_dimension(
        users.withColumn("user_id", F.col("id")), "user_sk", "user_id", attributes
    )


def dim_book(books: DataFrame) -> DataFrame:
    """Build the book dimension, with list prices rounded to cents."""
    dimension = _build_dimension(
        books, "book_sk", "book_id", ["title", "author", "category", "base_price"]
    )
    return dimension.withColumn(
        "base_price", to_cents(F.col("base_price").try_cast("double"))
    )


def dim_date(transactions: DataFrame) -> DataFrame:
    """Build the date dimension from distinct sales dates. Null timestamps yield an all-null row."""
    date = F.col("date")
    dates = transactions.select(sales_date()).distinct()
    return dates.select(date_key(date).alias("date_sk"), "date").withColumns(
        calendar_parts(date)
    )


def fact_transactions(
    transactions: DataFrame, users: DataFrame, books: DataFrame
) -> DataFrame:
    """Build one fact row per transaction, with surrogate keys from ``users`` and ``books``.

    Rows with a null id, a null timestamp or no matching dimension row are dropped before
    deduplicating to the latest version. The date key is derived from the date, so the date
    dimension needs no join.
    """
    joined = (
        _select_with_line_no(
            transactions,
            ["transaction_id", "user_id", "book_id", "amount", "timestamp"],
        )
        .filter(F.col("timestamp").isNotNull())
        .join(books.select("book_id", "book_sk"), "book_id")
        .join(users.select("user_id", "user_sk"), "user_id")
        .withColumn("date_sk", date_key(F.to_date("timestamp")))
    )
    fact = _get_latest_versions(
        joined, "transaction_id", ["user_sk", "book_sk", "date_sk", "amount"]
    )
    return fact.withColumn("amount", to_cents(F.col("amount").cast("double")))


def build_delivery_fact(delivery: Delivery) -> DataFrame:
    """Build a delivery's fact table from dimension keys only. The joins also drop unknown users."""

    def build_key_mapping(
        ids: DataFrame, natural_key: str, surrogate_key: str
    ) -> DataFrame:
        return with_row_number(
            materialize(ids.toDF(natural_key).dropna().distinct()),
            [natural_key],
            surrogate_key,
        )

    tasks = {
        "transactions": lambda: get_paid_sales(delivery.raw_transactions),
        "users": lambda: build_key_mapping(
            delivery.users.select("id"), "user_id", "user_sk"
        ),
        "books": lambda: build_key_mapping(
            delivery.books.select("book_id"), "book_id", "book_sk"
        ),
    }
    return fact_transactions(**run_concurrently(delivery.books.sparkSession, tasks))


def _build_dimension(
    df: DataFrame, surrogate_key: str, natural_key: str, attributes: list[str]
) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in attributes
        if name not in df.columns
    }
    members = _get_latest_versions(
        df.withColumns(missing_columns), natural_key, attributes
    )
    return with_row_number(members, [natural_key], surrogate_key).select(
        surrogate_key, natural_key, *attributes
    )


def _select_with_line_no(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns, *({"line_no"} & set(df.columns)))


def _get_latest_versions(
    df: DataFrame, key: str, value_columns: list[str]
) -> DataFrame:
    keyed_df = _select_with_line_no(df, [key, *value_columns]).filter(
        F.col(key).isNotNull()
    )
    if "line_no" not in keyed_df.columns:
        return keyed_df
    return deduplicate(keyed_df, [key], "line_no").drop("line_no")
