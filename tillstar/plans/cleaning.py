"""Cleaning rules for a delivery of users, books and transactions.

Every row has a ``line_no``, its position in the source file. It determines the latest record for a
duplicate key and the order for forward-filling missing timestamps. Extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import parsing
from tillstar.functions.money import is_finite
from tillstar.operators.joins import join_aggregated
from tillstar.operators.ordering import forward_fill

# Placeholder values written by the point-of-sale systems, as (placeholder, replacement) pairs.
DATE_PLACEHOLDER = ("2024-13-45", "2024-12-30")
NUMBER_PLACEHOLDER = ("123-45-INVALID", "0")
USER_PREFIX = "USER_"
MISSING_BOOK_ID = 0
ZERO_TOLERANCE = 1e-9


def parse_user_columns() -> dict[str, Column]:
    """Parse a raw user's signup date and social security number; null if blank or malformed."""
    signup_date = parsing.replace_first(
        F.col("signup_date").cast("string"), *DATE_PLACEHOLDER
    )
    ssn = F.col("social_security_number").cast("string")
    ssn_digits = F.replace(parsing.replace_first(ssn, *NUMBER_PLACEHOLDER), F.lit("-"))
    return {
        "signup_date": parsing.parse_date(signup_date),
        "social_security_number": parsing.parse_digits(ssn_digits),
    }


def parse_transaction_ids() -> dict[str, Column]:
    """Parse a raw transaction's user and book ids; null if blank or malformed."""
    user_id = parsing.replace_first(F.col("user_id").cast("string"), USER_PREFIX, "")
    return {
        "user_id": parsing.parse_integer(user_id),
        "book_id": parsing.parse_whole_part(F.col("book_id").cast("string")),
    }


def own_time() -> Column:
    """Parse a raw transaction's timestamp without forward-filling; null if unparseable."""
    return parsing.parse_timestamp(F.col("timestamp").cast("string"))


def unreadable(parsed_columns: dict[str, Column]) -> dict[str, Column]:
    """Return a predicate per raw column that is true when a non-blank value failed to parse."""
    return {
        name: parsing.is_malformed(F.col(name).cast("string"), parsed)
        for name, parsed in parsed_columns.items()
    }


def has_email() -> Column:
    """Return a predicate for raw users with an email address. Only checks for an "@"."""
    return F.col("email").contains("@")


def is_valid_user() -> Column:
    """Return a predicate for raw users with an email address and no malformed values."""
    return has_email() & ~F.greatest(*unreadable(parse_user_columns()).values())


def clean_users(raw_users: DataFrame) -> DataFrame:
    """Return users that have an email, with parsed signup dates and social security numbers.

    Rows with a malformed value are dropped here; the transform job fails on them instead.
    """
    return raw_users.filter(is_valid_user()).withColumns(parse_user_columns())


def fill_timestamps(
    raw_transactions: DataFrame, flag: str | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Parse ``timestamp`` and forward-fill unparseable values from the last valid one.

    ``flag`` names an extra column that marks filled rows. The fill is partitioned by the ``within``
    columns, for example to keep timestamps from carrying over between different shops' files.
    """
    parsed = raw_transactions.withColumn("timestamp", own_time())
    filled = forward_fill(parsed, ["line_no"], F.col("timestamp"), "_filled", within)
    if flag:
        filled = filled.withColumn(
            flag, F.col("timestamp").isNull() & F.col("_filled").isNotNull()
        )
    return filled.withColumn("timestamp", F.col("_filled")).drop("_filled")


def clean_transactions(
    raw_transactions: DataFrame, users: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Parse ids and timestamps, keeping paid sales with a book id and a buyer in cleaned ``users``.

    Timestamps are forward-filled before filtering, so a dropped row can still supply one. Refunds
    are dropped rather than netted, books are not looked up, and duplicate transaction ids are kept.
    """
    return _filter_by_known_users(get_paid_sales(raw_transactions, within), users)


def get_paid_sales(
    raw_transactions: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Clean transactions without filtering by user, for plans that join to users anyway."""
    parsed = raw_transactions.withColumns(parse_transaction_ids())
    return fill_timestamps(parsed, within=within).filter(_is_paid_sale())


def _is_paid_sale() -> Column:
    amount = F.col("amount")
    return (
        is_finite(amount)
        & (amount > ZERO_TOLERANCE)
        & (F.col("book_id") != MISSING_BOOK_ID)
    )


def _filter_by_known_users(sales: DataFrame, users: DataFrame) -> DataFrame:
    known_users = users.select(F.col("id").alias("user_id")).distinct()
    return join_aggregated(sales, known_users, "user_id", "left_semi").to(sales.schema)


class Delivery:
    """A single delivery whose datasets are read and cleaned lazily.

    ``read`` returns the raw "users", "books" or "transactions" dataset by name.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self.raw = cache(read)

    @property
    def raw_users(self) -> DataFrame:
        """The users before cleaning."""
        return self.raw("users")

    @property
    def raw_transactions(self) -> DataFrame:
        """The transactions before cleaning."""
        return self.raw("transactions")

    @cached_property
    def users(self) -> DataFrame:
        """The cleaned users."""
        return clean_users(self.raw_users)

    @property
    def books(self) -> DataFrame:
        """The book catalogue, which needs no cleaning."""
        return self.raw("books")

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleaned transactions."""
        return clean_transactions(self.raw_transactions, self.users)

    @property
    def untimed_sales(self) -> DataFrame:
        """The cleaned transactions without timestamps, which account for most of the cleaning cost."""
        parsed = self.raw_transactions.drop("timestamp").withColumns(
            parse_transaction_ids()
        )
        return _filter_by_known_users(parsed.filter(_is_paid_sale()), self.users)

    def cleaned(self) -> dict[str, DataFrame]:
        """Return the three cleaned datasets, keyed by name."""
        return {
            "users": self.users,
            "books": self.books,
            "transactions": self.transactions,
        }
