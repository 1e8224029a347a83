"""Data quality reports on a delivery and on the rows excluded by cleaning and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import MICROS_PER_SECOND, date_key, epoch_micros
from tillstar.functions.money import exact_sum, is_finite
from tillstar.operators.constraints import find_violations
from tillstar.operators.joins import join_aggregated
from tillstar.operators.ordering import running_max, with_lag
from tillstar.plans import cleaning
from tillstar.plans.summaries import sales_date


def unreadable_user_values(raw_users: DataFrame) -> DataFrame:
    """Return ``line_no``, ``column_name`` and ``value`` for user values that fail the transform.

    Social security numbers are only checked for users with an email; the rest are dropped anyway.
    """
    checks = cleaning.unreadable(cleaning.parse_user_columns())
    checks["social_security_number"] &= cleaning.has_email()
    return find_violations(raw_users, ["line_no"], checks, "string")


def unreadable_transaction_values(raw_transactions: DataFrame) -> DataFrame:
    """Return malformed user and book ids in transactions. Timestamps never fail the transform."""
    checks = cleaning.unreadable(cleaning.parse_transaction_ids())
    return find_violations(raw_transactions, ["line_no"], checks, "string")


def drop_unparseable_rows(delivery: cleaning.Delivery) -> cleaning.Delivery:
    """Return the delivery without the rows that fail the transform, simulating a resubmission."""
    validators = {
        "users": unreadable_user_values,
        "transactions": unreadable_transaction_values,
    }

    def read(name: str) -> DataFrame:
        df = delivery.raw(name)
        return (
            df.join(validators[name](df), "line_no", "left_anti")
            if name in validators
            else df
        )

    return cleaning.Delivery(read)


def find_rejected_users(raw_users: DataFrame) -> DataFrame:
    """Return the user rows that cleaning drops, with the first matching ``reason``."""
    is_malformed = cleaning.unreadable(cleaning.parse_user_columns())
    reason = (
        F.when(F.col("email").isNull() | ~cleaning.has_email(), "no_email")
        .when(is_malformed["signup_date"], "unreadable_date")
        .when(is_malformed["social_security_number"], "unreadable_number")
    )
    return raw_users.select("line_no", "id", reason.alias("reason")).dropna(
        subset="reason"
    )


def find_rejected_transactions(
    raw_transactions: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Return the transactions that cleaning drops, with the first matching ``reason``."""
    user_validity = raw_users.groupBy(F.col("id").alias("user_id")).agg(
        (F.count_if(cleaning.is_valid_user()) > 0).alias("user_is_kept")
    )
    parsed_ids = cleaning.parse_transaction_ids()
    parsed = raw_transactions.select(
        "line_no",
        "transaction_id",
        "amount",
        F.greatest(*cleaning.unreadable(parsed_ids).values()).alias(
            "has_unreadable_id"
        ),
        *[value.alias(name) for name, value in parsed_ids.items()],
    )
    amount = F.col("amount")
    book_id = F.col("book_id")
    reason = (
        F.when(F.col("has_unreadable_id"), "unreadable_id")
        .when(amount.isNull() | ~is_finite(amount), "no_amount")
        .when(F.abs(amount) <= cleaning.ZERO_TOLERANCE, "zero_amount")
        .when(amount < 0, "negative_amount")
        .when(book_id.isNull() | (book_id == cleaning.MISSING_BOOK_ID), "no_book")
        .when(~F.col("user_is_kept"), "dropped_user")
        .when(F.col("user_is_kept").isNull(), "unknown_user")
    )
    classified = join_aggregated(parsed, user_validity, "user_id", "left").withColumn(
        "reason", reason
    )
    return classified.select("line_no", "transaction_id", "amount", "reason").dropna(
        subset="reason"
    )


def summarize_late_arrivals(
    raw_transactions: DataFrame, grace_seconds: int = 3600
) -> DataFrame:
    """Return the number of late-arriving rows and the maximum delay per sales day.

    A row's delay is how far it lags the file's running maximum timestamp. The maximum delay gives
    the lookback window a reload needs. Rows with a missing or unparseable timestamp are ignored.
    """
    timestamps = raw_transactions.select(
        "line_no", cleaning.own_time().alias("timestamp")
    )
    with_latest = running_max(timestamps, ["line_no"], F.col("timestamp"), "latest")
    delay_micros = epoch_micros(F.col("latest")) - epoch_micros(F.col("timestamp"))
    delay_seconds = (delay_micros / MICROS_PER_SECOND).cast("bigint")
    return (
        with_latest.dropna(subset="timestamp")
        .groupBy(sales_date())
        .agg(
            F.count("*").alias("num_rows"),
            F.count_if(delay_seconds > grace_seconds).alias("late_rows"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def find_orphan_summary_rows(
    daily_sales: DataFrame, book_sales: DataFrame, dates: DataFrame, books: DataFrame
) -> DataFrame:
    """Find summary rows with no match in the ``dates`` or ``books`` dimension, with revenue."""
    orphan_days = daily_sales.join(
        dates, F.col("date_key") == F.col("date_sk"), "left_anti"
    ).select(
        F.lit("olap.fact_daily_sales").alias("table_name"),
        F.col("date_key").cast("bigint").alias("key_value"),
        "revenue",
        F.col("num_transactions").alias("num_rows"),
    )
    orphan_books = book_sales.join(books, "book_id", "left_anti").select(
        F.lit("olap.fact_book_sales"), "book_id", "revenue", "num_sales"
    )
    return orphan_days.union(orphan_books)


def reconcile_daily_sales(
    transactions: DataFrame, books: DataFrame, fact: DataFrame
) -> DataFrame:
    """Reconcile daily totals of the cleaned transactions against the fact table.

    ``unmatched_rows`` have no transaction id, no timestamp or no match in the ``books`` dimension.
    ``superseded_rows`` were replaced by a later row with the same id, possibly on another day.
    """
    is_unmatched = (
        F.col("transaction_id").isNull()
        | F.col("timestamp").isNull()
        | F.col("book_sk").isNull()
    )
    summary = (
        transactions.join(books.select("book_id", "book_sk"), "book_id", "left")
        .groupBy(date_key(F.to_date("timestamp")).alias("date_key"))
        .agg(
            F.count("*").alias("summary_rows"),
            exact_sum(F.col("amount"), decimals=2).alias("summary_revenue"),
            F.count_if(is_unmatched).alias("unmatched_rows"),
        )
    )
    fact_totals = fact.groupBy(F.col("date_sk").alias("date_key")).agg(
        F.count("*").alias("fact_rows"),
        exact_sum(F.col("amount")).alias("fact_revenue"),
    )
    num_superseded = (
        F.col("summary_rows") - F.col("unmatched_rows") - F.col("fact_rows")
    )
    return (
        summary.join(fact_totals, "date_key", "left")
        .fillna(0, subset=["fact_rows", "fact_revenue"])
        .select(
            "date_key",
            "summary_rows",
            "summary_revenue",
            "fact_rows",
            "fact_revenue",
            "unmatched_rows",
            num_superseded.alias("superseded_rows"),
        )
    )


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find sales repeating a user, book and amount in ``within_seconds``, with the previous id."""
    sale = F.struct("transaction_id", "timestamp")
    with_previous = with_lag(
        transactions,
        ["timestamp", "transaction_id"],
        sale,
        "previous",
        ["user_id", "book_id", "amount"],
    )
    gap_micros = epoch_micros(F.col("timestamp")) - epoch_micros(
        F.col("previous.timestamp")
    )
    return with_previous.filter(
        gap_micros <= within_seconds * MICROS_PER_SECOND
    ).select(
        *transactions.columns,
        F.col("previous.transaction_id").alias("previous_transaction_id"),
    )
