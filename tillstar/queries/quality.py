"""Data quality reports for the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.joins import union_with_label
from tillstar.plans import quality, star, summaries
from tillstar.queries.cleaning import (
    CLEAN_TRANSACTIONS_SQL,
    typed_transactions_sql,
    typed_users_sql,
)
from tillstar.queries.inputs import full_delivery, read_table
from tillstar.queries.sql_text import exact_sum_sql
from tillstar.queries.star import (
    BOOK_SALES_SQL,
    DAILY_SALES_SQL,
    DIM_BOOK_SQL,
    DIM_DATE_SQL,
    FACT_TRANSACTIONS_SQL,
)
from tillstar.sources.scratch import materialize


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unparseable value in both deliveries that would fail the transform.

    Reporting them together allows them all to be fixed in one pass.
    """
    checks = {
        "users": quality.unreadable_user_values,
        "transactions": quality.unreadable_transaction_values,
    }
    unparseable_by_table = {
        f"{delivery}_{dataset}": check(
            read_table(spark, data_dir, f"{delivery}_{dataset}")
        )
        for delivery in ("raw", "next")
        for dataset, check in checks.items()
    }
    return union_with_label("table_name", unparseable_by_table)


UNREADABLE_VALUES_SQL = " UNION ALL ".join(
    f"""
SELECT '{delivery}_users' AS table_name, line_no, 'signup_date' AS column_name, signup_date AS value
FROM ({typed_users_sql(delivery)}) WHERE bad_date
UNION ALL SELECT '{delivery}_users', line_no, 'social_security_number', social_security_number
FROM ({typed_users_sql(delivery)}) WHERE bad_number AND contains(email, '@')
UNION ALL SELECT '{delivery}_transactions', line_no, 'user_id', user_id
FROM ({typed_transactions_sql(delivery)}) WHERE bad_user
UNION ALL SELECT '{delivery}_transactions', line_no, 'book_id', book_id
FROM ({typed_transactions_sql(delivery)}) WHERE bad_book"""
    for delivery in ("raw", "next")
)


def rejected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user rows that cleaning drops from both deliveries, with the rejection reason."""
    tables = ("raw_users", "next_users")
    rejected = {
        name: quality.find_rejected_users(read_table(spark, data_dir, name))
        for name in tables
    }
    return union_with_label("table_name", rejected)


REJECTED_USERS_SQL = " UNION ALL ".join(
    f"""
SELECT '{delivery}_users' AS table_name, line_no, id,
  CASE WHEN NOT contains(coalesce(email, ''), '@') THEN 'no_email'
    WHEN bad_date THEN 'unreadable_date' WHEN bad_number THEN 'unreadable_number' END AS reason
FROM ({typed_users_sql(delivery)}) WHERE reason IS NOT NULL"""
    for delivery in ("raw", "next")
)


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that cleaning drops, with the rejection reason."""
    delivery = full_delivery(spark, data_dir)
    return quality.find_rejected_transactions(
        delivery.raw_transactions, delivery.raw_users
    )


REJECTED_TRANSACTIONS_SQL = f"""
SELECT line_no, transaction_id, amount,
  CASE WHEN bad_user OR bad_book THEN 'unreadable_id'
    WHEN amount IS NULL OR NOT isfinite(amount) THEN 'no_amount'
    WHEN abs(amount) <= 1e-9 THEN 'zero_amount'
    WHEN amount < 0 THEN 'negative_amount'
    WHEN coalesce(book, 0) = 0 THEN 'no_book'
    WHEN buyer IN (SELECT id FROM raw_users) THEN 'dropped_user'
    ELSE 'unknown_user' END AS reason
FROM ({typed_transactions_sql("raw")}) ANTI JOIN ({CLEAN_TRANSACTIONS_SQL}) USING (line_no)"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving row count and maximum delay per sales date, based on file order."""
    return quality.summarize_late_arrivals(
        full_delivery(spark, data_dir).raw_transactions
    )


LATE_ARRIVALS_SQL = f"""
SELECT own_time::DATE AS date, count(*) AS num_rows, count(*) FILTER (delay > 3600) AS late_rows,
  max(delay) AS max_delay_seconds
FROM (SELECT own_time, date_diff('second', own_time, max(own_time) OVER (ORDER BY line_no)) AS delay
  FROM ({typed_transactions_sql("raw")}) WHERE own_time IS NOT NULL)
GROUP BY ALL"""


def check_summary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows that have no matching dimension row, with their revenue."""
    delivery = full_delivery(spark, data_dir)
    sales = materialize(delivery.transactions)
    return quality.find_orphan_summary_rows(
        summaries.daily_sales(sales),
        summaries.book_sales(sales),
        star.dim_date(sales),
        delivery.books.select("book_id").distinct(),
    )


CHECK_SUMMARY_KEYS_SQL = f"""
SELECT 'olap.fact_book_sales' AS table_name, book_id AS key_value, revenue, num_sales AS num_rows
FROM ({BOOK_SALES_SQL}) ANTI JOIN ({DIM_BOOK_SQL}) USING (book_id)
UNION ALL SELECT 'olap.fact_daily_sales', date_key, revenue, num_transactions
FROM ({DAILY_SALES_SQL}) ANTI JOIN ({DIM_DATE_SQL}) ON date_key = date_sk"""


def reconcile_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily sales with the fact table, counting unmatched and superseded rows per day."""
    star_schema = star.StarSchema.of(full_delivery(spark, data_dir))
    return quality.reconcile_daily_sales(
        star_schema.transactions, star_schema.books, star_schema.fact
    )


RECONCILE_DAILY_SALES_SQL = f"""
WITH sale AS (
  SELECT line_no, transaction_id, strftime("timestamp", '%Y%m%d')::INT AS day,
    transaction_id IS NOT NULL AND day IS NOT NULL AND book_sk IS NOT NULL AS matched
  FROM ({CLEAN_TRANSACTIONS_SQL}) LEFT JOIN ({DIM_BOOK_SQL}) USING (book_id)),
lost AS (
  SELECT day, count(*) FILTER (NOT matched) AS unmatched_rows,
    count(*) FILTER (matched AND line_no < last_line) AS superseded_rows
  FROM (SELECT *, max(line_no) OVER (PARTITION BY transaction_id, matched) AS last_line FROM sale)
  GROUP BY day),
fact AS (
  SELECT date_sk, count(*) AS num_rows, {exact_sum_sql("amount")} AS total
  FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY date_sk)
SELECT date_key, num_transactions AS summary_rows, revenue AS summary_revenue,
  coalesce(num_rows, 0) AS fact_rows, coalesce(total, 0) AS fact_revenue,
  unmatched_rows, superseded_rows
FROM ({DAILY_SALES_SQL})
JOIN lost ON date_key IS NOT DISTINCT FROM day LEFT JOIN fact ON date_key = date_sk"""
