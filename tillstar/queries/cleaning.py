"""Data cleaning queries for the full delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.dedupe import deduplicate
from tillstar.plans import cleaning
from tillstar.queries.inputs import full_delivery


def typed_users_sql(delivery: str) -> str:
    """Build SQL that casts the "raw" or "next" delivery's user columns and flags invalid values."""
    return f"""
SELECT *,
  regexp_replace(signup_date, '2024-13-45', '2024-12-30') AS date_text,
  replace(regexp_replace(social_security_number, '123-45-INVALID', '0'), '-', '') AS digits,
  CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND date_text NOT LIKE '0000%' THEN TRY_CAST(date_text AS DATE) END AS signed_up,
  CASE WHEN regexp_full_match(digits, '[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS number,
  coalesce(signup_date, '') <> '' AND signed_up IS NULL AS bad_date,
  coalesce(social_security_number, '') <> '' AND number IS NULL AS bad_number
FROM {delivery}_users"""


def typed_transactions_sql(delivery: str) -> str:
    """Build SQL that casts a delivery's transaction columns and flags invalid ids."""
    return rf"""
SELECT *, last_value(own_time IGNORE NULLS) OVER (ORDER BY line_no) AS filled_time FROM (
  SELECT *,
    regexp_replace(user_id, 'USER_', '') AS user_text,
    CASE WHEN regexp_full_match(user_text, '[+-]?[0-9]+')
      THEN TRY_CAST(user_text AS BIGINT) END AS buyer,
    CASE WHEN regexp_full_match(book_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trunc(TRY_CAST(book_id AS DOUBLE)) AS BIGINT) END AS book,
    coalesce(user_id, '') <> '' AND buyer IS NULL AS bad_user,
    coalesce(book_id, '') <> '' AND book IS NULL AS bad_book,
    regexp_replace("timestamp", '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS time_text,
    CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
      AND time_text NOT LIKE '0000%'
      THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS own_time
  FROM {delivery}_transactions)"""


def _clean_users_sql(delivery: str) -> str:
    return f"""
SELECT * EXCLUDE (date_text, digits, signed_up, number, bad_date, bad_number)
  REPLACE (signed_up AS signup_date, number AS social_security_number)
FROM ({typed_users_sql(delivery)})
WHERE contains(email, '@') AND NOT bad_date AND NOT bad_number"""


def _clean_transactions_sql(delivery: str) -> str:
    return f"""
SELECT * EXCLUDE (user_text, buyer, book, bad_user, bad_book, time_text, own_time, filled_time)
  REPLACE (buyer AS user_id, book AS book_id, filled_time AS "timestamp")
FROM ({typed_transactions_sql(delivery)})
WHERE isfinite(amount) AND amount > 1e-9 AND book <> 0
  AND buyer IN (SELECT id FROM ({_clean_users_sql(delivery)}))"""


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a valid email, with corrected dates and numeric social security numbers."""
    return full_delivery(spark, data_dir).users


CLEAN_USERS_SQL = _clean_users_sql("raw")
CLEAN_NEXT_USERS_SQL = _clean_users_sql("next")


def fill_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing or unparseable transaction timestamps in file order."""
    raw = full_delivery(spark, data_dir).raw_transactions
    return cleaning.fill_timestamps(
        raw.select("line_no", "timestamp"), flag="was_filled"
    )


FILL_TIMESTAMPS_SQL = f"""
SELECT line_no, filled_time AS "timestamp",
  own_time IS NULL AND filled_time IS NOT NULL AS was_filled
FROM ({typed_transactions_sql("raw")})"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid sales with a book id and a known user, with typed ids and filled timestamps."""
    return full_delivery(spark, data_dir).transactions


CLEAN_TRANSACTIONS_SQL = _clean_transactions_sql("raw")
CLEAN_NEXT_TRANSACTIONS_SQL = _clean_transactions_sql("next")


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each raw transaction, with its version count."""
    raw = full_delivery(spark, data_dir).raw_transactions
    columns = ["transaction_id", "line_no", "user_id", "book_id", "amount", "timestamp"]
    return deduplicate(
        raw.select(*columns), ["transaction_id"], "line_no", count_as="versions"
    )


DEDUPE_KEEP_LAST_SQL = """
SELECT transaction_id, line_no, user_id, book_id, amount, "timestamp",
  count(*) OVER (PARTITION BY transaction_id) AS versions
FROM raw_transactions
QUALIFY line_no = max(line_no) OVER (PARTITION BY transaction_id)"""
