"""Customer analytics queries over the stored transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import customers
from tillstar.queries.inputs import stored, create_scratch_table
from tillstar.warehouse.specs import TRANSACTIONS, USERS


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active buyer counts and new buyers per date."""
    return customers.rolling_active_users(stored(spark, data_dir, TRANSACTIONS))


ROLLING_ACTIVE_USERS_SQL = """
WITH visits AS (
  SELECT *, day = min(day) OVER (PARTITION BY user_id) AS is_first
  FROM (SELECT DISTINCT user_id, "timestamp"::DATE AS day FROM oltp_transactions))
SELECT date, count(*) FILTER (day = date) AS active_users,
  count(DISTINCT user_id) FILTER (day > date - 7) AS active_7d,
  count(DISTINCT user_id) AS active_30d, count(*) FILTER (day = date AND is_first) AS new_users
FROM (SELECT DISTINCT day AS date FROM visits) JOIN visits ON day BETWEEN date - 29 AND date
GROUP BY date"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, month, year and overall from stored daily sketches."""
    sketches = create_scratch_table(spark, "daily-sketches")
    sketches.replace(
        customers.daily_user_sketches(stored(spark, data_dir, TRANSACTIONS))
    ).publish()
    return customers.estimated_active_users(sketches.read())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup-month cohort."""
    return customers.cohort_retention(
        stored(spark, data_dir, TRANSACTIONS), stored(spark, data_dir, USERS)
    )


COHORT_RETENTION_SQL = """
WITH members AS (
  SELECT id, date_trunc('month', signup_date)::DATE AS cohort_month,
    count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
  FROM oltp_users WHERE signup_date IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, "timestamp"::DATE)::INT AS month_offset,
  cohort_size, count(DISTINCT id) AS active_users, sum(amount)::DOUBLE AS revenue,
  count(DISTINCT id) / cohort_size AS retention
FROM oltp_transactions JOIN members ON id = user_id WHERE "timestamp" >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 by their rank on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(stored(spark, data_dir, TRANSACTIONS))


CUSTOMER_RFM_SQL = """
WITH buyers AS (
  SELECT user_id, count(*) AS frequency, sum(amount) AS spent, count(*) OVER () AS everyone,
    (max(max("timestamp")::DATE) OVER () - max("timestamp")::DATE)::INT AS recency_days
  FROM oltp_transactions GROUP BY user_id)
SELECT user_id, recency_days, frequency, spent::DOUBLE AS monetary,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS r_score,
  (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // everyone)::INT AS f_score,
  (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // everyone)::INT AS m_score
FROM buyers"""


def purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's purchases and return the counts and revenue per session."""
    return customers.purchase_sessions(stored(spark, data_dir, TRANSACTIONS))


PURCHASE_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS gap
  FROM oltp_transactions),
numbered AS (
  SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
    OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit
  FROM gaps)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
  count(*) AS num_transactions, count(DISTINCT book_id) AS num_books, sum(amount)::DOUBLE AS revenue
FROM numbered GROUP BY user_id, visit"""


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accounts linked by email or social security number."""
    return customers.duplicate_accounts(stored(spark, data_dir, USERS))
