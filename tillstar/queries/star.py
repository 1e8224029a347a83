"""Summary and star schema queries over the full delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import sales, star, summaries
from tillstar.plans.summaries import ProcessedDelivery
from tillstar.queries.cleaning import CLEAN_TRANSACTIONS_SQL, CLEAN_USERS_SQL
from tillstar.queries.inputs import full_delivery
from tillstar.queries.sql_text import cast_decimal_sql, exact_sum_sql, deduplicate_sql
from tillstar.sources.scratch import materialize


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, transaction count and active users from the raw delivery."""
    return summaries.daily_sales(full_delivery(spark, data_dir).transactions)


def daily_sales_sql(transactions_sql: str) -> str:
    """Build the daily sales SQL over a query of cleaned transactions."""
    return f"""
SELECT strftime(date, '%Y%m%d')::INT AS date_key, {exact_sum_sql("amount", 2)} AS revenue,
  count(*) AS num_transactions, count(DISTINCT user_id) AS active_users, date
FROM (SELECT *, "timestamp"::DATE AS date FROM ({transactions_sql}))
GROUP BY date ORDER BY date NULLS FIRST"""


DAILY_SALES_SQL = daily_sales_sql(CLEAN_TRANSACTIONS_SQL)


def book_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sales count and distinct buyers per book sold, by descending revenue."""
    return summaries.book_sales(full_delivery(spark, data_dir).untimed_sales)


BOOK_SALES_SQL = f"""
SELECT book_id, {exact_sum_sql("amount", 2)} AS revenue, count(*) AS num_sales,
  count(DISTINCT user_id) AS unique_buyers
FROM ({CLEAN_TRANSACTIONS_SQL})
GROUP BY book_id ORDER BY revenue DESC, num_sales DESC, book_id"""


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension with deterministic surrogate keys and no social security numbers."""
    return star.dim_user(full_delivery(spark, data_dir).users)


DIM_USER_SQL = f"""
SELECT row_number() OVER (ORDER BY id) AS user_sk, id AS user_id, name, email, location, signup_date
FROM ({deduplicate_sql(CLEAN_USERS_SQL, "id")})"""


def dim_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the book dimension with deterministic surrogate keys."""
    return star.dim_book(full_delivery(spark, data_dir).books)


DIM_BOOK_SQL = f"""
SELECT row_number() OVER (ORDER BY book_id) AS book_sk, book_id, title, author, category,
  {cast_decimal_sql("base_price", 38, 2)}::DOUBLE AS base_price
FROM ({deduplicate_sql("FROM raw_books", "book_id")})"""


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for dates with sales."""
    return star.dim_date(full_delivery(spark, data_dir).transactions)


DIM_DATE_SQL = f"""
SELECT strftime(date, '%Y%m%d')::INT AS date_sk, date, year(date)::INT AS year,
  quarter(date)::INT AS quarter, month(date)::INT AS month, week(date)::INT AS week,
  isodow(date)::INT AS day_of_week
FROM (SELECT DISTINCT "timestamp"::DATE AS date FROM ({CLEAN_TRANSACTIONS_SQL}))"""


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table as loaded: one row per transaction ID, with surrogate keys."""
    return star.build_delivery_fact(full_delivery(spark, data_dir))


_MATCHED_SALES_SQL = f"""
SELECT line_no, transaction_id, user_sk, book_sk, strftime("timestamp", '%Y%m%d')::INT AS date_sk,
  {cast_decimal_sql("amount", 38, 2)}::DOUBLE AS amount
FROM ({CLEAN_TRANSACTIONS_SQL})
JOIN ({DIM_USER_SQL}) USING (user_id) JOIN ({DIM_BOOK_SQL}) USING (book_id)
WHERE "timestamp" IS NOT NULL"""
FACT_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (line_no) FROM ({deduplicate_sql(_MATCHED_SALES_SQL, "transaction_id")})"""


def star_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, sales and buyers from the star schema by year, quarter and category."""
    star_schema = star.StarSchema.of(full_delivery(spark, data_dir))
    return sales.revenue_rollup(star_schema.fact, star_schema.dates, star_schema.books)


STAR_REVENUE_ROLLUP_SQL = f"""
SELECT CASE grouping(year, quarter, category)
    WHEN 0 THEN 'category' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
  year, quarter, category, {exact_sum_sql("amount")} AS revenue, count(*) AS num_sales,
  count(DISTINCT user_sk) AS unique_buyers
FROM ({FACT_TRANSACTIONS_SQL})
JOIN ({DIM_DATE_SQL}) USING (date_sk) JOIN ({DIM_BOOK_SQL}) USING (book_sk)
GROUP BY ROLLUP (year, quarter, category) HAVING count(*) > 0"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each processed dataset and a flag for an empty load."""
    delivery = full_delivery(spark, data_dir)
    transactions = materialize(delivery.transactions)
    return summaries.build_load_audit(
        ProcessedDelivery.of(delivery.users, delivery.books, transactions)
    )


LOAD_AUDIT_SQL = f"""
SELECT *,
  users_rows + books_rows + transactions_rows + daily_summary_rows + top_books_rows AS total_rows,
  total_rows = 0 AS zero_rows
FROM (SELECT
  (SELECT count(*) FROM ({CLEAN_USERS_SQL})) AS users_rows,
  (SELECT count(*) FROM raw_books) AS books_rows,
  (SELECT count(*) FROM ({CLEAN_TRANSACTIONS_SQL})) AS transactions_rows,
  (SELECT count(*) FROM ({DAILY_SALES_SQL})) AS daily_summary_rows,
  (SELECT count(*) FROM ({BOOK_SALES_SQL})) AS top_books_rows)"""
