"""Sales and product affinity queries over the stored transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import affinity, sales
from tillstar.queries.inputs import stored
from tillstar.warehouse.specs import BOOKS, TRANSACTIONS, USERS


def top_books_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five books by revenue for each month and category."""
    return sales.top_books_by_category(
        stored(spark, data_dir, TRANSACTIONS), stored(spark, data_dir, BOOKS)
    )


TOP_BOOKS_BY_CATEGORY_SQL = """
SELECT month, category, (row_number() OVER best_first)::INT AS rank, book_id, title,
  total::DOUBLE AS revenue, num_sales, unique_buyers
FROM (SELECT date_trunc('month', "timestamp")::DATE AS month, book_id, sum(amount) AS total,
    count(*) AS num_sales, count(DISTINCT user_id) AS unique_buyers
  FROM oltp_transactions GROUP BY ALL)
LEFT JOIN oltp_books USING (book_id)
WINDOW best_first AS (PARTITION BY month, category ORDER BY total DESC, num_sales DESC, book_id)
QUALIFY rank <= 5"""


def location_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, buyer counts and month-over-month growth by customer location."""
    return sales.location_growth(
        stored(spark, data_dir, TRANSACTIONS), stored(spark, data_dir, USERS)
    )


LOCATION_SALES_GROWTH_SQL = """
WITH monthly AS (
  SELECT location, date_trunc('month', "timestamp")::DATE AS month, sum(amount) AS total,
    count(DISTINCT user_id) AS users
  FROM oltp_transactions LEFT JOIN oltp_users ON id = user_id GROUP BY ALL)
SELECT own.location, own.month, own.total::DOUBLE AS revenue, own.users AS active_users,
  coalesce(earlier.total, 0)::DOUBLE AS previous_revenue,
  (own.total - earlier.total)::DOUBLE / nullif(earlier.total, 0)::DOUBLE AS growth
FROM monthly own LEFT JOIN monthly earlier ON own.location IS NOT DISTINCT FROM earlier.location
  AND own.month = earlier.month + INTERVAL 1 MONTH"""


def category_price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amounts paid with list prices for each category and year."""
    return sales.price_realization(
        stored(spark, data_dir, TRANSACTIONS), stored(spark, data_dir, BOOKS)
    )


CATEGORY_PRICE_REALIZATION_SQL = """
SELECT category, year("timestamp")::INT AS year, count(*) AS num_sales,
  count(*) FILTER (amount < base_price) AS discounted_sales,
  sum(greatest(base_price - amount, 0))::DOUBLE AS discount_total,
  median(amount::DOUBLE / base_price::DOUBLE) AS median_ratio
FROM oltp_transactions JOIN oltp_books USING (book_id) WHERE base_price > 0 GROUP BY ALL"""


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with moving averages and a year-to-date total."""
    return sales.moving_averages(stored(spark, data_dir, TRANSACTIONS))


REVENUE_MOVING_AVERAGE_SQL = """
WITH calendar AS (
  SELECT unnest(generate_series(min("timestamp")::DATE, max("timestamp")::DATE, INTERVAL 1 DAY))
    ::DATE AS date
  FROM oltp_transactions),
days AS (
  SELECT date, coalesce(sum(amount), 0) AS total, count(amount) AS num_transactions
  FROM calendar LEFT JOIN oltp_transactions ON date = "timestamp"::DATE GROUP BY date)
SELECT date, total::DOUBLE AS revenue, num_transactions,
  avg(total) OVER (ORDER BY date ROWS 6 PRECEDING) AS average_7d,
  avg(total) OVER (ORDER BY date ROWS 27 PRECEDING) AS average_28d,
  (sum(total) OVER (PARTITION BY year(date) ORDER BY date))::DOUBLE AS year_to_date
FROM days"""


def book_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the catalogue by revenue, including unsold books, with cumulative revenue share."""
    return sales.revenue_share(
        stored(spark, data_dir, TRANSACTIONS), stored(spark, data_dir, BOOKS)
    )


BOOK_REVENUE_SHARE_SQL = """
SELECT book_id, row_number() OVER best_first AS rank, total::DOUBLE AS revenue, num_sales,
  (sum(total) OVER best_first)::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT book_id, coalesce(sum(amount), 0) AS total, count(amount) AS num_sales
  FROM oltp_books LEFT JOIN oltp_transactions USING (book_id) GROUP BY book_id)
WINDOW best_first AS (ORDER BY total DESC, num_sales DESC, book_id)"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of purchase amounts for each category."""
    return sales.amount_quantiles(
        stored(spark, data_dir, TRANSACTIONS), stored(spark, data_dir, BOOKS)
    )


def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books with at least 0.5% of each month's sales, with approximate counts."""
    return sales.monthly_bestsellers(stored(spark, data_dir, TRANSACTIONS))


def books_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book pairs that appear together in at least two baskets, with confidence and lift."""
    return affinity.find_bought_together(stored(spark, data_dir, TRANSACTIONS))


BOOKS_BOUGHT_TOGETHER_SQL = """
WITH contents AS (
  SELECT *, count(*) OVER (PARTITION BY book_id) AS holding
  FROM (SELECT DISTINCT user_id, "timestamp", book_id FROM oltp_transactions))
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS baskets,
  count(*) / a.holding AS confidence_a_to_b, count(*) / b.holding AS confidence_b_to_a,
  count(*) * (SELECT count(DISTINCT (user_id, "timestamp")) FROM contents)
    / (a.holding * b.holding) AS lift
FROM contents a JOIN contents b USING (user_id, "timestamp") WHERE a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.holding, b.holding HAVING count(*) >= 2"""


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book pairs whose buyers have high Jaccard similarity, for recommendations."""
    return affinity.find_similar_books(stored(spark, data_dir, TRANSACTIONS))


SIMILAR_BOOKS_SQL = """
WITH readers AS (
  SELECT *, count(*) OVER (PARTITION BY book_id) AS buyers
  FROM (SELECT DISTINCT user_id, book_id FROM oltp_transactions) QUALIFY buyers >= 5)
SELECT a.book_id AS book_a, b.book_id AS book_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
  count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM readers a JOIN readers b USING (user_id) WHERE a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.buyers, b.buyers HAVING similarity >= 0.3"""


def book_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score books by PageRank over the graph of users' consecutive purchases."""
    return affinity.compute_book_pagerank(stored(spark, data_dir, TRANSACTIONS))
