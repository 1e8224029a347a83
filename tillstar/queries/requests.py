"""Dashboard queries over the full delivery. Parameters are validated before any data is read."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.serving import SalesSource, open_source
from tillstar.jobs.transform import processed_paths, write_processed
from tillstar.operators.joins import union_with_label
from tillstar.plans import requests, star, summaries
from tillstar.plans.requests import (
    MAX_PURCHASES,
    MAX_TOP_BOOKS,
    MAX_TREND_DAYS,
    validate_limit,
)
from tillstar.queries.cleaning import (
    CLEAN_NEXT_TRANSACTIONS_SQL,
    CLEAN_TRANSACTIONS_SQL,
)
from tillstar.queries.inputs import full_delivery, next_delivery
from tillstar.queries.star import (
    BOOK_SALES_SQL,
    DAILY_SALES_SQL,
    DIM_BOOK_SQL,
    DIM_DATE_SQL,
    DIM_USER_SQL,
    FACT_TRANSACTIONS_SQL,
    daily_sales,
    daily_sales_sql,
)
from tillstar.sources.parquet import write_dataset
from tillstar.sources.scratch import materialize, new_scratch_path
from tillstar.warehouse.load import refresh_star
from tillstar.warehouse.specs import (
    DIM_BOOK,
    DIM_DATE,
    FACT_BOOK_SALES,
    FACT_DAILY_SALES,
    TableSpec,
)
from tillstar.warehouse.store import Warehouse


def _build_warehouse(
    spark: SparkSession, tables: Mapping[TableSpec, DataFrame]
) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for spec, df in tables.items():
        warehouse.table(spec).replace(df).publish()
    return warehouse


def _query_primary_and_fallback(
    warehouse: Warehouse,
    processed_root: str,
    query_fn: Callable[[SalesSource], DataFrame],
) -> DataFrame:
    """Union a query's results from the warehouse and the file fallback, labeled by ``source``."""
    spark = warehouse.spark
    warehouses = (warehouse, _build_warehouse(spark, {}))
    sources = [
        open_source(spark, candidate, processed_root) for candidate in warehouses
    ]
    return union_with_label(
        "source", {source.name: query_fn(source) for source in sources}
    )


def sales_on_date(
    spark: SparkSession, data_dir: str, date: str = "2024-11-29"
) -> DataFrame:
    """Return revenue, transaction count and active users for a date; empty if it has no sales."""
    requests.parse_date(date)
    return requests.sales_on_date(daily_sales(spark, data_dir), date)


SALES_ON_DATE_SQL = f"""
SELECT date_key, date::VARCHAR AS date, revenue, num_transactions, active_users
FROM ({DAILY_SALES_SQL}) WHERE date_key = 20241129"""


def sales_on_date_fallback(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Return daily totals from the warehouse and the file fallback, optionally for one date.

    The processed files contain the next delivery, as they would after a blocked load.
    """
    if date is not None:
        requests.parse_date(date)
    sales = materialize(full_delivery(spark, data_dir).transactions)
    tables = {
        DIM_DATE: star.dim_date(sales),
        FACT_DAILY_SALES: summaries.daily_sales(sales),
    }
    processed_root = new_scratch_path(spark, "processed")
    next_daily_sales = summaries.daily_sales(
        next_delivery(spark, data_dir).transactions
    )
    write_dataset(next_daily_sales, processed_paths(processed_root)["daily_sales"])
    return _query_primary_and_fallback(
        _build_warehouse(spark, tables),
        processed_root,
        lambda source: (
            source.sales_by_date() if date is None else source.sales_on_date(date)
        ),
    )


SALES_ON_DATE_FALLBACK_SQL = f"""
SELECT source, date_key, date::VARCHAR AS date, revenue, num_transactions, active_users FROM (
  SELECT 'warehouse' AS source, * FROM ({DAILY_SALES_SQL})
  UNION ALL SELECT 'files', * FROM ({daily_sales_sql(CLEAN_NEXT_TRANSACTIONS_SQL)}))
WHERE date_key IS NOT NULL"""


def sales_trend(
    spark: SparkSession, data_dir: str, date: str = "2025-06-30", limit: int = 365
) -> DataFrame:
    """Return trend chart totals for the latest ``limit`` days with sales, up to ``date``."""
    requests.parse_date(date)
    validate_limit(limit, MAX_TREND_DAYS)
    return requests.sales_trend(daily_sales(spark, data_dir), date, limit)


SALES_TREND_SQL = f"""
SELECT date_key, date, revenue, num_transactions, active_users
FROM ({DAILY_SALES_SQL}) WHERE date <= DATE '2025-06-30' ORDER BY date DESC LIMIT 365"""


def _top_books_sql(condition: str, limit: int) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, num_sales DESC, book_id))::INT AS rank, *
FROM ({BOOK_SALES_SQL}) WHERE {condition} QUALIFY rank <= {limit}"""


def top_books(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top books in the catalogue by all-time revenue."""
    validate_limit(limit, MAX_TOP_BOOKS)
    delivery = full_delivery(spark, data_dir)
    return requests.top_books(
        summaries.book_sales(delivery.untimed_sales), delivery.books, limit
    )


_IS_CATALOGUED = "book_id IN (SELECT book_id FROM raw_books)"
TOP_BOOKS_SQL = _top_books_sql(_IS_CATALOGUED, 5)


def top_books_fallback(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the top books by revenue from the warehouse and the file fallback."""
    validate_limit(limit, MAX_TOP_BOOKS)
    delivery = full_delivery(spark, data_dir)
    processed_root = new_scratch_path(spark, "processed")
    totals = summaries.book_sales(delivery.untimed_sales)
    totals = write_dataset(totals, processed_paths(processed_root)["book_sales"])
    tables = {DIM_BOOK: star.dim_book(delivery.books), FACT_BOOK_SALES: totals}
    return _query_primary_and_fallback(
        _build_warehouse(spark, tables),
        processed_root,
        lambda source: source.top_books(limit),
    )


TOP_BOOKS_FALLBACK_SQL = f"""
SELECT 'warehouse' AS source, * FROM ({_top_books_sql(_IS_CATALOGUED, 100)})
UNION ALL SELECT 'files', * FROM ({_top_books_sql("true", 100)})"""


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, date: str = "2024-11-29"
) -> DataFrame:
    """Return one date's totals and the top five books by all-time revenue."""
    requests.parse_date(date)
    delivery = full_delivery(spark, data_dir)
    transactions = materialize(delivery.transactions)
    return requests.dashboard(
        requests.sales_on_date(summaries.daily_sales(transactions), date),
        requests.top_books(summaries.book_sales(transactions), delivery.books),
    )


DASHBOARD_SNAPSHOT_SQL = f"""
SELECT 'daily' AS section, 1 AS rank, date, NULL::BIGINT AS book_id, revenue,
  num_transactions AS num_sales, active_users AS num_users
FROM ({SALES_ON_DATE_SQL})
UNION ALL
SELECT 'top_books', rank, NULL, book_id, revenue, num_sales, unique_buyers FROM ({TOP_BOOKS_SQL})"""


def user_purchases_star(
    spark: SparkSession, data_dir: str, limit: int = 100, user_id: int | None = None
) -> DataFrame:
    """Return purchases for one or all users from the star schema, by descending transaction ID."""
    validate_limit(limit, MAX_PURCHASES)
    star_schema = star.StarSchema.of(full_delivery(spark, data_dir))
    return requests.get_purchases_from_star(
        star_schema.fact,
        star_schema.users,
        star_schema.books,
        star_schema.dates,
        limit,
        user_id,
    )


USER_PURCHASES_STAR_SQL = f"""
SELECT user_id,
  (row_number() OVER (PARTITION BY user_id ORDER BY transaction_id DESC))::INT AS rank,
  transaction_id, book_id, amount, date || 'T00:00:00Z' AS "timestamp"
FROM ({FACT_TRANSACTIONS_SQL}) JOIN ({DIM_USER_SQL}) USING (user_sk)
JOIN ({DIM_BOOK_SQL}) USING (book_sk) JOIN ({DIM_DATE_SQL}) USING (date_sk)
QUALIFY rank <= 100"""


def user_purchases_recent(
    spark: SparkSession, data_dir: str, limit: int = 100, user_id: int | None = None
) -> DataFrame:
    """Return purchases for one or all users from the cleaned transactions, newest first."""
    validate_limit(limit, MAX_PURCHASES)
    return requests.get_recent_purchases(
        full_delivery(spark, data_dir).transactions, limit, user_id
    )


USER_PURCHASES_RECENT_SQL = f"""
SELECT user_id, (row_number() OVER newest_first)::INT AS rank, transaction_id, book_id, amount,
  strftime(sale."timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp"
FROM ({CLEAN_TRANSACTIONS_SQL}) sale
WINDOW newest_first AS (PARTITION BY user_id
  ORDER BY sale."timestamp" DESC NULLS FIRST, transaction_id DESC NULLS LAST, line_no DESC)
QUALIFY rank <= 100"""


def user_purchases_fallback(
    spark: SparkSession, data_dir: str, limit: int = 100, user_id: int | None = None
) -> DataFrame:
    """Return purchase histories from the warehouse star schema and the file fallback."""
    validate_limit(limit, MAX_PURCHASES)
    warehouse = _build_warehouse(spark, {})
    processed_root = new_scratch_path(spark, "processed")
    refresh_star(
        warehouse, write_processed(full_delivery(spark, data_dir), processed_root)
    )
    return _query_primary_and_fallback(
        warehouse, processed_root, lambda source: source.purchases(user_id, limit)
    )


USER_PURCHASES_FALLBACK_SQL = f"""
SELECT 'warehouse' AS source, * FROM ({USER_PURCHASES_STAR_SQL})
UNION ALL SELECT 'files', * FROM ({USER_PURCHASES_RECENT_SQL})"""
