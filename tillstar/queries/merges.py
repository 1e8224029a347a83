"""Queries that merge deliveries into the operational tables and read back the result."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import union_with_label
from tillstar.operators.merge import change_summary
from tillstar.queries.cleaning import (
    CLEAN_NEXT_TRANSACTIONS_SQL,
    CLEAN_NEXT_USERS_SQL,
    CLEAN_TRANSACTIONS_SQL,
    CLEAN_USERS_SQL,
)
from tillstar.queries.inputs import (
    full_delivery,
    next_delivery,
    read_table,
    stored,
    create_scratch_table,
    create_scratch_warehouse,
)
from tillstar.queries.sql_text import cast_decimal_sql, deduplicate_sql, upsert_sql
from tillstar.warehouse import changes
from tillstar.warehouse.load import get_operational_sources
from tillstar.warehouse.rules import build_merge_source
from tillstar.warehouse.specs import (
    BOOKS,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
    USERS,
    TableSpec,
)

STORED_BOOK_VALUES_SQL = f"""{cast_decimal_sql("base_price", 12, 2)} AS base_price,
  TRY_CAST(publication_year AS INT) AS publication_year,
  TRY_CAST({cast_decimal_sql("pages", 38, 0)} AS INT) AS pages"""


def transaction_source_sql(cleaned_sql: str) -> str:
    """Build SQL for the latest version of each cleaned transaction, cast to the target types."""
    return f"""
SELECT transaction_id, user_id, book_id, {cast_decimal_sql("amount", 12, 2)} AS amount, "timestamp"
FROM ({deduplicate_sql(cleaned_sql, "transaction_id")})"""


_SOURCE_SQL = {
    USERS: f"SELECT * EXCLUDE (line_no) FROM ({deduplicate_sql(CLEAN_USERS_SQL, 'id')})",
    BOOKS: f"""SELECT * EXCLUDE (line_no) REPLACE ({STORED_BOOK_VALUES_SQL})
FROM ({deduplicate_sql("FROM raw_books", "book_id")})""",
    TRANSACTIONS: transaction_source_sql(CLEAN_TRANSACTIONS_SQL),
}


def _upsert_and_read(
    data_dir: str,
    spec: TableSpec,
    source_df: DataFrame,
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    warehouse = create_scratch_warehouse(source_df.sparkSession, data_dir, [spec])
    changes.upsert(warehouse, spec, source_df, update_columns)
    return warehouse.read(spec)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned users: insert new ids and overwrite existing ones."""
    return _upsert_and_read(data_dir, USERS, full_delivery(spark, data_dir).users)


UPSERT_USERS_SQL = upsert_sql("oltp_users", _SOURCE_SQL[USERS], "id")


def upsert_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered books, casting them to the target column types."""
    return _upsert_and_read(data_dir, BOOKS, full_delivery(spark, data_dir).books)


UPSERT_BOOKS_SQL = upsert_sql("oltp_books", _SOURCE_SQL[BOOKS], "book_id")


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned transactions, so that corrections replace existing rows."""
    return _upsert_and_read(
        data_dir, TRANSACTIONS, full_delivery(spark, data_dir).transactions
    )


UPSERT_TRANSACTIONS_SQL = upsert_sql(
    "oltp_transactions", _SOURCE_SQL[TRANSACTIONS], "transaction_id"
)
UPSERT_NEXT_TRANSACTIONS_SQL = upsert_sql(
    "oltp_transactions",
    transaction_source_sql(CLEAN_NEXT_TRANSACTIONS_SQL),
    "transaction_id",
)


def upsert_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from a source with no location column, preserving existing locations."""
    return _upsert_and_read(data_dir, USERS, next_delivery(spark, data_dir).users)


UPSERT_MISSING_COLUMNS_SQL = upsert_sql(
    "oltp_users",
    f"""SELECT delivered.* EXCLUDE (line_no), kept.location
FROM ({deduplicate_sql(CLEAN_NEXT_USERS_SQL, "id")}) delivered LEFT JOIN oltp_users kept USING (id)""",
    "id",
)


def upsert_book_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new books with all columns, and update only the price of existing ones."""
    return _upsert_and_read(
        data_dir, BOOKS, full_delivery(spark, data_dir).books, ["base_price"]
    )


UPSERT_BOOK_PRICES_SQL = f"""
WITH source AS ({_SOURCE_SQL[BOOKS]})
SELECT kept.* REPLACE (if(source.book_id IS NULL, kept.base_price, source.base_price) AS base_price)
FROM oltp_books kept LEFT JOIN source ON kept.book_id = source.book_id
UNION ALL BY NAME SELECT * FROM source ANTI JOIN oltp_books USING (book_id)"""


def upsert_repeated_keys(
    spark: SparkSession,
    data_dir: str,
    split_date: datetime.date = datetime.date(2025, 9, 24),
) -> DataFrame:
    """Upsert schema snapshots in two batches, keeping the latest row per shop, dataset and column.

    Neither batch is deduplicated beforehand. Returns the table contents after each upsert.
    """
    snapshots = read_table(spark, data_dir, "schema_snapshots")
    keys = ["shop_id", "dataset", "name"]
    is_second_batch = F.col("run_date") >= split_date
    table = create_scratch_table(spark, "latest-columns")
    results = {}
    for batch_number, batch_filter in enumerate(
        (~is_second_batch, is_second_batch), start=1
    ):
        table.upsert(snapshots.filter(batch_filter), keys, order="run_date").publish()
        results[batch_number] = table.read().select(
            *keys, "run_date", "type", "nullable"
        )
    return union_with_label("upsert_no", results)


UPSERT_REPEATED_KEYS_SQL = """
SELECT upsert_no, shop_id, dataset, name, run_date, type, nullable
FROM (SELECT *, unnest([1, 2]) AS upsert_no FROM schema_snapshots)
WHERE upsert_no = 2 OR run_date < DATE '2025-09-24'
QUALIFY row_number() OVER (
  PARTITION BY upsert_no, shop_id, dataset, name ORDER BY run_date DESC) = 1"""


def dim_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 book history over three loads, preserving past prices and categories."""
    books_by_load_date = {
        "2024-04-01": stored(spark, data_dir, BOOKS),
        "2025-09-01": build_merge_source(full_delivery(spark, data_dir).books, BOOKS),
        "2025-10-16": build_merge_source(next_delivery(spark, data_dir).books, BOOKS),
    }
    tracked_columns = ["title", "author", "category", "base_price"]
    history = create_scratch_table(spark, "book-history")
    for load_date, books in books_by_load_date.items():
        source_df = books.select(BOOKS.key, *tracked_columns)
        changes.apply_scd2_changes(
            history, source_df, BOOKS.key, datetime.date.fromisoformat(load_date)
        )
    return history.read().select(
        BOOKS.key, "version", *tracked_columns, "valid_from", "valid_to"
    )


_TRACKED_SQL = f"book_id, title, author, category, {cast_decimal_sql('base_price', 12, 2)} AS base_price"
DIM_BOOK_HISTORY_SQL = f"""
WITH loads AS (
  SELECT {_TRACKED_SQL}, DATE '2024-04-01' AS valid_from FROM oltp_books
  UNION ALL
  SELECT {_TRACKED_SQL}, DATE '2025-09-01' FROM ({deduplicate_sql("FROM raw_books", "book_id")})
  UNION ALL
  SELECT {_TRACKED_SQL}, DATE '2025-10-16' FROM ({deduplicate_sql("FROM next_books", "book_id")})),
opened AS (
  FROM loads QUALIFY (title, author, category, base_price) IS DISTINCT FROM
    lag((title, author, category, base_price)) OVER (PARTITION BY book_id ORDER BY valid_from))
SELECT book_id, (row_number() OVER in_turn)::INT AS version, * EXCLUDE (book_id),
  lead(valid_from) OVER in_turn AS valid_to
FROM opened WINDOW in_turn AS (PARTITION BY book_id ORDER BY valid_from)"""


def insert_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert transactions with new ids, leaving existing rows unchanged."""
    warehouse = create_scratch_warehouse(spark, data_dir, [TRANSACTIONS])
    changes.insert_new(
        warehouse, TRANSACTIONS, full_delivery(spark, data_dir).transactions
    )
    return warehouse.read(TRANSACTIONS)


INSERT_NEW_TRANSACTIONS_SQL = f"""
SELECT * FROM oltp_transactions UNION ALL
SELECT * FROM ({_SOURCE_SQL[TRANSACTIONS]}) ANTI JOIN oltp_transactions USING (transaction_id)"""


def apply_defaults(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime.datetime = datetime.datetime(2025, 10, 16),
) -> DataFrame:
    """Append sales with generated ids and a default timestamp, and return the inserted rows."""
    sales = next_delivery(spark, data_dir).transactions.select(
        "line_no", "user_id", "book_id", "amount"
    )
    warehouse = create_scratch_warehouse(spark, data_dir, [TRANSACTIONS])
    return changes.append_with_defaults(warehouse, TRANSACTIONS, sales, load_time)


APPLY_DEFAULTS_SQL = f"""
SELECT line_no,
  (SELECT coalesce(max(transaction_id), 0) FROM oltp_transactions)
    + row_number() OVER (ORDER BY line_no) AS transaction_id,
  user_id, book_id, {cast_decimal_sql("amount", 12, 2)} AS amount, TIMESTAMP '2025-10-16' AS "timestamp"
FROM ({CLEAN_NEXT_TRANSACTIONS_SQL})"""


def incremental_daily_book_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the summary by date and book with new and corrected sales."""
    warehouse = create_scratch_warehouse(spark, data_dir, [TRANSACTIONS])
    summary = create_scratch_table(spark, "daily-book-sales")
    changes.initialize_summary(warehouse, summary)
    changes.upsert_with_summary(
        warehouse, summary, next_delivery(spark, data_dir).transactions
    )
    return changes.read_summary(summary)


INCREMENTAL_DAILY_BOOK_SALES_SQL = f"""
SELECT "timestamp"::DATE AS date, book_id, sum(amount)::DOUBLE AS revenue, count(*) AS num_sales,
  count(DISTINCT user_id) AS unique_buyers
FROM ({UPSERT_NEXT_TRANSACTIONS_SQL}) WHERE "timestamp" IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL"""


def merge_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load: count inserted, updated, unchanged and retained rows by operational table."""
    previews = {
        spec.name: change_summary(
            stored(spark, data_dir, spec),
            build_merge_source(source_df, spec),
            [spec.key],
        )
        for spec, source_df in get_operational_sources(
            full_delivery(spark, data_dir)
        ).items()
    }
    return union_with_label("table_name", previews)


MERGE_CHANGE_SUMMARY_SQL = " UNION ALL ".join(
    f"""(
WITH source AS (SELECT "{'", "'.join(spec.columns)}" FROM ({_SOURCE_SQL[spec]})),
target AS (FROM {spec.name.replace(".", "_")})
SELECT '{spec.name}' AS table_name, inserted, known - unchanged AS updated, unchanged, retained
FROM (SELECT
  (SELECT count(*) FROM source ANTI JOIN target USING ({spec.key})) AS inserted,
  (SELECT count(*) FROM source SEMI JOIN target USING ({spec.key})) AS known,
  (SELECT count(*) FROM (FROM source INTERSECT FROM target)) AS unchanged,
  (SELECT count(*) FROM target ANTI JOIN source USING ({spec.key})) AS retained))"""
    for spec in OPERATIONAL_TABLES
)
