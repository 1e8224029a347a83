"""Operational table constraint checks on the next delivery, which contains invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import constraints, merge
from tillstar.operators.joins import union_all, union_with_label
from tillstar.queries.cleaning import CLEAN_NEXT_TRANSACTIONS_SQL, CLEAN_NEXT_USERS_SQL
from tillstar.queries.inputs import next_delivery, stored, create_scratch_warehouse
from tillstar.queries.merges import STORED_BOOK_VALUES_SQL, UPSERT_NEXT_TRANSACTIONS_SQL
from tillstar.queries.sql_text import cast_decimal_sql, deduplicate_sql, upsert_sql
from tillstar.sources.scratch import materialize, new_scratch_path
from tillstar.warehouse import rules
from tillstar.warehouse.load import get_operational_sources
from tillstar.warehouse.quarantine import load_with_quarantine
from tillstar.warehouse.specs import BOOKS, TRANSACTIONS, USERS


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming books' numeric columns to the target types, flagging rows that do not fit."""
    books = next_delivery(spark, data_dir).books
    numeric_df = books.select(
        "line_no", "book_id", "base_price", "publication_year", "pages"
    )
    return constraints.cast_columns(numeric_df, BOOKS.columns)


CONFORM_TYPES_SQL = f"""
SELECT converted.*, (delivered.base_price IS NULL) = (converted.base_price IS NULL)
  AND (delivered.publication_year IS NULL) = (converted.publication_year IS NULL)
  AND (delivered.pages IS NULL) = (converted.pages IS NULL) AS fits
FROM (SELECT line_no, book_id, {STORED_BOOK_VALUES_SQL} FROM next_books) converted
JOIN next_books delivered USING (line_no)"""

_ROWS_TO_STORE_SQL = f"""
users AS ({deduplicate_sql(CLEAN_NEXT_USERS_SQL, "id", keep_unkeyed=True)}),
books AS ({deduplicate_sql("FROM next_books", "book_id", keep_unkeyed=True)}),
transactions AS (
  SELECT * REPLACE ({cast_decimal_sql("amount", 12, 2)} AS amount)
  FROM ({deduplicate_sql(CLEAN_NEXT_TRANSACTIONS_SQL, "transaction_id", keep_unkeyed=True)}))"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns among the rows the delivery would load."""
    violations = {
        spec.name: constraints.find_null_violations(
            rules.prepare_rows(df, spec), ["line_no"], spec.required
        )
        for spec, df in get_operational_sources(next_delivery(spark, data_dir)).items()
    }
    return union_with_label("table_name", violations)


CHECK_NOT_NULL_SQL = f"WITH {_ROWS_TO_STORE_SQL}" + " UNION ALL ".join(
    f"""
SELECT 'oltp.{table}' AS table_name, line_no, '{column}' AS column_name
FROM {table} WHERE "{column}" IS NULL"""
    for table, columns in {
        "users": ("id", "name"),
        "books": ("book_id", "title"),
        "transactions": ("transaction_id", "user_id", "book_id", "amount", "timestamp"),
    }.items()
    for column in columns
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the raw delivery, and duplicate ISBNs after merge."""
    delivery = next_delivery(spark, data_dir)
    raw_sources = {
        USERS: delivery.raw_users,
        BOOKS: delivery.books,
        TRANSACTIONS: delivery.raw_transactions,
    }
    violations = {
        f"{spec.name.removeprefix('oltp.')}.{spec.key}": constraints.find_unique_violations(
            df, spec.key, primary_key=True
        )
        for spec, df in raw_sources.items()
    }
    source = rules.build_merge_source(delivery.books, BOOKS)
    merged_books = merge.upsert(stored(spark, data_dir, BOOKS), source, [BOOKS.key])
    violations["books.isbn"] = constraints.find_unique_violations(merged_books, "isbn")
    string_value = F.col("value").cast("string")
    return union_with_label(
        "rule",
        {
            rule: violations[rule].withColumn("value", string_value)
            for rule in violations
        },
    )


CHECK_UNIQUE_SQL = f"""
SELECT 'users.id' AS rule, id::VARCHAR AS value, count(*) AS num_rows
FROM next_users GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'books.book_id', book_id::VARCHAR, count(*)
FROM next_books GROUP BY book_id HAVING count(*) > 1 OR book_id IS NULL
UNION ALL SELECT 'transactions.transaction_id', transaction_id::VARCHAR, count(*)
FROM next_transactions GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
UNION ALL SELECT 'books.isbn', isbn, count(*)
FROM ({upsert_sql("oltp_books", deduplicate_sql("FROM next_books", "book_id"), "book_id")})
WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1"""


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming prices, page counts and amounts outside their declared range."""
    delivery = next_delivery(spark, data_dir)
    book_violations = constraints.find_range_violations(
        delivery.books, ["line_no"], BOOKS.bounds
    )
    sale_violations = constraints.find_range_violations(
        delivery.raw_transactions, ["line_no"], TRANSACTIONS.bounds
    )
    return union_with_label(
        "table_name",
        {"next_books": book_violations, "next_transactions": sale_violations},
    )


CHECK_RANGE_SQL = """
SELECT 'next_books' AS table_name, line_no, 'base_price' AS column_name, base_price AS value
FROM next_books WHERE base_price < 0
UNION ALL SELECT 'next_books', line_no, 'pages', pages FROM next_books WHERE pages < 0
UNION ALL SELECT 'next_transactions', line_no, 'amount', amount
FROM next_transactions WHERE amount < 0"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that would reference a missing user or book after merging the delivery."""
    incoming = get_operational_sources(next_delivery(spark, data_dir))
    source = materialize(rules.build_merge_source(incoming[TRANSACTIONS], TRANSACTIONS))
    target = stored(spark, data_dir, TRANSACTIONS)

    def find_orphans(column: str) -> DataFrame:
        parent = TRANSACTIONS.parents[column]
        parent_keys = stored(spark, data_dir, parent).select(parent.key)
        parent_keys = parent_keys.union(incoming[parent].select(parent.key).distinct())
        return rules.find_orphans_after_merge(
            target, source, TRANSACTIONS.key, column, parent_keys
        ).select(
            "transaction_id",
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_id"),
        )

    return union_all(map(find_orphans, TRANSACTIONS.parents))


CHECK_FOREIGN_KEY_SQL = f"""
WITH sales AS ({UPSERT_NEXT_TRANSACTIONS_SQL})
SELECT transaction_id, 'user_id' AS column_name, user_id AS missing_id FROM sales
ANTI JOIN (SELECT id FROM oltp_users UNION SELECT id FROM ({CLEAN_NEXT_USERS_SQL})) ON user_id = id
UNION ALL SELECT transaction_id, 'book_id', book_id FROM sales
ANTI JOIN (SELECT book_id FROM oltp_books UNION SELECT book_id FROM next_books) USING (book_id)"""


def load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every operational constraint the delivery would violate.

    An actual load stops at the first failing table.
    """
    incoming = get_operational_sources(next_delivery(spark, data_dir))
    return rules.preflight(incoming, lambda spec: stored(spark, data_dir, spec))


_PREFLIGHT_COUNTS = {
    "users": {
        "not_null(id)": "merged_users WHERE id IS NULL",
        "not_null(name)": "merged_users WHERE name IS NULL",
    },
    "books": {
        "types": "converted_books WHERE NOT fits",
        "not_null(book_id)": "merged_books WHERE book_id IS NULL",
        "not_null(title)": "merged_books WHERE title IS NULL",
        "range(base_price)": "merged_books WHERE base_price < 0",
        "range(pages)": "merged_books WHERE pages < 0",
        "unique(isbn)": "(FROM merged_books QUALIFY count(isbn) OVER (PARTITION BY isbn) > 1)",
    },
    "transactions": {
        "types": "transactions WHERE amount IS NULL",
        "not_null(transaction_id)": "merged_sales WHERE transaction_id IS NULL",
        "not_null(amount)": "merged_sales WHERE amount IS NULL",
        "not_null(timestamp)": 'merged_sales WHERE "timestamp" IS NULL',
        "range(amount)": "merged_sales WHERE amount < 0",
        "parent(user_id)": "merged_sales ANTI JOIN merged_users ON user_id = id",
        "parent(book_id)": "merged_sales ANTI JOIN merged_books USING (book_id)",
    },
}
LOAD_PREFLIGHT_SQL = f"""
WITH {_ROWS_TO_STORE_SQL},
converted_books AS (
  SELECT converted.*, title, isbn FROM books JOIN ({CONFORM_TYPES_SQL}) converted USING (line_no)),
merged_users AS ({upsert_sql("oltp_users", "FROM users", "id")}),
merged_books AS ({upsert_sql("oltp_books", "FROM converted_books", "book_id")}),
merged_sales AS ({upsert_sql("oltp_transactions", "FROM transactions", "transaction_id")})
""" + " UNION ALL ".join(
    f"""
SELECT 'oltp.{table}' AS table_name, '{rule}' AS rule, count(*) AS num_rows
FROM {violations_sql} HAVING num_rows > 0"""
    for table, checks in _PREFLIGHT_COUNTS.items()
    for rule, violations_sql in checks.items()
)


def warehouse_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's valid rows and list the quarantined rows that would fail the load."""
    cleaned = get_operational_sources(next_delivery(spark, data_dir))
    warehouse = create_scratch_warehouse(spark, data_dir)
    quarantined = load_with_quarantine(
        warehouse, cleaned, new_scratch_path(spark, "quarantine")
    )
    reasons = {
        spec.name: df.select("line_no", "reason") for spec, df in quarantined.items()
    }
    return union_with_label("table_name", reasons)


WAREHOUSE_LOAD_QUARANTINE_SQL = f"""
WITH {_ROWS_TO_STORE_SQL},
judged_users AS (
  SELECT line_no, id, CASE WHEN id IS NULL OR name IS NULL THEN 'missing_value' END AS reason
  FROM users),
judged_books AS (
  SELECT line_no, own.book_id,
    CASE WHEN NOT fits THEN 'does_not_fit'
      WHEN own.book_id IS NULL OR title IS NULL THEN 'missing_value'
      WHEN converted.base_price < 0 OR converted.pages < 0 THEN 'negative'
      WHEN EXISTS (FROM books other WHERE other.isbn = own.isbn AND other.line_no <> own.line_no)
        OR EXISTS (FROM oltp_books kept WHERE kept.isbn = own.isbn AND kept.book_id <> own.book_id)
      THEN 'isbn_conflict' END AS reason
  FROM books own JOIN ({CONFORM_TYPES_SQL}) converted USING (line_no)),
judged_transactions AS (
  SELECT line_no,
    CASE WHEN amount IS NULL THEN 'does_not_fit'
      WHEN transaction_id IS NULL OR "timestamp" IS NULL THEN 'missing_value'
      WHEN user_id NOT IN (
          SELECT id FROM oltp_users UNION SELECT id FROM judged_users WHERE reason IS NULL)
        OR book_id NOT IN (SELECT book_id FROM oltp_books
          UNION SELECT book_id FROM judged_books WHERE reason IS NULL)
      THEN 'no_parent' END AS reason
  FROM transactions)
FROM (SELECT 'oltp.users' AS table_name, line_no, reason FROM judged_users
  UNION ALL SELECT 'oltp.books', line_no, reason FROM judged_books
  UNION ALL SELECT 'oltp.transactions', line_no, reason FROM judged_transactions)
WHERE reason IS NOT NULL"""
