"""Queries for CSV ingestion and the lookup store."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.transform import INPUT_TYPES
from tillstar.operators.joins import union_all, union_with_label
from tillstar.plans import shops
from tillstar.queries.inputs import full_delivery, next_delivery, read_table, stored
from tillstar.sources import csv_files, csv_text
from tillstar.sources.lookup import LookupStore
from tillstar.sources.parquet import write_dataset
from tillstar.sources.scratch import materialize, new_scratch_path
from tillstar.warehouse.specs import TRANSACTIONS, USERS

log = logging.getLogger(__name__)


def extract_books_csv(
    spark: SparkSession, data_dir: str, num_files: int | None = None
) -> DataFrame:
    """Round-trip the book catalogue through CSV to Parquet, preserving values and row order."""
    books = read_table(spark, data_dir, "raw_books")
    csv_dir = new_scratch_path(spark, "books-csv")
    csv_files.write_csv(
        books, csv_dir, num_files or max(spark.sparkContext.defaultParallelism, 2)
    )
    csv_files.add_header_file(books, csv_dir)
    extracted = csv_files.read_csv(spark, csv_dir, INPUT_TYPES["books"])
    return write_dataset(
        extracted.withColumnRenamed("line_no", "row_no"),
        new_scratch_path(spark, "books"),
    )


EXTRACT_BOOKS_CSV_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS row_no, * EXCLUDE (line_no) FROM raw_books"""


def _parse_shop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_text.parse_files(read_table(spark, data_dir, "csv_files"))


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shop files with varying schemas into one ordered raw table; report malformed files."""
    parsed = materialize(_parse_shop_files(spark, data_dir))
    report_path = new_scratch_path(spark, "refused-files")
    num_rejected = write_dataset(csv_text.refused_files(parsed), report_path).count()
    if num_rejected:
        log.warning(
            "refused %d malformed files, listed in %s", num_rejected, report_path
        )
    return csv_text.records_by_name(parsed, shops.TRANSACTION_COLUMNS)


def refused_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected files that shops must resend, with the reason for each."""
    return csv_text.refused_files(_parse_shop_files(spark, data_dir))


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and nullability of each column in each delivered file."""
    return csv_text.infer_schemas(_parse_shop_files(spark, data_dir))


def resent_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of a shop's earlier files, which would double-count sales if loaded."""
    return shops.resent_files(read_table(spark, data_dir, "csv_files"))


RESENT_CSV_FILES_SQL = """
SELECT file_id, shop_id, delivered_at,
  first(file_id) OVER (PARTITION BY shop_id, content ORDER BY delivered_at, file_id)
    AS first_file_id
FROM csv_files WHERE content <> '' QUALIFY file_id <> first_file_id"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns added or removed in each file relative to its shop's first file."""
    return shops.header_changes(_parse_shop_files(spark, data_dir))


def shop_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue, transactions and active users from each branch shop's files."""
    user_sources = (
        stored(spark, data_dir, USERS),
        full_delivery(spark, data_dir).users,
        next_delivery(spark, data_dir).users,
    )
    user_ids = union_all(df.select("id") for df in user_sources)
    return shops.daily_sales(read_table(spark, data_dir, "csv_files"), user_ids)


def lookup_layout(
    spark: SparkSession,
    data_dir: str,
    start: datetime.datetime = datetime.datetime(2024, 2, 26),
    end: datetime.datetime = datetime.datetime(2024, 3, 4),
) -> DataFrame:
    """Write transactions to a lookup store, then query it by user, book and time range.

    The user and book ids come from the latest sale (the highest transaction id).
    """
    sales = stored(spark, data_dir, TRANSACTIONS)
    store = LookupStore(spark, new_scratch_path(spark, "lookup"))
    store.write(sales, ["user_id", "book_id"], "timestamp")
    latest_sale_keys = [
        F.max_by(key, "transaction_id") for key in ("user_id", "book_id")
    ]
    user_id, book_id = sales.agg(*latest_sale_keys).first()
    results = {
        "user": store.by_key("user_id", user_id),
        "book": store.by_key("book_id", book_id),
        "time": store.between(start, end),
    }
    return union_with_label("lookup", results)


LOOKUP_LAYOUT_SQL = """
WITH probe AS (FROM oltp_transactions ORDER BY transaction_id DESC LIMIT 1)
SELECT 'user' AS lookup, * FROM oltp_transactions SEMI JOIN probe USING (user_id)
UNION ALL SELECT 'book', * FROM oltp_transactions SEMI JOIN probe USING (book_id)
UNION ALL SELECT 'time', * FROM oltp_transactions
WHERE "timestamp" >= TIMESTAMP '2024-02-26' AND "timestamp" < TIMESTAMP '2024-03-04'"""
