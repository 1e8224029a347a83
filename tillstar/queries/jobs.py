"""The daily run and its stages. Each query returns metrics on the output of its job."""

from __future__ import annotations

import contextlib
import dataclasses
import datetime
import logging
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import (
    InvalidDeliveryError,
    SchemaDriftError,
    MalformedDeliveryError,
)
from tillstar.functions.calendar import timestamp_ntz_literal
from tillstar.jobs import transform
from tillstar.jobs.daily import DailyRun, RunReport
from tillstar.jobs.schema_gate import SchemaCheckResult, check_schemas
from tillstar.jobs.serving import WarehouseSource
from tillstar.operators.joins import union_with_label
from tillstar.plans.cleaning import Delivery, own_time
from tillstar.plans.quality import drop_unparseable_rows
from tillstar.plans.summaries import ProcessedDelivery
from tillstar.queries import cleaning, merges, star
from tillstar.queries.drift import SCHEMA_PROFILE_SQL, profile_sql
from tillstar.queries.inputs import (
    full_delivery,
    next_delivery,
    stored,
    create_scratch_warehouse,
)
from tillstar.queries.quality import UNREADABLE_VALUES_SQL
from tillstar.queries.sql_text import exact_sum_sql, deduplicate_sql
from tillstar.session import run_concurrently
from tillstar.sources.literal import create_literal_df
from tillstar.sources.scratch import materialize, new_scratch_path
from tillstar.warehouse.changes import restore
from tillstar.warehouse.load import (
    BeforePublishHook,
    LoadResult,
    load_warehouse,
    refresh_star,
)
from tillstar.warehouse.specs import (
    ANALYTIC_TABLES,
    FACT_TRANSACTIONS,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
    TableSpec,
)
from tillstar.warehouse.store import Warehouse, compute_control_totals

log = logging.getLogger(__name__)


class _SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing all retries, error handlers and cleanup."""


def _interrupt_before(crash_table: TableSpec) -> BeforePublishHook:
    def interrupt(spec: TableSpec) -> None:
        if spec is crash_table:
            raise _SimulatedCrash

    return interrupt


def _export_csv_inputs(delivery: Delivery) -> str:
    root = new_scratch_path(delivery.books.sparkSession, "input")
    return transform.export_delivery(delivery, root, compression="gzip")


def _status_column(statuses: Mapping[str, str]) -> Column:
    status_by_table = F.map_from_arrays(
        F.lit(list(statuses)), F.lit(list(statuses.values()))
    )
    return status_by_table[F.col("table_name")].alias("status")


def _get_stored_totals(warehouse: Warehouse, statuses: Mapping[str, str]) -> DataFrame:
    return warehouse.measure().select(
        "table_name", _status_column(statuses), "row_count", "money_total"
    )


def _get_row_counts(warehouse: Warehouse, count_column: str) -> DataFrame:
    return warehouse.measure().select(
        "table_name", F.col("row_count").alias(count_column)
    )


def _load(warehouse: Warehouse, delivery: Delivery) -> LoadResult:
    root = new_scratch_path(warehouse.spark, "processed")
    transform.write_processed(delivery, root)
    processed = transform.read_processed(
        warehouse.spark, transform.processed_paths(root)
    )
    return load_warehouse(warehouse, processed)


def _build_daily_run(
    spark: SparkSession, data_dir: str, delivery: Delivery | None = None
) -> DailyRun:
    setup_tasks = {
        "input_root": lambda: _export_csv_inputs(
            delivery or full_delivery(spark, data_dir)
        ),
        "warehouse": lambda: create_scratch_warehouse(spark, data_dir).create(),
    }
    run_kwargs = run_concurrently(spark, setup_tasks)
    return DailyRun(
        **run_kwargs,
        processed_root=new_scratch_path(spark, "processed"),
        retry_delay_seconds=1,
    )


def _run_to_completion(run: DailyRun) -> RunReport:
    """Execute the run and return its report, raising any error except an invalid delivery."""
    report = run.run()
    if report.error and not isinstance(report.error, InvalidDeliveryError):
        raise report.error
    return report


def _run_and_summarize(run: DailyRun) -> DataFrame:
    report = _run_to_completion(run)
    totals = _get_stored_totals(run.warehouse, report.table_statuses)
    return totals.withColumn("gate_status", F.lit(report.gate_status).cast("string"))


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the three raw CSV inputs into five Parquet datasets and return control totals."""
    try:
        paths = transform.transform(
            spark,
            _export_csv_inputs(full_delivery(spark, data_dir)),
            new_scratch_path(spark, "processed"),
        )
    except MalformedDeliveryError as error:
        log.error("the transform wrote nothing: %s", error)
        failure_rows = [
            {"dataset": name, "status": "failed"}
            for name in transform.DATASET_NAMES.values()
        ]
        return create_literal_df(
            spark,
            failure_rows,
            "dataset string, status string, row_count bigint, money_total double",
        )
    datasets = dict(
        zip(transform.DATASET_NAMES.values(), transform.read_processed(spark, paths))
    )
    return compute_control_totals(datasets).select(
        F.col("table_name").alias("dataset"),
        F.lit("written").alias("status"),
        "row_count",
        "money_total",
    )


def _control_totals_sql(tables: Mapping[str, tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count, min({key})::BIGINT AS min_key,
  max({key})::BIGINT AS max_key, {exact_sum_sql(amount_expr, 12)} AS money_total
FROM ({source_sql})""" for name, (source_sql, key, amount_expr) in tables.items())


_PROCESSED_TOTALS_SQL = _control_totals_sql(
    {
        "users_clean": (cleaning.CLEAN_USERS_SQL, "line_no", "NULL"),
        "books_clean": ("FROM raw_books", "line_no", "base_price"),
        "transactions_clean": (cleaning.CLEAN_TRANSACTIONS_SQL, "line_no", "amount"),
        "daily_sales": (star.DAILY_SALES_SQL, "date_key", "revenue"),
        "top_book": (star.BOOK_SALES_SQL, "book_id", "revenue"),
    }
)
_IS_READABLE_SQL = (
    f"NOT EXISTS (FROM ({UNREADABLE_VALUES_SQL}) WHERE table_name LIKE 'raw%')"
)
TRANSFORM_JOB_SQL = f"""
SELECT table_name AS dataset, if(readable, 'written', 'failed') AS status,
  if(readable, row_count, NULL) AS row_count, if(readable, money_total, NULL) AS money_total
FROM (SELECT *, {_IS_READABLE_SQL} AS readable FROM ({_PROCESSED_TOTALS_SQL}))"""


_GATE_SCHEMA = (
    "run int, dataset string, status string, added_columns array<string>,"
    " removed_columns array<string>, retyped_columns array<string>,"
    " nullability_columns array<string>, load_allowed boolean"
)


def _iter_gate_rows(
    run_number: int, check_result: SchemaCheckResult
) -> Iterator[dict[str, Any]]:
    for dataset, report in check_result.reports.items():
        drift = report["drift"]
        yield {
            "run": run_number,
            "dataset": dataset,
            "status": report["status"],
            "added_columns": drift["added_columns"],
            "removed_columns": drift["removed_columns"],
            "retyped_columns": [change["column"] for change in drift["type_changes"]],
            "nullability_columns": [
                change["column"] for change in drift["nullability_changes"]
            ],
            "load_allowed": check_result.load_allowed,
        }


def schema_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both deliveries for schema drift, using the first as the baseline for the second."""
    schema_dir = new_scratch_path(spark, "schema")
    rows = []
    for run_number, read_delivery in enumerate((full_delivery, next_delivery), start=1):
        check_result = check_schemas(
            spark, read_delivery(spark, data_dir).cleaned(), schema_dir
        )
        rows += _iter_gate_rows(run_number, check_result)
        try:
            check_result.raise_on_drift()
        except SchemaDriftError as error:
            log.error("the load of delivery %d is refused: %s", run_number, error)
    return create_literal_df(spark, rows, _GATE_SCHEMA)


_NEXT_PROFILE_SQL = profile_sql(
    users=cleaning.CLEAN_NEXT_USERS_SQL,
    books="FROM next_books",
    transactions=cleaning.CLEAN_NEXT_TRANSACTIONS_SQL,
)
SCHEMA_GATE_JOB_SQL = f"""
WITH changes AS (
  SELECT dataset,
    bool_or(was.type IS DISTINCT FROM now.type OR was.nullable <> now.nullable) AS drifted,
    coalesce(list(name ORDER BY name) FILTER (was.type IS NULL), []) AS added_columns,
    coalesce(list(name ORDER BY name) FILTER (now.type IS NULL), []) AS removed_columns,
    coalesce(list(name ORDER BY name) FILTER (was.type <> now.type), []) AS retyped_columns,
    coalesce(list(name ORDER BY name) FILTER (was.nullable <> now.nullable), [])
      AS nullability_columns
  FROM ({SCHEMA_PROFILE_SQL}) was FULL JOIN ({_NEXT_PROFILE_SQL}) now USING (dataset, name)
  GROUP BY dataset)
SELECT 2 AS run, dataset, if(drifted, 'drift_detected', 'no_drift') AS status,
  * EXCLUDE (dataset, drifted), NOT bool_or(drifted) OVER () AS load_allowed
FROM changes
UNION ALL SELECT 1, dataset, 'baseline_created', [], [], [], [], true FROM changes"""


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the nine tables, populate the operational ones, rerun creation and describe them."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse")).create()
    restore(
        warehouse, {spec: stored(spark, data_dir, spec) for spec in OPERATIONAL_TABLES}
    )
    return warehouse.create().describe()


CREATE_WAREHOUSE_SQL = """
FROM (VALUES
  ('oltp.users', 'id', 6, (SELECT count(*) FROM oltp_users)),
  ('oltp.books', 'book_id', 9, (SELECT count(*) FROM oltp_books)),
  ('oltp.transactions', 'transaction_id', 5, (SELECT count(*) FROM oltp_transactions)),
  ('olap.dim_user', 'user_sk', 6, 0),
  ('olap.dim_book', 'book_sk', 6, 0),
  ('olap.dim_date', 'date_sk', 7, 0),
  ('olap.fact_transactions', 'transaction_id', 5, 0),
  ('olap.fact_daily_sales', 'date_key', 5, 0),
  ('olap.fact_book_sales', 'book_id', 4, 0)
) AS found(table_name, primary_key, num_columns, row_count)"""


def star_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from history, rebuild from the delivery and return control totals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    delivery = full_delivery(spark, data_dir)
    refresh_star(
        warehouse, ProcessedDelivery.of(*map(warehouse.read, OPERATIONAL_TABLES))
    )
    refresh_star(
        warehouse,
        ProcessedDelivery.of(
            delivery.users, delivery.books, materialize(delivery.transactions)
        ),
    )
    return warehouse.measure(ANALYTIC_TABLES)


STAR_REFRESH_JOB_SQL = _control_totals_sql(
    {
        "olap.dim_user": (star.DIM_USER_SQL, "user_sk", "NULL"),
        "olap.dim_book": (star.DIM_BOOK_SQL, "book_sk", "base_price"),
        "olap.dim_date": (star.DIM_DATE_SQL, "date_sk", "NULL"),
        "olap.fact_transactions": (
            star.FACT_TRANSACTIONS_SQL,
            "transaction_id",
            "amount",
        ),
        "olap.fact_daily_sales": (star.DAILY_SALES_SQL, "date_key", "revenue"),
        "olap.fact_book_sales": (star.BOOK_SALES_SQL, "book_id", "revenue"),
    }
)


def purchases_during_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase totals per user during an interrupted star schema refresh and after a rerun.

    The simulated crash leaves the new dimensions published and the old fact table still in place.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, ())
    delivery = full_delivery(spark, data_dir)
    refresh_star(
        warehouse,
        ProcessedDelivery.of(
            *(stored(spark, data_dir, spec) for spec in OPERATIONAL_TABLES)
        ),
    )
    processed = ProcessedDelivery.of(
        delivery.users, delivery.books, materialize(delivery.transactions)
    )

    def query_purchase_totals() -> DataFrame:
        return WarehouseSource(Warehouse(spark, warehouse.location)).purchase_totals()

    with contextlib.suppress(_SimulatedCrash):
        refresh_star(warehouse, processed, _interrupt_before(FACT_TRANSACTIONS))
    totals_at_crash = query_purchase_totals()
    refresh_star(warehouse, processed)
    return union_with_label(
        "moment", {"stopped": totals_at_crash, "finished": query_purchase_totals()}
    )


PURCHASES_DURING_REFRESH_SQL = f"""
SELECT moment, user_id, count(*) AS num_purchases, {exact_sum_sql("amount")} AS revenue,
  max(transaction_id) AS last_transaction_id, arg_max(book_id, transaction_id) AS last_book_id,
  arg_max(date, transaction_id) AS last_date
FROM (
  SELECT 'stopped' AS moment, user_id, transaction_id, book_id, amount::DOUBLE AS amount,
    "timestamp"::DATE AS date
  FROM oltp_transactions SEMI JOIN oltp_users ON user_id = id SEMI JOIN oltp_books USING (book_id)
  UNION ALL SELECT 'finished', user_id, transaction_id, book_id, amount, date
  FROM ({star.FACT_TRANSACTIONS_SQL}) JOIN ({star.DIM_USER_SQL}) USING (user_sk)
  JOIN ({star.DIM_BOOK_SQL}) USING (book_sk) JOIN ({star.DIM_DATE_SQL}) USING (date_sk))
GROUP BY moment, user_id"""


def _operational_totals_sql(
    users_table: str, books_table: str, transactions_table: str
) -> str:
    return _control_totals_sql(
        {
            "oltp.users": (f"FROM {users_table}", "id", "NULL"),
            "oltp.books": (f"FROM {books_table}", "book_id", "base_price"),
            "oltp.transactions": (
                f"FROM {transactions_table}",
                "transaction_id",
                "amount",
            ),
        }
    )


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned delivery into the nine warehouse tables and return control totals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return _get_stored_totals(
        warehouse, _load(warehouse, full_delivery(spark, data_dir)).statuses()
    )


_LOAD_OUTCOME_SQL = f"""
WITH users AS ({merges.UPSERT_USERS_SQL}), books AS ({merges.UPSERT_BOOKS_SQL}),
sales AS ({merges.UPSERT_TRANSACTIONS_SQL}), delivered AS ({cleaning.CLEAN_TRANSACTIONS_SQL}),
verdicts(place, table_name, offends) AS (VALUES
  (1, 'oltp.users', EXISTS (FROM ({cleaning.CLEAN_USERS_SQL}) WHERE id IS NULL)
    OR EXISTS (FROM users WHERE name IS NULL)),
  (2, 'oltp.books', EXISTS (FROM raw_books WHERE book_id IS NULL)
    OR EXISTS (FROM ({deduplicate_sql("FROM raw_books", "book_id")}) sent JOIN books USING (book_id)
      WHERE (sent.base_price IS NULL, sent.publication_year IS NULL, sent.pages IS NULL)
        <> (books.base_price IS NULL, books.publication_year IS NULL, books.pages IS NULL))
    OR EXISTS (FROM books WHERE title IS NULL OR base_price < 0 OR pages < 0)
    OR (SELECT count(isbn) > count(DISTINCT isbn) FROM books)),
  (3, 'oltp.transactions', EXISTS (FROM delivered WHERE transaction_id IS NULL)
    OR EXISTS (FROM sales WHERE amount IS NULL OR amount < 0 OR "timestamp" IS NULL
      OR user_id NOT IN (SELECT id FROM users) OR book_id NOT IN (SELECT book_id FROM books))),
  (4, 'olap.dim_user', false),
  (5, 'olap.dim_book', false),
  (6, 'olap.dim_date', EXISTS (FROM delivered WHERE "timestamp" IS NULL)),
  (7, 'olap.fact_transactions', EXISTS (FROM ({star.FACT_TRANSACTIONS_SQL}) WHERE amount >= 1e10)),
  (8, 'olap.fact_daily_sales', EXISTS (FROM ({star.DAILY_SALES_SQL}) WHERE revenue >= 1e12)),
  (9, 'olap.fact_book_sales', EXISTS (FROM ({star.BOOK_SALES_SQL}) WHERE revenue >= 1e12))),
old AS ({_operational_totals_sql("oltp_users", "oltp_books", "oltp_transactions")}),
new AS ({_operational_totals_sql("users", "books", "sales")} UNION ALL {STAR_REFRESH_JOB_SQL})
SELECT table_name,
  CASE sign(place - min(place) FILTER (offends) OVER ())
    WHEN 0 THEN 'rejected' WHEN 1 THEN 'skipped' ELSE 'loaded' END AS status,
  coalesce(old.row_count, 0) AS rows_before, old.money_total AS money_before,
  if(status = 'loaded', new.row_count, rows_before) AS rows_after,
  if(status = 'loaded', new.money_total, money_before) AS money_after
FROM verdicts JOIN new USING (table_name) LEFT JOIN old USING (table_name)"""
WAREHOUSE_LOAD_JOB_SQL = f"""
SELECT table_name, status, rows_after AS row_count, money_after AS money_total
FROM ({_LOAD_OUTCOME_SQL})"""


def warehouse_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invalid delivery with no schema gate: rejected and later tables stay unchanged."""
    warehouse = create_scratch_warehouse(spark, data_dir).create()
    counts_before = _get_row_counts(warehouse, "rows_before")
    result = _load(warehouse, next_delivery(spark, data_dir))
    counts = counts_before.join(_get_row_counts(warehouse, "rows_after"), "table_name")
    return counts.select(
        "table_name", _status_column(result.statuses()), "rows_before", "rows_after"
    )


WAREHOUSE_LOAD_ROLLBACK_SQL = f"""
WITH raw_users AS (SELECT *, NULL::VARCHAR AS location FROM next_users),
raw_books AS (FROM next_books), raw_transactions AS (FROM next_transactions)
SELECT table_name, status, rows_before, rows_after FROM ({_LOAD_OUTCOME_SQL})"""


def daily_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch end to end, from three raw CSV inputs to nine warehouse tables."""
    return _run_and_summarize(_build_daily_run(spark, data_dir))


_DAILY_OUTCOME_SQL = f"""
SELECT table_name, rows_before, if(readable, status, 'skipped') AS status,
  if(readable, rows_after, rows_before) AS row_count,
  if(readable, money_after, money_before) AS money_total,
  if(readable, 'baseline_created', NULL) AS gate_status
FROM (SELECT *, {_IS_READABLE_SQL} AS readable FROM ({_LOAD_OUTCOME_SQL}))"""
DAILY_BATCH_JOB_SQL = f"SELECT * EXCLUDE (rows_before) FROM ({_DAILY_OUTCOME_SQL})"


def daily_batch_restart(
    spark: SparkSession, data_dir: str, crash_table: TableSpec = TRANSACTIONS
) -> DataFrame:
    """Simulate a crash between writing and publishing a table, then restart the run to recover."""
    run = _build_daily_run(spark, data_dir)
    with contextlib.suppress(_SimulatedCrash):
        _run_to_completion(
            dataclasses.replace(run, before_publish=_interrupt_before(crash_table))
        )
    counts_at_crash = _get_row_counts(run.warehouse, "rows_at_stop")
    _run_to_completion(run)
    return counts_at_crash.join(run.warehouse.measure(), "table_name").drop(
        "min_key", "max_key"
    )


DAILY_BATCH_RESTART_SQL = f"""
SELECT table_name,
  if(table_name IN ('oltp.users', 'oltp.books'), row_count, rows_before) AS rows_at_stop,
  row_count, money_total
FROM ({_DAILY_OUTCOME_SQL})"""


def daily_batch_second_day(
    spark: SparkSession,
    data_dir: str,
    split_date: datetime.date = datetime.date(2025, 8, 1),
) -> DataFrame:
    """Run two daily batches that share a warehouse and schema baselines.

    The second goes through the schema gate and updates the populated warehouse. Both include all
    users and books. Transactions are split at the first row dated on or after ``split_date``.
    """
    delivery = full_delivery(spark, data_dir)
    sales = delivery.raw_transactions
    split_line_no = (
        sales.filter(own_time() >= timestamp_ntz_literal(split_date))
        .agg(F.min("line_no"))
        .first()[0]
    )
    is_second_batch = (
        F.lit(False) if split_line_no is None else F.col("line_no") >= split_line_no
    )
    first_delivery, second_delivery = (
        Delivery(
            {
                "users": delivery.raw_users,
                "books": delivery.books,
                "transactions": batch,
            }.get
        )
        for batch in (sales.filter(~is_second_batch), sales.filter(is_second_batch))
    )
    run = _build_daily_run(spark, data_dir, first_delivery)
    next_run = dataclasses.replace(run, input_root=_export_csv_inputs(second_delivery))
    return union_with_label(
        "run", {1: _run_and_summarize(run), 2: _run_and_summarize(next_run)}
    )


def _after_first_day_sql(table: str, upserted_sql: str) -> str:
    is_loaded = (
        f"(SELECT status = 'loaded' FROM first_day WHERE table_name = 'oltp.{table}')"
    )
    return f"""WITH raw_transactions AS (FROM earlier)
FROM ({upserted_sql}) WHERE {is_loaded} UNION ALL BY NAME FROM oltp_{table} WHERE NOT {is_loaded}"""


_DAY_PROFILE_SQL = (
    "(WITH raw_transactions AS (FROM {}) SELECT dataset, name, nullable FROM ({}))"
)
DAILY_BATCH_SECOND_DAY_SQL = f"""
WITH later AS (FROM raw_transactions WHERE line_no >= (
  SELECT min(line_no) FROM ({cleaning.FILL_TIMESTAMPS_SQL}) WHERE "timestamp" >= '2025-08-01')),
earlier AS (FROM raw_transactions ANTI JOIN later USING (line_no)),
first_day AS MATERIALIZED (WITH raw_transactions AS (FROM earlier) FROM ({DAILY_BATCH_JOB_SQL})),
kept_users AS MATERIALIZED ({_after_first_day_sql("users", merges.UPSERT_USERS_SQL)}),
kept_books AS MATERIALIZED ({_after_first_day_sql("books", merges.UPSERT_BOOKS_SQL)}),
kept_sales AS MATERIALIZED ({_after_first_day_sql("transactions", merges.UPSERT_TRANSACTIONS_SQL)}),
ungated AS MATERIALIZED (
  WITH raw_transactions AS (FROM later), oltp_users AS (FROM kept_users),
    oltp_books AS (FROM kept_books), oltp_transactions AS (FROM kept_sales)
  FROM ({DAILY_BATCH_JOB_SQL})),
drift AS ({_DAY_PROFILE_SQL.format("earlier", SCHEMA_PROFILE_SQL)}
  EXCEPT {_DAY_PROFILE_SQL.format("later", SCHEMA_PROFILE_SQL)})
SELECT 1 AS run, * FROM first_day
UNION ALL
SELECT 2, table_name, if(gate <> 'drift_detected', tried.status, 'skipped') AS outcome,
  if(outcome = 'loaded', tried.row_count, was.row_count),
  if(outcome = 'loaded', tried.money_total, was.money_total), gate
FROM (
  SELECT table_name, tried, was,
    CASE WHEN tried.gate_status IS NULL OR was.gate_status IS NULL THEN tried.gate_status
      WHEN EXISTS (FROM drift) THEN 'drift_detected' ELSE 'no_drift' END AS gate
  FROM ungated tried JOIN first_day was USING (table_name))"""


def daily_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts sent by three daily runs, one row per alert field.

    The runs process the full delivery, the invalid one, and the invalid one with its unparseable
    rows dropped.
    """
    invalid_delivery = next_delivery(spark, data_dir)
    run = _build_daily_run(spark, data_dir)
    rows = []
    input_roots = [
        run.input_root,
        *map(
            _export_csv_inputs,
            (invalid_delivery, drop_unparseable_rows(invalid_delivery)),
        ),
    ]
    for run_number, input_root in enumerate(input_roots, start=1):
        alerts = []
        _run_to_completion(
            dataclasses.replace(run, input_root=input_root, alert=alerts.append)
        )
        rows += [
            {
                "run": run_number,
                "title": alert.title,
                "level": alert.level,
                "field": name,
                "entries": entries,
            }
            for alert in alerts
            for name, entries in alert.fields.items()
        ]
    schema = "run int, title string, level string, field string, entries array<string>"
    return create_literal_df(spark, rows, schema)
