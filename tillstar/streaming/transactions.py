"""Streaming cleanup of raw transactions. Batches must cover ascending ``line_no`` ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.plans import cleaning
from tillstar.sources.table import Draft, StoredTable
from tillstar.streaming.sink import Notes, into_table
from tillstar.warehouse.rules import build_merge_source
from tillstar.warehouse.specs import TRANSACTIONS

RAW_SCHEMA = (
    "line_no bigint, transaction_id bigint, user_id string, book_id string, amount double,"
    " timestamp string"
)


def append_cleaned(
    raw_df: DataFrame, users_df: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Append cleaned transactions to a table, matching a batch run over the entire stream."""
    return _build_cleaning_writer(raw_df, users_df, table, table.append)


def upsert_cleaned(
    raw_df: DataFrame, users_df: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Upsert cleaned transactions into the operational table, keeping the latest record per id."""
    return _build_cleaning_writer(
        raw_df,
        users_df,
        table,
        lambda df: table.upsert(
            build_merge_source(df, TRANSACTIONS), [TRANSACTIONS.key]
        ),
    )


def _build_cleaning_writer(
    raw_df: DataFrame,
    users_df: DataFrame,
    table: StoredTable,
    write_draft: Callable[[DataFrame], Draft],
) -> DataStreamWriter:
    """Build a writer whose only cross-batch state is the last line number and valid timestamp."""

    def process_batch(batch_df: DataFrame, state: Notes) -> tuple[Draft, Notes]:
        next_state = _next_batch_state(batch_df, state)
        cleaned_df = cleaning.clean_transactions(batch_df, users_df)
        fallback_time = F.lit(state.get("last_time")).cast("timestamp_ntz")
        return (
            write_draft(
                cleaned_df.withColumn(
                    "timestamp", F.coalesce("timestamp", fallback_time)
                )
            ),
            next_state,
        )

    return into_table(raw_df, table, process_batch)


def _next_batch_state(batch_df: DataFrame, state: Notes) -> Notes:
    event_time = cleaning.own_time()
    first_line, last_line, last_time = batch_df.agg(
        F.min("line_no"),
        F.max("line_no"),
        F.max_by(event_time, F.when(event_time.isNotNull(), F.col("line_no"))).cast(
            "string"
        ),
    ).first()
    if first_line is None:
        return {}
    if "last_line" in state and first_line <= state["last_line"]:
        raise ValueError(f"line {first_line} arrived after line {state['last_line']}")
    return {"last_line": last_line, "last_time": last_time or state.get("last_time")}
