"""Incremental sales summaries over a stream of possibly late or out-of-order transactions.

Late data is never dropped, so there is no watermark. Each batch is pre-aggregated before the
shuffle and updates only the affected summary rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.calendar import date_key
from tillstar.plans.sales import with_category
from tillstar.sources.table import Draft, StoredTable
from tillstar.streaming.sink import Notes, into_table


def maintain_daily_sales(sales_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Maintain revenue, transaction count and exact active user count per date."""

    def select_output(updates_df: DataFrame) -> DataFrame:
        return updates_df.select(
            date_key(F.col("key")).alias("date_key"),
            "revenue",
            F.col("sales").alias("num_transactions"),
            F.col("new_buyers").alias("active_users"),
            F.col("key").alias("date"),
        )

    return _maintain_totals(
        sales_df, F.to_date("timestamp"), select_output, "active_users", table
    )


def maintain_book_sales(sales_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Maintain revenue, sales count, exact distinct buyer count and latest sale time per book."""

    def select_output(updates_df: DataFrame) -> DataFrame:
        return updates_df.select(
            F.col("key").alias("book_id"),
            "revenue",
            F.col("sales").alias("num_sales"),
            F.col("new_buyers").alias("unique_buyers"),
            "last_sale",
        )

    return _maintain_totals(
        sales_df, F.col("book_id"), select_output, "unique_buyers", table
    )


def maintain_category_windows(
    sales_df: DataFrame,
    books_df: DataFrame,
    table: StoredTable,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataStreamWriter:
    """Maintain revenue and sales count per category over sliding windows.

    ``window_duration`` must be a multiple of ``slide_duration``. Both metrics are additive, so the
    table itself holds the state and is incremented by each batch's totals.
    """

    def process_batch(batch_df: DataFrame, _: Notes) -> tuple[Draft, Notes]:
        book_totals_df = batch_df.groupBy(
            "book_id", F.window("timestamp", slide_duration).alias("step")
        ).agg(F.sum("amount").alias("revenue"), F.count("*").alias("num_sales"))
        metrics = ["revenue", "num_sales"]
        category_totals_df = (
            with_category(book_totals_df, books_df)
            .groupBy(
                F.window("step.start", window_duration, slide_duration), "category"
            )
            .agg(*[F.sum(name).alias(name) for name in metrics])
        )
        window_bounds = [
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        updates_df = category_totals_df.select(*window_bounds, "category", *metrics)
        return (
            table.upsert(updates_df, ["window_start", "category"], add_columns=metrics),
            {},
        )

    return into_table(sales_df, table, process_batch)


def _maintain_totals(
    sales_df: DataFrame,
    group_key: Column,
    select_output: Callable[[DataFrame], DataFrame],
    buyer_count_column: str,
    table: StoredTable,
) -> DataStreamWriter:
    """Maintain totals and exact distinct buyers, which streaming aggregates cannot count directly.

    A single aggregation keeps one state row per (key, buyer) and one totals row per key. Each batch
    emits the state rows it updated. A buyer is new for a key if this batch created their state row,
    and new buyers are added to the stored count. ``select_output`` projects the target table's
    columns, with the merge key first.
    """
    is_total = F.col("is_total")
    state_updates_df = (
        sales_df.withColumn("is_total", F.explode(F.lit([True, False])))
        # In streaming this is the micro-batch start time, which stays the same on replay.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            group_key.alias("key"),
            is_total,
            F.when(~is_total, F.col("user_id")).alias("buyer"),
        )
        .agg(
            F.sum("amount").alias("revenue"),
            F.count("*").alias("sales"),
            F.max("timestamp").alias("last_sale"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    totals = [
        F.max_by(name, is_total).alias(name)
        for name in ("revenue", "sales", "last_sale")
    ]
    new_buyers = F.count_if(F.col("buyer").isNotNull() & F.col("is_new")).alias(
        "new_buyers"
    )

    def process_batch(batch_df: DataFrame, _: Notes) -> tuple[Draft, Notes]:
        updates_df = select_output(batch_df.groupBy("key").agg(*totals, new_buyers))
        return (
            table.upsert(
                updates_df, updates_df.columns[:1], add_columns=[buyer_count_column]
            ),
            {},
        )

    return into_table(state_updates_df, table, process_batch).outputMode("update")
