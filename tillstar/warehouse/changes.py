"""Incremental updates to individual tables between full loads. Each is published atomically.

Table constraints are not validated here; see ``load`` and ``quarantine``.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import timestamp_ntz_literal
from tillstar.operators import merge
from tillstar.operators.constraints import cast_columns
from tillstar.operators.joins import matching, anti_join_keys
from tillstar.operators.keys import assign_serial_ids
from tillstar.operators.pruning import build_key_filter, build_range_filter
from tillstar.plans import summaries
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.table import StoredTable
from tillstar.warehouse import specs
from tillstar.warehouse.rules import build_merge_source
from tillstar.warehouse.specs import TableSpec
from tillstar.warehouse.store import Warehouse


def restore(
    warehouse: Warehouse, snapshots: Mapping[TableSpec, DataFrame]
) -> Warehouse:
    """Overwrite tables with exported snapshots, for example to migrate from another store."""

    def restore_table(spec: TableSpec) -> None:
        snapshot_df = snapshots[spec].to(spec.schema)
        warehouse.table(spec).replace(snapshot_df).publish(**spec.rules)

    map_concurrently(warehouse.spark, snapshots, restore_table)
    return warehouse


def upsert(
    warehouse: Warehouse,
    spec: TableSpec,
    delivered: DataFrame,
    update_columns: Sequence[str] | None = None,
) -> None:
    """Upsert the latest incoming record per key, updating ``update_columns`` on matched rows."""
    source_df = build_merge_source(delivered, spec)
    warehouse.table(spec).upsert(source_df, [spec.key], update_columns).publish()


def insert_new(warehouse: Warehouse, spec: TableSpec, delivered: DataFrame) -> None:
    """Insert the latest incoming record for each new key, leaving existing rows unchanged."""
    table = warehouse.table(spec)
    source_df = materialize(build_merge_source(delivered, spec))
    pruned_df = table.read().filter(build_key_filter(source_df.select(spec.key)))
    table.append(merge.new_rows(pruned_df, source_df, [spec.key])).publish()


def append_with_defaults(
    warehouse: Warehouse,
    spec: TableSpec,
    source_df: DataFrame,
    load_time: datetime.datetime,
) -> DataFrame:
    """Append rows with defaults for missing columns, and return them as stored plus ``line_no``.

    A missing key column gets the next serial ids in ``line_no`` order, missing timestamp columns
    default to ``load_time``, and all others default to null. Explicit nulls are preserved.
    """
    table = warehouse.table(spec)
    if spec.key not in source_df.columns:
        source_df = assign_serial_ids(
            materialize(source_df), ["line_no"], table.read(), spec.key
        )
    defaults = {
        name: (
            timestamp_ntz_literal(load_time)
            if dtype == "timestamp_ntz"
            else F.lit(None).cast(dtype)
        )
        for name, dtype in spec.columns.items()
        if name not in source_df.columns
    }
    filled_df = cast_columns(source_df.withColumns(defaults), spec.columns)
    appended_df = materialize(filled_df.select("line_no", *spec.columns))
    table.append(appended_df).publish()
    return appended_df


def assign_surrogate_keys(
    key_table: StoredTable, members_df: DataFrame, natural_key: str, surrogate_key: str
) -> None:
    """Assign the next surrogate keys to new members in natural key order, keeping existing keys."""
    existing_df = key_table.read()
    new_keys_df = merge.new_rows(
        existing_df, members_df.select(natural_key).dropna().distinct(), [natural_key]
    )
    key_table.append(
        assign_serial_ids(
            materialize(new_keys_df), [natural_key], existing_df, surrogate_key
        )
    ).publish()


def apply_scd2_changes(
    history_table: StoredTable, members_df: DataFrame, key: str, date: datetime.date
) -> None:
    """Open an SCD Type 2 version, effective from ``date``, for each new or changed member.

    ``members_df`` must have one row per ``key``. All other columns are tracked using null-safe
    comparison. The history table is created if needed and adds ``version`` (starting at 1),
    ``valid_from``, and an exclusive ``valid_to`` that is null for the current version. Members
    missing from the input keep their current version, and rerunning the latest load is idempotent.
    """
    members_df = materialize(members_df)
    scd_columns = {
        "version": F.lit(1),
        "valid_from": F.lit(date),
        "valid_to": F.lit(None).cast("date"),
    }
    history_table.create(members_df.withColumns(scd_columns).schema)

    current_df = history_table.read().filter(
        build_key_filter(members_df.select(key)) & F.isnull("valid_to")
    )
    previous_values = F.struct(
        *[F.col("was")[name].alias(name) for name in members_df.columns]
    )
    changed_df = members_df.join(
        current_df.select(key, F.struct("*").alias("was")), key, "left"
    ).filter(F.isnull("was") | (F.struct(*members_df.columns) != previous_values))
    scd_columns["version"] = F.zeroifnull("was.version") + 1
    new_version = F.struct(
        *members_df.columns, *[value.alias(name) for name, value in scd_columns.items()]
    )
    expired_version = F.col("was").withField("valid_to", F.lit(date))
    versions_df = changed_df.select(
        F.inline(F.array_compact(F.array(expired_version, new_version)))
    )
    history_table.upsert(versions_df, [key, "version"]).publish()


def initialize_summary(warehouse: Warehouse, summary_table: StoredTable) -> None:
    """Backfill ``daily_book_sales`` from all transactions; ``upsert_with_summary`` maintains it."""
    summary_df = _build_summary(warehouse.read(specs.TRANSACTIONS))
    summary_table.replace(summary_df.repartitionByRange("date", "book_id")).publish()


def read_summary(summary_table: StoredTable) -> DataFrame:
    """Read the stored ``daily_book_sales`` without its internal id range columns."""
    return summary_table.read().drop("low", "high")


def upsert_with_summary(
    warehouse: Warehouse, summary_table: StoredTable, delivered: DataFrame
) -> None:
    """Upsert transactions and incrementally refresh the stored ``daily_book_sales``.

    Distinct buyer counts are not additive, so each (date, book) group that gains or loses a sale is
    recomputed; other groups are unchanged. Summary rows store their min and max transaction id, so
    only those ranges of the history are scanned. The summary is published first: if the run fails
    between the two commits, a retry can still use the old transactions to find the groups that lost
    a sale.
    """
    key = specs.TRANSACTIONS.key
    transactions_table = warehouse.table(specs.TRANSACTIONS)
    source_df = materialize(build_merge_source(delivered, specs.TRANSACTIONS))
    key_filter = build_key_filter(source_df.select(key))
    replaced_df = (
        transactions_table.read().filter(key_filter).join(source_df, key, "left_semi")
    )
    affected_groups_df = materialize(
        source_df.unionByName(replaced_df)
        .select(summaries.sales_date(), "book_id")
        .distinct()
    )
    id_ranges_df = materialize(
        matching(
            summary_table.read().filter(build_key_filter(affected_groups_df)),
            affected_groups_df,
        )
    )

    draft = transactions_table.rewrite(
        source_df.select(key),
        lambda target_df: merge.upsert(target_df, source_df, [key]),
    )
    pruned_df = draft.read().filter(
        key_filter | build_range_filter(id_ranges_df.select("low", "high"), key)
    )
    sales_df = matching(
        pruned_df.select("*", summaries.sales_date()), affected_groups_df
    )
    recomputed_df = materialize(_build_summary(sales_df.drop("date")))

    def replace_affected_groups(df: DataFrame) -> DataFrame:
        return (
            anti_join_keys(df, affected_groups_df)
            .unionByName(recomputed_df)
            .repartitionByRange(*affected_groups_df.columns)
        )

    summary_table.rewrite(affected_groups_df, replace_affected_groups).publish()
    draft.publish()


def _build_summary(transactions: DataFrame) -> DataFrame:
    id_range = F.min("transaction_id").alias("low"), F.max("transaction_id").alias(
        "high"
    )
    return summaries.daily_book_sales(transactions, *id_range)
