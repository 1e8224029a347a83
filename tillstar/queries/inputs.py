"""Readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.cleaning import Delivery
from tillstar.session import apply_scale_settings
from tillstar.sources.parquet import read_dataset
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.table import StoredTable
from tillstar.warehouse.changes import restore
from tillstar.warehouse.specs import OPERATIONAL_TABLES, TableSpec
from tillstar.warehouse.store import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the data directory."""
    return read_dataset(apply_scale_settings(spark), f"{data_dir}/{name}.parquet")


def full_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Return the full delivery, backed by the ``raw_`` tables."""
    return Delivery(lambda name: read_table(spark, data_dir, f"raw_{name}"))


def next_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Return the subsequent delivery, backed by the ``next_`` tables."""
    return Delivery(lambda name: read_table(spark, data_dir, f"next_{name}"))


def stored(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the export of an operational table, such as ``oltp_users``."""
    name = spec.name.replace(".", "_")
    return (
        apply_scale_settings(spark)
        .read.schema(spec.schema)
        .parquet(f"{data_dir}/{name}.parquet")
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = OPERATIONAL_TABLES
) -> Warehouse:
    """Create a scratch warehouse and seed the given operational tables from their exports."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    return restore(warehouse, {spec: stored(spark, data_dir, spec) for spec in specs})


def create_scratch_table(spark: SparkSession, label: str) -> StoredTable:
    """Return a handle to a table at a new scratch path. Nothing is written yet."""
    return StoredTable(spark, new_scratch_path(spark, label))
