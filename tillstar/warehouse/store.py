"""File-based warehouse with one directory per namespace and one ``StoredTable`` per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import WarehouseUnreachableError
from tillstar.functions.money import exact_sum
from tillstar.operators.joins import union_all
from tillstar.sources.files import Folder
from tillstar.sources.table import StoredTable
from tillstar.warehouse.specs import (
    ALL_TABLES,
    ANALYTIC_TABLES,
    FACT_TRANSACTIONS,
    TableSpec,
)

MONEY_COLUMNS = ("base_price", "amount", "revenue")

# Table properties that map table names to versions. Each includes the table's own version, so any
# write that does not refresh the property invalidates it.
BUILT_WITH = "built_with"
CHECKED_WITH = "checked_with"


class Warehouse:
    """The nine warehouse tables, stored under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, spec: TableSpec) -> StoredTable:
        """Return a writable handle to a table."""
        return self._named(spec.name)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest published version of a table."""
        return self.table(spec).read()

    def read_together(self, fact: TableSpec, *dimensions: TableSpec) -> list[DataFrame]:
        """Read a fact table and the dimension versions it was built with.

        Surrogate keys change between loads, and dimensions are published before the fact table. If
        a load stops in between, the old facts would join to the wrong rows of the new dimensions.
        """
        versions = self._noted_versions(fact, BUILT_WITH)
        return [
            self.table(spec).read(versions.get(spec.name))
            for spec in (fact, *dimensions)
        ]

    def is_checked(self, spec: TableSpec) -> bool:
        """Return whether a load validated the table, with no later change to it or its parents."""
        current_versions = {
            s.name: self.table(s).version() for s in (spec, *spec.parents.values())
        }
        return self._noted_versions(spec, CHECKED_WITH) == current_versions

    def unused_paths(self) -> list[str]:
        """List paths a retention job can delete, excluding versions a fact table still needs."""
        pinned_versions = [
            self._noted_versions(spec, BUILT_WITH) for spec in ANALYTIC_TABLES
        ]
        return [
            path
            for name in self.table_names()
            for path in self._named(name).unused_paths(
                {v[name] for v in pinned_versions if name in v}
            )
        ]

    def create(self) -> Warehouse:
        """Create any missing namespaces and tables. Existing tables keep their rows."""
        for spec in ALL_TABLES:
            self.table(spec).create(spec.schema, **spec.rules)
        return self

    def connect(self) -> None:
        """Raise ``WarehouseUnreachableError`` if the location is inaccessible or has no tables."""
        try:
            names = self.table_names()
        except Py4JJavaError as error:
            raise WarehouseUnreachableError(self.location) from error
        if not names:
            raise WarehouseUnreachableError(self.location)

    def table_names(self) -> list[str]:
        """List the tables in storage as "namespace.table"."""
        root = Folder(self.spark, self.location)
        candidates = (
            f"{namespace}.{table}"
            for namespace in root.names()
            for table in root.names(namespace)
        )
        return [name for name in candidates if self._named(name).exists()]

    def describe(self) -> DataFrame:
        """Return the name, primary key, column count and row count of each table in storage."""

        def describe_table(name: str) -> DataFrame:
            table = self._named(name)
            df = table.read()
            return df.agg(
                F.lit(name).alias("table_name"),
                F.lit(table.properties().get("primary_key"))
                .cast("string")
                .alias("primary_key"),
                F.lit(len(df.columns)).alias("num_columns"),
                F.count("*").alias("row_count"),
            )

        return union_all(describe_table(name) for name in self.table_names())

    def measure(self, specs: Sequence[TableSpec] = ALL_TABLES) -> DataFrame:
        """Compute control totals for the latest published version of each table."""
        return compute_control_totals({spec.name: self.read(spec) for spec in specs})

    def register_views(self, prefix: str = "") -> None:
        """Register current table versions as Spark catalog views, e.g. ``<prefix>olap.dim_user``.

        Any application that shares the catalog can then query them with plain SQL. Dimension views
        are pinned to the versions the transaction fact table was built with.
        """
        versions = self._noted_versions(FACT_TRANSACTIONS, BUILT_WITH)
        star_tables = {
            spec.name
            for spec in (FACT_TRANSACTIONS, *FACT_TRANSACTIONS.parents.values())
        }
        for name in self.table_names():
            view = prefix + name
            query = self._named(name).select_statement(
                versions.get(name) if name in star_tables else None
            )
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.partition('.')[0]}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _noted_versions(self, spec: TableSpec, property_name: str) -> Mapping[str, int]:
        table = self.table(spec)
        # Read the version first, so that a concurrent publish can only make the property newer.
        current_version = table.version()
        versions = table.properties().get(property_name, {})
        return versions if versions.get(spec.name, -1) >= current_version else {}

    def _named(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/{name.replace('.', '/')}")


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's ``row_count``, min and max key (first column), and ``money_total``."""

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        money_col = next(
            (F.col(c) for c in df.columns if c in MONEY_COLUMNS), F.lit(None)
        )
        key_col = F.col(df.columns[0]).cast("bigint")
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(key_col).alias("min_key"),
            F.max(key_col).alias("max_key"),
            exact_sum(money_col, decimals=12).alias("money_total"),
        )

    return union_all(compute_table_totals(name, df) for name, df in tables.items())
