"""Serve dashboard queries from the warehouse, falling back to the processed files."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import NoDataAvailableError, WarehouseUnreachableError
from tillstar.jobs.transform import processed_paths
from tillstar.plans import requests
from tillstar.sources.parquet import read_dataset
from tillstar.warehouse import specs
from tillstar.warehouse.relational import DatabaseWarehouse
from tillstar.warehouse.store import Warehouse


class SalesSource(ABC):
    """Base class for sales query backends. Requests are validated before any data is read."""

    name: str

    def sales_on_date(self, date: str) -> DataFrame:
        """Return revenue, transactions and active users for a date; empty if it had no sales."""
        requests.parse_date(date)
        return requests.sales_on_date(self._daily_sales(), date)

    def sales_by_date(self) -> DataFrame:
        """Return daily sales metrics for every date with sales."""
        return requests.sales_by_date(self._daily_sales())

    def sales_trend(self, date: str, limit: int = 365) -> DataFrame:
        """Return daily sales metrics for the latest ``limit`` days with sales up to ``date``."""
        requests.parse_date(date)
        requests.validate_limit(limit, requests.MAX_TREND_DAYS)
        return requests.sales_trend(self._daily_sales(), date, limit)

    def dashboard(self, date: str) -> DataFrame:
        """Return the totals for a date along with the five all-time best sellers."""
        return requests.dashboard(self.sales_on_date(date), self.top_books())

    def top_books(self, limit: int = 5) -> DataFrame:
        """Return the top books by revenue."""
        requests.validate_limit(limit, requests.MAX_TOP_BOOKS)
        return self._top_books(limit)

    def purchases(self, user_id: int | None = None, limit: int = 100) -> DataFrame:
        """Return the latest purchases for one user, or for each user if ``user_id`` is ``None``."""
        requests.validate_limit(limit, requests.MAX_PURCHASES)
        return self._purchases(user_id, limit)

    @abstractmethod
    def _top_books(self, limit: int) -> DataFrame:
        """Implement ``top_books``; ``limit`` is already validated."""

    @abstractmethod
    def _purchases(self, user_id: int | None, limit: int) -> DataFrame:
        """Implement ``purchases``; ``limit`` is already validated."""

    @abstractmethod
    def _daily_sales(self) -> DataFrame:
        """Read the stored daily sales summary."""


class WarehouseSource(SalesSource):
    """Query the star schema, which has only catalogued books and day-level purchase dates."""

    name = "warehouse"

    def __init__(self, warehouse: Warehouse | DatabaseWarehouse):
        self._warehouse = warehouse

    def purchase_totals(self) -> DataFrame:
        """Return each buyer's purchase count, total spend and last purchase."""
        return requests.purchase_totals(*self._star())

    def _top_books(self, limit: int) -> DataFrame:
        tables = self._warehouse.read_together(specs.FACT_BOOK_SALES, specs.DIM_BOOK)
        return requests.top_books(*tables, limit)

    def _purchases(self, user_id: int | None, limit: int) -> DataFrame:
        return requests.get_purchases_from_star(*self._star(), limit, user_id)

    def _daily_sales(self) -> DataFrame:
        return self._warehouse.read(specs.FACT_DAILY_SALES)

    def _star(self) -> list[DataFrame]:
        dimensions = (specs.DIM_USER, specs.DIM_BOOK, specs.DIM_DATE)
        return self._warehouse.read_together(specs.FACT_TRANSACTIONS, *dimensions)


class FileSource(SalesSource):
    """Query the processed datasets; a missing dataset raises ``NoDataAvailableError``."""

    name = "files"

    def __init__(self, spark: SparkSession, processed_root: str):
        self._spark = spark
        self._paths = processed_paths(processed_root)

    def _top_books(self, limit: int) -> DataFrame:
        return requests.top_books(self._read("book_sales"), None, limit)

    def _purchases(self, user_id: int | None, limit: int) -> DataFrame:
        return requests.get_recent_purchases(self._read("transactions"), limit, user_id)

    def _daily_sales(self) -> DataFrame:
        return self._read("daily_sales")

    def _read(self, dataset: str) -> DataFrame:
        try:
            return read_dataset(self._spark, self._paths[dataset])
        except FileNotFoundError as error:
            raise NoDataAvailableError(
                f"no warehouse, and no dataset at {error}"
            ) from error


def open_source(
    spark: SparkSession,
    warehouse: Warehouse | DatabaseWarehouse | None,
    processed_root: str,
) -> SalesSource:
    """Return a warehouse source if one is configured and reachable, otherwise a file source.

    Only connection failures trigger the fallback; empty results and query errors do not.
    """
    if warehouse is None:
        return FileSource(spark, processed_root)
    try:
        warehouse.connect()
    except WarehouseUnreachableError:
        return FileSource(spark, processed_root)
    return WarehouseSource(warehouse)
