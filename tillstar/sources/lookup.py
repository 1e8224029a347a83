"""A Parquet layout that acts as an index for key and time range lookups.

Files can have only one sort order, so the store keeps one copy of the data per lookup column. Each
key copy is partitioned by hash bucket and sorted by the key; the time copy is partitioned by month
and sorted by time. Lookups use partition pruning and skip row groups using Parquet statistics.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tillstar.functions.calendar import timestamp_ntz_literal
from tillstar.session import map_concurrently
from tillstar.sources.files import Folder

_LAYOUT = "layout.json"
_SHELF = "shelf"
_DAY = "_day"


class LookupStore:
    """A write-once store that supports lookups by key or time range."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def write(
        self,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        num_buckets: int | None = None,
    ) -> None:
        """Write to an unused location, by default with one bucket per shuffle partition."""
        num_buckets = num_buckets or int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        # Spark pushes date filters down to Parquet, but not TIMESTAMP_NTZ filters.
        dated_df = df.withColumn(_DAY, F.to_date(time_col))
        partition_exprs = {key: _bucket(F.col(key), num_buckets) for key in keys} | {
            time_col: _year_month(F.col(time_col))
        }

        def write_copy(column: str) -> None:
            # Rebalance to spread a skewed key or month partition across multiple tasks.
            rebalanced = dated_df.withColumn(_SHELF, partition_exprs[column]).hint(
                "rebalance", _SHELF
            )
            writer = rebalanced.sortWithinPartitions(_SHELF, column).write.partitionBy(
                _SHELF
            )
            writer.parquet(self._folder.path_of(f"by_{column}"))

        map_concurrently(self._spark, partition_exprs, write_copy)
        layout = {
            "schema": dated_df.schema.jsonValue(),
            "time": time_col,
            "buckets": num_buckets,
        }
        self._folder.create_json(_LAYOUT, layout)

    def by_key(self, key: str, value: Any) -> DataFrame:
        """Return the rows where the ``key`` column equals ``value``."""
        lookup_value = F.lit(value).cast(self._schema[key].dataType)
        in_bucket = F.col(_SHELF) == _bucket(lookup_value, self._layout["buckets"])
        return self._search(key, in_bucket & (F.col(key) == lookup_value))

    def between(self, start: datetime.datetime, end: datetime.datetime) -> DataFrame:
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        time_col = self._layout["time"]
        start_ts = timestamp_ntz_literal(start)
        end_ts = timestamp_ntz_literal(end)
        in_months = F.col(_SHELF).between(_year_month(start_ts), _year_month(end_ts))
        in_days = F.col(_DAY).between(start.date(), end.date())
        return self._search(
            time_col,
            in_months
            & in_days
            & (F.col(time_col) >= start_ts)
            & (F.col(time_col) < end_ts),
        )

    @cached_property
    def _layout(self) -> dict[str, Any]:
        return self._folder.read_json(_LAYOUT)

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._layout["schema"])

    def _search(self, column: str, condition: Column) -> DataFrame:
        reader = self._spark.read.schema(self._schema.add(_SHELF, IntegerType()))
        return (
            reader.parquet(self._folder.path_of(f"by_{column}"))
            .filter(condition)
            .drop(_SHELF, _DAY)
        )


def _bucket(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def _year_month(timestamp: Column) -> Column:
    return F.year(timestamp) * 100 + F.month(timestamp)
