"""Shared DataFrame helpers for the corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000

_STAGE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and read it back."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STAGE_SETTINGS}
    try:
        for name, value in _STAGE_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and broadcast it if within ``MAX_BROADCAST_ROWS``.

    Rows are assumed to hold only a few numeric columns. Larger inputs use a shuffle join, where
    adaptive query execution handles skewed keys.
    """
    return (
        F.broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


def most_frequent(counted: DataFrame, limit: int) -> DataFrame:
    """Filter by the lowest power-of-two ``count`` threshold that leaves at most ``limit`` rows."""
    bit_length = F.length(F.bin("count"))
    total_rows = 0
    for num_bits, num_rows in sorted(
        counted.groupBy(bit_length).count().collect(), reverse=True
    ):
        total_rows += num_rows
        if total_rows > limit:
            return counted.filter(bit_length > num_bits)
    return counted


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, value: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add fields of a struct as columns, evaluating the struct once."""
    struct_col = unique_column_name(df, "_fields")
    fields = {name: F.col(struct_col)[name] for name in field_names}
    return df.withColumn(struct_col, value).withColumns(fields).drop(struct_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal column."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_broadcast_lookup(
    df: DataFrame, name: str, lookup_df: DataFrame, func: Callable[[Column], Column]
) -> DataFrame:
    """Add a column computed from each row and the scalar value of ``lookup_df``.

    The value is sent once to every task, so its size must be bounded. Looking up words this way
    keeps each document in one row and avoids the explode and shuffle that a join would need.
    """
    lookup_col = unique_column_name(df, f"_{name}_table")
    result = let(F.col(lookup_col), func)
    return (
        df.withColumn(lookup_col, lookup_df.scalar())
        .withColumn(name, result)
        .drop(lookup_col)
    )


def build_bucket_array(buckets: DataFrame, size: int) -> DataFrame:
    """Build an array of ``size`` buckets for ``with_broadcast_lookup``.

    Each ``value`` is stored at index ``cell``; empty buckets are null.
    """
    bucket_ids = buckets.sparkSession.range(size).select(F.col("id").alias("cell"))
    sorted_buckets = F.sort_array(F.collect_list(F.struct("cell", "value")))
    return bucket_ids.join(buckets, "cell", "left").agg(
        sorted_buckets["value"].alias("cells")
    )


def get_bucket(buckets: Column, key: Column) -> Column:
    """Return the bucket value for a hash ``key`` in a ``build_bucket_array`` result."""
    return F.get(buckets, F.pmod(key, F.size(buckets)).cast("int"))


def build_hash_table(entries: DataFrame, size: int) -> DataFrame:
    """Build a bucket array for ``hash_lookup``, mapping each bigint hash ``key`` to a ``value``."""
    size = max(size, 1)
    bucket_entries = F.collect_list(F.struct("key", "value")).alias("value")
    buckets = build_bucket_array(
        entries.groupBy(F.pmod("key", F.lit(size)).alias("cell")).agg(bucket_entries),
        size,
    )
    return buckets.select(
        F.transform("cells", lambda bucket: F.map_from_entries(bucket)).alias("cells")
    )


def hash_lookup(table: Column, key: Column) -> Column:
    """Return the value for ``key`` in a ``build_hash_table`` result, or null if it is missing."""
    return F.try_element_at(get_bucket(table, key), key)
