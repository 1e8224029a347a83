"""Deduplication and uniqueness checks by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.names import column


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: str, count_as: str | None = None
) -> DataFrame:
    """Return the row with the highest ``order`` value for each key, treating null keys as equal.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    ``count_as`` names an optional extra column holding the number of input rows per key.
    """
    latest = [
        F.max_by(column(name), order).alias(name)
        for name in df.columns
        if name not in keys
    ]
    deduplicated = df.groupBy(*keys).agg(
        *latest, F.count("*").alias(count_as or "_count")
    )
    return deduplicated.select(
        *map(column, df.columns), *([count_as] if count_as else [])
    )


def deduplicate_non_null_keys(df: DataFrame, key: str, order: str) -> DataFrame:
    """Like ``deduplicate``, but keep every row with a null key. ``order`` must be unique."""
    keyed = df.withColumn("_unkeyed", F.when(F.col(key).isNull(), F.col(order)))
    return deduplicate(keyed, [key, "_unkeyed"], order).drop("_unkeyed")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` with an example key if any key is duplicated."""
    key_counts = df.groupBy(F.struct(*keys).alias("key")).count()
    if duplicate := key_counts.filter(F.col("count") > 1).first():
        raise ValueError(
            f"the key {duplicate.key.asDict()} is repeated; name a column to order by"
        )
