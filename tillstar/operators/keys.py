"""Surrogate key generation and key changes that preserve referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_aggregated
from tillstar.operators.ordering import Order, with_row_number


def assign_serial_ids(
    df: DataFrame, order: Order, existing: DataFrame, column: str
) -> DataFrame:
    """Add consecutive ids in ``column``, starting after the existing maximum, or at 1 if none."""
    max_id = existing.agg(F.coalesce(F.max(column), F.lit(0))).scalar()
    return with_row_number(df, order, column).withColumn(column, F.col(column) + max_id)


def filter_safe_key_updates(updates: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the ``old_id`` to ``new_id`` updates that can be applied together without conflict.

    ``old_id`` must be unique in the input. An update is kept if its old id exists, and its new id
    neither exists nor is the target of another update.
    """
    unique_updates = (
        updates.groupBy("new_id")
        .agg(F.min("old_id").alias("old_id"), F.count("*").alias("claims"))
        .filter(F.col("claims") == 1)
    )
    unused = unique_updates.join(stored_keys.toDF("new_id"), "new_id", "left_anti")
    return unused.join(stored_keys.toDF("old_id"), "old_id", "left_semi").select(
        "old_id", "new_id"
    )


def remap_keys(df: DataFrame, column: str, updates: DataFrame) -> DataFrame:
    """Replace each ``column`` value matching an ``old_id`` in ``updates`` with its ``new_id``."""
    joined = join_aggregated(
        df, updates.withColumnRenamed("old_id", column), column, "left"
    )
    return joined.withColumn(column, F.coalesce("new_id", column)).select(*df.columns)


def classify_deletions(
    requests: DataFrame, stored_keys: DataFrame, child_keys: DataFrame
) -> DataFrame:
    """Classify each distinct key requested for deletion. All three inputs must have one column.

    Returns ``id``, ``num_children`` and ``outcome``: "not_found" if the key does not exist,
    "restricted" if child rows reference it, otherwise "deleted".
    """
    children = (
        child_keys.toDF("id").groupBy("id").agg(F.count("*").alias("num_children"))
    )
    stored = stored_keys.toDF("id").withColumn("stored", F.lit(True))
    joined = (
        requests.toDF("id")
        .distinct()
        .join(stored, "id", "left")
        .join(children, "id", "left")
    )
    outcome = (
        F.when(F.col("stored").isNull(), "not_found")
        .when(F.col("num_children") > 0, "restricted")
        .otherwise("deleted")
    )
    return joined.select(
        "id",
        F.zeroifnull("num_children").alias("num_children"),
        outcome.alias("outcome"),
    )
