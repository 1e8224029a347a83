"""Skew-tolerant joins and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a DataFrame that has just been aggregated by the join key.

    Adaptive query execution broadcasts a side that is small at runtime, and otherwise splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle. An aggregate's
    output is already partitioned by its key, which would silently disable skew join handling.
    Rebalancing that smaller side keeps both strategies available.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(aggregated.hint("rebalance"), keys, how)


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a match in ``keys``, using a null-safe semi join on all its columns."""
    return _filter_by_keys(rows, keys, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys``, using a null-safe anti join on all its columns."""
    return _filter_by_keys(rows, keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames by name, prepending ``label_col`` with each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*[f"_wanted_{name}" for name in keys.columns])
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
    ]
    return rows.join(renamed_keys, join_conditions, how)
