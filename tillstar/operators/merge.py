"""Keyed merges of a source into a target. Both hold one row per key; see ``dedupe.keep_last``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VERSION_COLUMN = "_source_version"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def require_columns(
    df: DataFrame, columns: Iterable[str], role: str = "source"
) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"the {role} lacks the columns {missing}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    add_columns: Sequence[str] = (),
    order: str | None = None,
) -> DataFrame:
    """Insert source rows with new keys and update rows with matching keys. Nothing is deleted.

    For matching keys, the source overwrites ``update_columns`` (by default, all its columns), even
    with null. Values in ``add_columns`` are added to the target values instead. Inserted rows get
    null for columns missing from the source, and columns missing from the target are ignored.

    Both sides are merged in a single range shuffle. This clusters the result by key, so the next
    merge of recent keys touches few files. If an integer ``order`` column is given, the source may
    contain duplicate keys: the same shuffle selects the row with the highest value.
    """
    if order and add_columns:
        raise ValueError(
            "columns can be added up only from a source with one row per key"
        )
    order_cols = [order] if order else []
    require_columns(source, [*keys, *(update_columns or ()), *add_columns, *order_cols])
    common_cols = [name for name in target.columns if name in source.columns]
    overwrite_cols = common_cols if update_columns is None else update_columns

    def merge_column(name: str) -> Column:
        if name in add_columns:
            return F.sum(name).cast(target.schema[name].dataType)
        target_version = F.lit(_LOWEST if name in overwrite_cols else _HIGHEST)
        return F.max_by(name, F.coalesce(_VERSION_COLUMN, target_version))

    version = F.coalesce(*order_cols, F.lit(0)).alias(_VERSION_COLUMN)
    combined = target.unionByName(
        source.select(*common_cols, version), allowMissingColumns=True
    )
    merge_exprs = [
        merge_column(name).alias(name) for name in target.columns if name not in keys
    ]
    grouped = combined.repartitionByRange(*keys).groupBy(*keys)
    return grouped.agg(F.max(_VERSION_COLUMN), *merge_exprs).select(*target.columns)


def new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return source rows whose key is not in the target, for an insert-only merge."""
    require_columns(source, keys)
    return source.join(target, list(keys), "left_anti").select(*source.columns)


def change_summary(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row counting inserted, updated, unchanged and target-only keys for an upsert."""
    require_columns(source, keys)
    row_struct = F.struct(*[name for name in target.columns if name in source.columns])
    old, new = F.col("old"), F.col("new")
    joined = target.select(*keys, row_struct.alias("old")).join(
        source.select(*keys, row_struct.alias("new")), list(keys), "full"
    )
    return joined.agg(
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(old != new).alias("updated"),
        F.count_if(old == new).alias("unchanged"),
        F.count_if(new.isNull()).alias("retained"),
    )
