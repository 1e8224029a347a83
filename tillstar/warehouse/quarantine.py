"""Load the valid rows of a delivery and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.constraints import FITS_COLUMN, cast_columns
from tillstar.operators.dedupe import deduplicate_non_null_keys
from tillstar.operators.joins import join_aggregated
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.table import StoredTable
from tillstar.warehouse.specs import TableSpec
from tillstar.warehouse.store import Warehouse


def load_with_quarantine(
    warehouse: Warehouse, sources: Mapping[TableSpec, DataFrame], quarantine_path: str
) -> dict[TableSpec, DataFrame]:
    """Upsert valid rows, parent tables first, and return the rejected rows for each table.

    Validation covers the latest record per key and every row with a null key. Rejected rows do not
    update the target. They are saved unmodified, with a ``reason`` column, to a table under
    ``quarantine_path`` that each delivery overwrites. The reasons, in order of precedence, are
    "does_not_fit", "missing_value", "negative", "<column>_conflict" and "no_parent".
    """

    def load_table(spec: TableSpec) -> DataFrame:
        checked_df = materialize(_with_rejection_reason(sources[spec], spec, warehouse))
        quarantine_table = StoredTable(
            warehouse.spark, f"{quarantine_path}/{spec.name}"
        )
        quarantine_table.replace(
            checked_df.filter(F.col("reason").isNotNull())
        ).publish()
        valid_df = cast_columns(
            checked_df.filter(F.col("reason").isNull()), spec.columns
        )
        warehouse.table(spec).upsert(valid_df, [spec.key]).publish()
        return quarantine_table.read()

    parent_rejects = map_concurrently(
        warehouse.spark, [spec for spec in sources if not spec.parents], load_table
    )
    return parent_rejects | map_concurrently(
        warehouse.spark, [spec for spec in sources if spec.parents], load_table
    )


def _with_rejection_reason(
    source_df: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> DataFrame:
    deduped_df = deduplicate_non_null_keys(source_df, spec.key, "line_no")
    df = cast_columns(
        deduped_df.withColumn("_as_delivered", F.struct("*")), spec.columns
    )
    checks: list[tuple[Column, str]] = [(~F.col(FITS_COLUMN), "does_not_fit")]
    checks += [(F.col(name).isNull(), "missing_value") for name in spec.required]
    checks += [
        (rule.is_broken(), "negative")
        for rule in spec.bounds
        if rule.column in df.columns
    ]

    for name in (name for name in spec.unique if name in df.columns):
        conflicts_df = _find_unique_conflicts(
            deduped_df, warehouse.read(spec), spec.key, name
        )
        df = join_aggregated(
            df, conflicts_df.withColumn(f"_contested_{name}", F.lit(True)), name, "left"
        )
        checks.append((F.col(f"_contested_{name}"), f"{name}_conflict"))
    for name, parent in spec.parents.items():
        parent_keys_df = warehouse.read(parent).select(
            F.col(parent.key).alias(f"_known_{name}")
        )
        df = df.join(parent_keys_df, F.col(name) == F.col(f"_known_{name}"), "left")
        checks.append((F.col(f"_known_{name}").isNull(), "no_parent"))

    reason = F.coalesce(*[F.when(is_violated, name) for is_violated, name in checks])
    return df.select("_as_delivered.*", reason.alias("reason"))


def _find_unique_conflicts(
    source_df: DataFrame, target_df: DataFrame, key: str, column: str
) -> DataFrame:
    """Return values of a unique column that map to multiple keys across source and target."""

    def select_value_key_pairs(df: DataFrame) -> DataFrame:
        return df.filter(F.col(column).isNotNull()).select(column, key)

    # Each null key counts as distinct from every other key, including other nulls.
    has_multiple_keys = (F.min(key) != F.max(key)) | (
        (F.count("*") > 1) & F.bool_or(F.isnull(key))
    )
    grouped = (
        select_value_key_pairs(source_df)
        .union(select_value_key_pairs(target_df))
        .groupBy(column)
    )
    return (
        grouped.agg(has_multiple_keys.alias("contested"))
        .filter("contested")
        .select(column)
    )
