"""Schema profiling and schema drift detection.

A profile has one row per column of a dataset: ``name``, ``type`` and ``nullable``. ``nullable`` is
derived from the data, not the schema: it is true if the column currently contains a null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.names import column
from tillstar.operators.joins import union_all

BASELINE_CREATED = "baseline_created"
NO_DRIFT = "no_drift"
DRIFT_DETECTED = "drift_detected"
CHANGE_LISTS = (
    "added_columns",
    "removed_columns",
    "type_changes",
    "nullability_changes",
)

# Maps the type names written by the shops' own profiling tools to Spark type names.
SHOP_TYPE_NAMES = {
    "Int64": "bigint",
    "Float64": "double",
    "String": "string",
    "Utf8": "string",
    "Date": "date",
    "Datetime(time_unit='us', time_zone=None)": "timestamp_ntz",
}


def profile_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each named dataset in a single pass, adding ``dataset`` and ``null_count``."""
    null_counts = union_all(_count_nulls(name, df) for name, df in datasets.items())
    nullable = (F.col("null_count") > 0).alias("nullable")
    return null_counts.select("dataset", "name", "type", nullable, "null_count")


def _count_nulls(dataset_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(field.name).alias("name"),
            F.lit(field.dataType.simpleString()).alias("type"),
            F.count_if(column(field.name).isNull()).alias("null_count"),
        )
        for field in df.schema
    ]
    stats_df = df.agg(F.array(*column_stats).alias("columns"))
    return stats_df.select(F.lit(dataset_name).alias("dataset"), F.inline("columns"))


def normalize_profiles(profiles: DataFrame) -> DataFrame:
    """Map shop type names to Spark type names and default a null ``nullable`` to false."""
    return profiles.replace(SHOP_TYPE_NAMES, subset=["type"]).fillna(
        {"nullable": False}
    )


def compare_profiles(
    baseline: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match baseline and current profiles on ``keys`` and exact column name.

    Returns ``from_type``, ``from_nullable``, ``to_type`` and ``to_nullable``, which are null on the
    side missing the column. A single aggregation replaces a full outer join and also deduplicates.
    """

    def prefix_columns(profiles: DataFrame, prefix: str) -> DataFrame:
        nullable = F.coalesce("nullable", F.lit(False)).alias(f"{prefix}_nullable")
        return profiles.select(
            *keys, "name", F.col("type").alias(f"{prefix}_type"), nullable
        )

    combined = prefix_columns(baseline, "from").unionByName(
        prefix_columns(current, "to"), allowMissingColumns=True
    )
    attributes = ("from_type", "to_type", "from_nullable", "to_nullable")
    return combined.groupBy(*keys, "name").agg(
        *[F.max(attr).alias(attr) for attr in attributes]
    )


def is_added() -> Column:
    """Return a predicate for compared columns that exist only in the current profile."""
    return F.col("from_type").isNull()


def is_removed() -> Column:
    """Return a predicate for compared columns that exist only in the baseline."""
    return F.col("to_type").isNull()


def has_changed(attribute: str) -> Column:
    """Return a predicate for columns in both profiles whose "type" or "nullable" differs."""
    return F.col(f"from_{attribute}") != F.col(f"to_{attribute}")


def reports(
    comparison: DataFrame, keys: Sequence[str], is_baseline: Column
) -> DataFrame:
    """Build one drift report per compared profile, with a ``status`` and a ``drift`` struct.

    The struct contains ``drift_detected`` and the four ``CHANGE_LISTS``, sorted by column name.
    """

    def collect_sorted(condition: Column, entry: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, entry)))

    def collect_changes(attribute: str) -> Column:
        values = [
            F.col(f"{prefix}_{attribute}").alias(prefix) for prefix in ("from", "to")
        ]
        return collect_sorted(
            has_changed(attribute), F.struct(F.col("name").alias("column"), *values)
        )

    has_drift = (
        is_added() | is_removed() | has_changed("type") | has_changed("nullable")
    )
    summary = comparison.groupBy(*keys).agg(
        F.bool_or(is_baseline).alias("is_baseline"),
        F.bool_or(has_drift).alias("drift_detected"),
        collect_sorted(is_added(), F.col("name")).alias("added_columns"),
        collect_sorted(is_removed(), F.col("name")).alias("removed_columns"),
        collect_changes("type").alias("type_changes"),
        collect_changes("nullable").alias("nullability_changes"),
    )
    status = (
        F.when(F.col("is_baseline"), BASELINE_CREATED)
        .when(F.col("drift_detected"), DRIFT_DETECTED)
        .otherwise(NO_DRIFT)
    )
    drift = F.struct("drift_detected", *CHANGE_LISTS)
    return summary.select(*keys, status.alias("status"), drift.alias("drift"))


def format_drift_alerts(drift_reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format alert text as one row per drifted profile and ``kind``, listing its ``changes``."""

    def format_changes(changes_col: str) -> Column:
        return F.transform(
            changes_col,
            lambda change: F.format_string(
                "%s: %s -> %s", change["column"], change["from"], change["to"]
            ),
        )

    drifted = drift_reports.filter(F.col("status") == DRIFT_DETECTED).select(
        *keys,
        F.col("drift.added_columns").alias("added"),
        F.col("drift.removed_columns").alias("removed"),
        format_changes("drift.type_changes").alias("type_changes"),
        format_changes("drift.nullability_changes").alias("nullability_changes"),
    )
    return drifted.unpivot(list(keys), None, "kind", "changes")
