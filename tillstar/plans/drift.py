"""Schema drift detection across the runs of all branch shops.

A snapshot row describes one column of a dataset in one shop's run. The baseline of a shop's dataset
is its earliest profile and is never updated, so a persistent change is reported in every later run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators import profiles

DATASET_KEY = ["shop_id", "dataset"]
PROFILE_KEY = [*DATASET_KEY, "run_date"]


def get_earliest_profiles(snapshots: DataFrame) -> DataFrame:
    """Return the earliest profile for each shop and dataset, deduplicated."""
    return _select_profiles_by_date(snapshots, F.min)


def get_latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Return the latest profile for each shop and dataset, deduplicated."""
    return _select_profiles_by_date(snapshots, F.max)


def _select_profiles_by_date(
    snapshots: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    run_dates = snapshots.groupBy(*DATASET_KEY).agg(
        agg_func("run_date").alias("run_date")
    )
    return snapshots.join(run_dates, PROFILE_KEY, "left_semi").distinct()


def compare_to_baselines(snapshots: DataFrame) -> DataFrame:
    """Run ``profiles.compare_profiles`` on each profile and its baseline, baselines included."""
    runs = snapshots.select(*PROFILE_KEY).distinct()
    baselines = runs.join(
        get_earliest_profiles(snapshots).drop("run_date"), DATASET_KEY
    )
    return profiles.compare_profiles(baselines, snapshots, PROFILE_KEY)


def find_column_changes(snapshots: DataFrame) -> DataFrame:
    """Find columns "added" or "removed" since the baseline. A rename is reported as both."""
    change_type = F.when(profiles.is_added(), "added").when(
        profiles.is_removed(), "removed"
    )
    changes = compare_to_baselines(snapshots).select(
        *PROFILE_KEY, "name", change_type.alias("change")
    )
    return changes.dropna(subset="change")


def find_attribute_changes(snapshots: DataFrame, attribute: str) -> DataFrame:
    """Find columns whose "type" or "nullable" differs from the baseline, with both values."""
    changed = compare_to_baselines(snapshots).filter(profiles.has_changed(attribute))
    return changed.select(*PROFILE_KEY, "name", f"from_{attribute}", f"to_{attribute}")


def reports(snapshots: DataFrame) -> DataFrame:
    """Build a drift report for every run of every dataset; see ``profiles.reports``."""
    first_runs = snapshots.groupBy(*DATASET_KEY).agg(
        F.min("run_date").alias("run_date")
    )
    comparison = compare_to_baselines(snapshots).join(
        first_runs.withColumn("is_first", F.lit(True)), PROFILE_KEY, "left"
    )
    return profiles.reports(comparison, PROFILE_KEY, F.col("is_first"))


def count_changes(drift_reports: DataFrame) -> DataFrame:
    """Return each report's status and the number of changes of each kind."""
    output_cols = (
        "num_added",
        "num_removed",
        "num_type_changes",
        "num_nullability_changes",
    )
    counts = [
        F.array_size(f"drift.{field}").cast("bigint").alias(output_col)
        for field, output_col in zip(profiles.CHANGE_LISTS, output_cols)
    ]
    return drift_reports.select(*PROFILE_KEY, "status", *counts)


def evaluate_drift_gate(drift_reports: DataFrame) -> DataFrame:
    """Determine whether each shop's run may load. Drift in any dataset blocks the entire load."""
    num_drifted = F.count_if(F.col("status") == profiles.DRIFT_DETECTED)
    return drift_reports.groupBy("shop_id", "run_date").agg(
        F.count("*").alias("num_datasets"),
        F.count_if(F.col("status") == profiles.BASELINE_CREATED).alias(
            "num_new_baselines"
        ),
        num_drifted.alias("num_drifted"),
        (num_drifted == 0).alias("load_allowed"),
    )
