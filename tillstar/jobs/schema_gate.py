"""Schema gate stage: block the warehouse load if a cleaned dataset has schema drift.

The gate's folder contains ``baselines/<dataset>.schema.json``, written the first time a dataset is
seen and never overwritten, and ``reports/<dataset>.report.json``, written on every run. To accept a
schema change, edit or delete the baseline.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import SchemaDriftError
from tillstar.operators import profiles
from tillstar.operators.joins import union_all
from tillstar.sources.files import Folder
from tillstar.sources.literal import create_literal_df

_BASELINE_COLUMNS = "name string, type string, nullable boolean"


@dataclass(frozen=True)
class SchemaCheckResult:
    """Per-dataset drift reports as written to JSON, plus human-readable schema ``changes``."""

    reports: Mapping[str, Mapping[str, Any]]
    changes: Mapping[str, Sequence[str]]

    @property
    def status(self) -> str:
        """The most severe status across all datasets."""
        statuses = {report["status"] for report in self.reports.values()}
        severity_order = (profiles.DRIFT_DETECTED, profiles.BASELINE_CREATED)
        return next(
            (status for status in severity_order if status in statuses),
            profiles.NO_DRIFT,
        )

    @property
    def load_allowed(self) -> bool:
        """True if no dataset has schema drift."""
        return self.status != profiles.DRIFT_DETECTED

    def raise_on_drift(self) -> None:
        """Raise ``SchemaDriftError``, listing the changes, if drift was detected."""
        if not self.load_allowed:
            raise SchemaDriftError(self.changes)


def check_schemas(
    spark: SparkSession, datasets: Mapping[str, DataFrame], location: str
) -> SchemaCheckResult:
    """Profile the datasets, compare them with their stored baselines, and write the reports."""
    folder = Folder(spark, location)
    profile = profiles.profile_datasets(
        {name: df.drop("line_no") for name, df in datasets.items()}
    )
    columns = [row.asDict() for row in sorted(profile.drop("null_count").collect())]

    new_datasets = [name for name in datasets if not folder.has(_baseline_file(name))]
    for name in new_datasets:
        dataset_cols = (col for col in columns if col["dataset"] == name)
        baseline = [
            {key: col[key] for key in ("name", "type", "nullable")}
            for col in dataset_cols
        ]
        folder.create_json(_baseline_file(name), baseline)

    baselines = union_all(_read_baseline(folder, name) for name in datasets)
    current = create_literal_df(spark, columns, f"dataset string, {_BASELINE_COLUMNS}")
    comparison = profiles.compare_profiles(
        profiles.normalize_profiles(baselines), current, ["dataset"]
    )
    reports_df = profiles.reports(
        comparison, ["dataset"], F.col("dataset").isin(new_datasets)
    )

    reports = {
        row.dataset: {"status": row.status, "drift": row.drift.asDict(True)}
        for row in sorted(reports_df.collect())
    }
    for name, report in reports.items():
        folder.write_json(f"reports/{name}.report.json", report)
    has_drift = any(report["drift"]["drift_detected"] for report in reports.values())
    alerts = (
        sorted(profiles.format_drift_alerts(reports_df, ["dataset"]).collect())
        if has_drift
        else []
    )
    return SchemaCheckResult(
        reports, {f"{dataset}_{kind}": changes for dataset, kind, changes in alerts}
    )


def _baseline_file(dataset: str) -> str:
    return f"baselines/{dataset}.schema.json"


def _read_baseline(folder: Folder, dataset: str) -> DataFrame:
    path = folder.path_of(_baseline_file(dataset))
    baseline = folder.spark.read.json(
        path, _BASELINE_COLUMNS, multiLine=True, mode="FAILFAST"
    )
    return baseline.withColumn("dataset", F.lit(dataset))
