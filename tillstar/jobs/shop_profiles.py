"""Schema baselines and drift reports for all branch shops, stored as JSON datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.operators import profiles
from tillstar.operators.joins import join_aggregated
from tillstar.plans import drift
from tillstar.sources.table import StoredTable

BASELINE_COLUMNS = "shop_id bigint, dataset string, baseline_date date, name string, type string, nullable boolean"


class BaselineStore:
    """Store the first schema profile per shop and dataset, using the shop's source type names."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = StoredTable(spark, location, "json")
        self._table.create(StructType.fromDDL(BASELINE_COLUMNS))

    def offer(self, snapshots: DataFrame) -> None:
        """Insert the earliest profile in ``snapshots`` for each dataset without a baseline."""
        candidates = drift.get_earliest_profiles(snapshots).withColumnRenamed(
            "run_date", "baseline_date"
        )
        existing_keys = self._table.read().select(*drift.DATASET_KEY).distinct()
        self._table.append(
            join_aggregated(candidates, existing_keys, drift.DATASET_KEY, "left_anti")
        ).publish()

    def read(self) -> DataFrame:
        """Return the baselines with type names normalized to Spark types."""
        return profiles.normalize_profiles(self._table.read())


def write_reports(snapshots: DataFrame, location: str) -> DataFrame:
    """Write one drift report per dataset and run as JSON Lines, and read them back."""
    table = StoredTable(snapshots.sparkSession, location, "json")
    table.replace(drift.reports(snapshots)).publish()
    return table.read()
