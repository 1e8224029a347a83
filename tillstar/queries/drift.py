"""Schema profiling queries, and schema drift detection for branch shop runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.shop_profiles import BaselineStore, write_reports
from tillstar.operators import profiles
from tillstar.plans import drift
from tillstar.queries.cleaning import CLEAN_TRANSACTIONS_SQL, CLEAN_USERS_SQL
from tillstar.queries.inputs import full_delivery, read_table
from tillstar.sources.scratch import new_scratch_path


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schema_snapshots")


def profile_sql(**datasets: str) -> str:
    """Build SQL that profiles the result of each named query."""
    return " UNION ALL ".join(f"""
SELECT '{dataset}' AS dataset, name,
  CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    ELSE lower(column_type) END AS type,
  null_count > 0 AS nullable, null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (line_no))) FROM ({query}))
  ON COLUMNS(*) INTO NAME name VALUE null_count)
JOIN (DESCRIBE {query}) ON name = column_name""" for dataset, query in datasets.items())


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and null count of each column in the three cleaned datasets."""
    cleaned = full_delivery(spark, data_dir).cleaned()
    return profiles.profile_datasets(
        {name: df.drop("line_no") for name, df in cleaned.items()}
    )


SCHEMA_PROFILE_SQL = profile_sql(
    users=CLEAN_USERS_SQL, books="FROM raw_books", transactions=CLEAN_TRANSACTIONS_SQL
)

_COMPARISON_SQL = """
seen AS (
  SELECT DISTINCT shop_id, dataset, run_date, name, type, coalesce(nullable, false) AS nullable,
    min(run_date) OVER (PARTITION BY shop_id, dataset) AS baseline_date
  FROM schema_snapshots),
baseline AS (SELECT * EXCLUDE (run_date) FROM seen WHERE run_date = baseline_date),
comparison AS (
  SELECT shop_id, dataset, run_date, baseline_date, name, expected.type AS from_type,
    seen.type AS to_type, expected.nullable AS from_nullable, seen.nullable AS to_nullable
  FROM (FROM baseline
    JOIN (SELECT DISTINCT shop_id, dataset, run_date FROM seen) USING (shop_id, dataset)) expected
  FULL JOIN seen USING (shop_id, dataset, run_date, baseline_date, name))"""


def profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each dataset's first profile as a JSON baseline that later profiles never overwrite."""
    snapshots = _read_snapshots(spark, data_dir)
    store = BaselineStore(spark, new_scratch_path(spark, "baselines"))
    store.offer(snapshots)
    store.offer(drift.get_latest_profiles(snapshots))
    return store.read()


PROFILE_STORE_SQL = f"""
WITH {_COMPARISON_SQL}
SELECT shop_id, dataset, baseline_date, name,
  CASE type WHEN 'Int64' THEN 'bigint' WHEN 'Float64' THEN 'double' WHEN 'String' THEN 'string'
    WHEN 'Utf8' THEN 'string' WHEN 'Date' THEN 'date'
    WHEN 'Datetime(time_unit=''us'', time_zone=None)' THEN 'timestamp_ntz' ELSE type END AS type,
  nullable
FROM baseline"""


def drift_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns added or removed since the baseline, per shop, dataset and run."""
    return drift.find_column_changes(_read_snapshots(spark, data_dir))


DRIFT_COLUMNS_SQL = f"""
WITH {_COMPARISON_SQL}
SELECT shop_id, dataset, run_date, name, if(from_type IS NULL, 'added', 'removed') AS change
FROM comparison WHERE from_type IS NULL OR to_type IS NULL"""


def drift_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose type differs from the baseline, per shop, dataset and run."""
    return drift.find_attribute_changes(_read_snapshots(spark, data_dir), "type")


DRIFT_TYPES_SQL = f"""
WITH {_COMPARISON_SQL}
SELECT shop_id, dataset, run_date, name, from_type, to_type
FROM comparison WHERE from_type <> to_type"""


def drift_nullability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose nullability differs from the baseline, per shop, dataset and run."""
    return drift.find_attribute_changes(_read_snapshots(spark, data_dir), "nullable")


DRIFT_NULLABILITY_SQL = f"""
WITH {_COMPARISON_SQL}
SELECT shop_id, dataset, run_date, name, from_nullable, to_nullable
FROM comparison WHERE from_nullable <> to_nullable"""


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON report for every run of every dataset, and list its status and change counts."""
    reports = write_reports(
        _read_snapshots(spark, data_dir), new_scratch_path(spark, "drift-reports")
    )
    return drift.count_changes(reports)


DRIFT_REPORT_SQL = f"""
WITH {_COMPARISON_SQL}
SELECT shop_id, dataset, run_date,
  CASE WHEN run_date = baseline_date THEN 'baseline_created'
    WHEN num_added + num_removed + num_type_changes + num_nullability_changes > 0
    THEN 'drift_detected' ELSE 'no_drift' END AS status,
  num_added, num_removed, num_type_changes, num_nullability_changes
FROM (SELECT shop_id, dataset, run_date, baseline_date,
    count(*) FILTER (from_type IS NULL) AS num_added,
    count(*) FILTER (to_type IS NULL) AS num_removed,
    count(*) FILTER (from_type <> to_type) AS num_type_changes,
    count(*) FILTER (from_nullable <> to_nullable) AS num_nullability_changes
  FROM comparison GROUP BY ALL)"""


def drift_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift alert content: the four change lists for each run with schema drift."""
    return profiles.format_drift_alerts(
        drift.reports(_read_snapshots(spark, data_dir)), drift.PROFILE_KEY
    )


DRIFT_HIGHLIGHTS_SQL = f"WITH {_COMPARISON_SQL}" + " UNION ALL ".join(
    f"""
SELECT shop_id, dataset, run_date, '{kind}' AS kind,
  coalesce(list({entry} ORDER BY name) FILTER ({condition}), []) AS changes
FROM comparison GROUP BY shop_id, dataset, run_date
HAVING bool_or(from_type IS DISTINCT FROM to_type OR from_nullable <> to_nullable)"""
    for kind, condition, entry in (
        ("added", "from_type IS NULL", "name"),
        ("removed", "to_type IS NULL", "name"),
        (
            "type_changes",
            "from_type <> to_type",
            "name || ': ' || from_type || ' -> ' || to_type",
        ),
        (
            "nullability_changes",
            "from_nullable <> to_nullable",
            "name || ': ' || from_nullable || ' -> ' || to_nullable",
        ),
    )
)


def drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each shop's run passes the schema drift check and may be loaded."""
    return drift.evaluate_drift_gate(drift.reports(_read_snapshots(spark, data_dir)))


DRIFT_GATE_SQL = f"""
SELECT shop_id, run_date, count(*) AS num_datasets,
  count(*) FILTER (status = 'baseline_created') AS num_new_baselines,
  count(*) FILTER (status = 'drift_detected') AS num_drifted, num_drifted = 0 AS load_allowed
FROM ({DRIFT_REPORT_SQL}) GROUP BY shop_id, run_date"""
