import json

import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from tillstar.errors import SchemaDriftError
from tillstar.jobs.schema_gate import check_schemas


@pytest.fixture
def people(spark):
    return make_df(
        spark, "line_no bigint, name string, id int", [(1, None, 1), (2, "Bo", 2)]
    )


def test_first_run_creates_baseline_and_column_order_is_ignored(
    spark, people, tmp_path
):
    assert (
        check_schemas(spark, {"people": people}, str(tmp_path)).status
        == "baseline_created"
    )
    assert json.loads((tmp_path / "baselines/people.schema.json").read_text()) == [
        {"name": "id", "type": "int", "nullable": False},
        {"name": "name", "type": "string", "nullable": True},
    ]
    second_result = check_schemas(
        spark,
        {"people": people.select("id", "name"), "new": people.limit(0)},
        str(tmp_path),
    )
    statuses = {
        name: report["status"] for name, report in second_result.reports.items()
    }
    assert statuses == {"people": "no_drift", "new": "baseline_created"}
    second_result.raise_on_drift()


def test_all_drift_types_are_reported_and_block_load(spark, people, tmp_path):
    check_schemas(spark, {"people": people.withColumn("age", F.lit(1))}, str(tmp_path))
    baseline = (tmp_path / "baselines/people.schema.json").read_bytes()

    drifted_df = people.dropna().select(
        F.col("id").cast("bigint"), "name", F.lit(1).alias("Age")
    )
    result = check_schemas(spark, {"people": drifted_df}, str(tmp_path))
    assert json.loads((tmp_path / "reports/people.report.json").read_text()) == {
        "status": "drift_detected",
        "drift": {
            "drift_detected": True,
            "added_columns": ["Age"],
            "removed_columns": ["age"],
            "type_changes": [{"column": "id", "from": "int", "to": "bigint"}],
            "nullability_changes": [{"column": "name", "from": True, "to": False}],
        },
    }
    assert (tmp_path / "baselines/people.schema.json").read_bytes() == baseline
    with pytest.raises(SchemaDriftError, match="people_added"):
        result.raise_on_drift()


def test_manually_edited_baseline_accepts_type_aliases(spark, people, tmp_path):
    check_schemas(spark, {"people": people}, str(tmp_path))
    baseline = [
        {"name": "id", "type": "Int64"},
        {"name": "name", "type": "Utf8", "nullable": True},
    ]
    (tmp_path / "baselines/people.schema.json").write_text(json.dumps(baseline))
    widened_df = people.withColumn("id", F.col("id").cast("bigint"))
    assert (
        check_schemas(spark, {"people": widened_df}, str(tmp_path)).status == "no_drift"
    )
