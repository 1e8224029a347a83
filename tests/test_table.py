"""Test stored tables, the scratch directory and the lookup store."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_rows
from tillstar.operators.pruning import build_key_filter
from tillstar.sources.lookup import LookupStore
from tillstar.sources.scratch import (
    CHECKPOINT_SETTING,
    keeping_only_the_last,
    materialize,
    materialized,
    new_scratch_path,
)
from tillstar.sources.table import StoredTable

SCHEMA = "id bigint, name string"


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "a table"))
    stored_table.replace(make_df(spark, SCHEMA, [(1, "a"), (2, "b")])).publish()
    return stored_table


def test_draft_is_invisible_until_published_and_readers_keep_snapshot(spark, table):
    snapshot = table.read()
    draft = table.upsert(make_df(spark, SCHEMA, [(2, "B"), (None, "c")]), ["id"])
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    draft.publish(note="kept")
    assert collect_sorted_rows(table.read()) == [(None, "c"), (1, "a"), (2, "B")]
    assert collect_sorted_rows(snapshot) == [(1, "a"), (2, "b")]
    assert StoredTable(spark, table.folder.path).properties() == {"note": "kept"}


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    failing_column = F.when(F.col("id") < 99, "x").otherwise(F.raise_error("disk full"))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(0, 100, 1, 4).withColumn("name", failing_column)
        ).publish()
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_discarded_draft_leaves_no_files(spark, table, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    table.append(make_df(spark, SCHEMA, [(3, "c")])).discard()
    assert set(tmp_path.rglob("*")) == paths_before


def test_second_concurrent_draft_fails_to_publish(spark, table):
    first, second = (
        table.append(make_df(spark, SCHEMA, [(key, "new")])) for key in (3, 4)
    )
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert table.read().count() == 3


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    table.replace(spark.range(0, 100, 1, 10).withColumn("name", F.lit("old"))).publish()
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(spark, SCHEMA, [(95, "new"), (500, "new")]), ["id"]).publish()
    (rewritten,) = files_before - set(table.read().inputFiles())
    assert collect_sorted_rows(table.read().groupBy("name").count()) == [
        ("new", 2),
        ("old", 99),
    ]

    unused = [Path(path.removeprefix("file:")) for path in table.unused_paths()]
    assert [path.name for path in unused if path.is_file()] == [Path(rewritten).name]
    assert len(unused) == 2


@pytest.mark.parametrize("is_new", [True, False])
def test_upsert_requires_order_column_to_deduplicate_keys(
    spark, table, tmp_path, is_new
):
    target = StoredTable(spark, str(tmp_path / "new")) if is_new else table
    source = make_df(
        spark, f"{SCHEMA}, line int", [(1, "x", 1), (1, None, 9), (2, "y", 3)], 2
    )
    with pytest.raises(ValueError, match="'id': 1.* is repeated"):
        target.upsert(source, ["id"])
    target.upsert(source, ["id"], order="line").publish()
    assert collect_sorted_rows(target.read().select("id", "name")) == [
        (1, None),
        (2, "y"),
    ]


def test_latest_version_is_found_after_each_publish(table):
    for version in range(2, 10):
        table.append(table.read().limit(0)).publish()
        assert table.version() == version


def test_key_filter_prunes_rows_between_distant_keys(spark):
    keys = make_df(spark, "id bigint", [(-5,), (9000,), (9002,), (None,)])
    df = spark.range(-100, 10_000).union(keys.filter("id IS NULL"))
    assert collect_sorted_rows(df.filter(build_key_filter(keys))) == [
        (None,),
        (-5,),
        (9000,),
        (9001,),
        (9002,),
    ]
    assert df.filter(build_key_filter(keys.limit(0))).isEmpty()


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="expected"):
        table.append(make_df(spark, "id int, name string", [(3, "c")]))


def test_create_preserves_existing_table_and_read_fails_on_missing_table(
    spark, table, tmp_path
):
    table.create(table.read().schema)
    assert table.read().count() == 2
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_scratch_data_is_written_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)
    with materialized(spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.parent.exists()


def test_scratch_cleanup_keeps_only_final_result_and_preexisting_data(spark):
    steps = [materialize(spark.range(3))]
    with keeping_only_the_last():
        with keeping_only_the_last():
            steps += [materialize(steps[0]), materialize(steps[0])]
        steps.append(materialize(steps[-1]))
    files = [Path(step.inputFiles()[0].removeprefix("file://")) for step in steps]
    assert [file.exists() for file in files] == [True, False, False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "rows")


def test_lookups_return_all_matches_without_full_scan(spark, tmp_path):
    row_count = 400_000
    df = spark.range(row_count).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS user_id",
        "timestampadd(MINUTE, id, timestamp_ntz'2024-01-01') AS time",
    )
    LookupStore(spark, str(tmp_path)).write(df, ["user_id"], "time")

    store = LookupStore(spark, str(tmp_path))
    results = {
        "user_id = 7": store.by_key("user_id", 7),
        "time >= '2024-02-29 23:00' AND time < '2024-03-01 01:00'": store.between(
            dt.datetime(2024, 2, 29, 23), dt.datetime(2024, 3, 1, 1)
        ),
    }
    for condition, result in results.items():
        assert (
            collect_sorted_rows(result)
            == collect_sorted_rows(df.filter(condition))
            != []
        )
        scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < row_count / 10
