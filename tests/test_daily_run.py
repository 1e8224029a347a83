"""Tests for the daily run, serving layer and CLI. All people and data errors are synthetic."""

import dataclasses
import json
from pathlib import Path

import pytest

from tests.small_delivery import make_delivery
from tests.support import collect_sorted_rows
from tillstar import cli
from tillstar.errors import (
    NoDataAvailableError,
    ConstraintViolationError,
    SchemaDriftError,
    MalformedDeliveryError,
)
from tillstar.jobs import transform
from tillstar.jobs.alerts import Alert
from tillstar.jobs.daily import DailyRun
from tillstar.jobs.serving import open_source
from tillstar.queries.jobs import daily_run_alerts
from tillstar.warehouse import specs
from tillstar.warehouse.store import Warehouse

FILES = {
    "users": (
        "email,id,name,signup_date,social_security_number,location\n"
        "ann@shop.example,1,Ann,2024-13-45,900-00-0001,Town\n"
        "no-at-sign,2,Bo,2023-01-01,unknown,\n"
    ),
    "books": (
        "book_id,title,author,category,base_price,isbn,publication_year,pages,publisher\n"
        '101,"One, ""two""\nthree",A,Crime,10,001,2000,100,P\n'
    ),
    "transactions": (
        "transaction_id,user_id,book_id,amount,timestamp\n"
        "1,USER_1,101.0,10.0,2024-01-01 10:00:00\n"
        "2,USER_2,101.0,7.0,2024-01-02 11:00:00\n"
        "3,USER_1,101.0,2.5,\n"
    ),
}


class SimulatedCrash(BaseException):
    pass


def write_input_files(base_dir, **overrides):
    (base_dir / "input").mkdir(exist_ok=True)
    for name, text in (FILES | overrides).items():
        (base_dir / "input" / f"{name}.csv").write_text(text)


def read_tables(warehouse):
    return {
        spec.name: collect_sorted_rows(warehouse.read(spec))
        for spec in specs.ALL_TABLES
    }


def make_daily_run(spark, base_dir):
    write_input_files(base_dir)
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    return DailyRun(
        str(base_dir / "input"),
        str(base_dir / "processed"),
        warehouse,
        retry_delay_seconds=0,
    )


@pytest.fixture
def run(spark, tmp_path):
    return make_daily_run(spark, tmp_path)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    run = make_daily_run(spark, tmp_path_factory.mktemp("finished"))
    assert run.run().error is None
    return run


def test_rerun_is_idempotent_and_reports_audit(finished):
    tables_before = read_tables(finished.warehouse)
    alerts = []
    report = dataclasses.replace(finished, alert=alerts.append).run()
    assert (report.gate_status, report.resumed_stages, report.error) == (
        "no_drift",
        [],
        None,
    )
    assert read_tables(finished.warehouse) == tables_before
    assert list(report.audit.values()) == [1, 1, 2, 2, 1, 7, False]
    counts = dict(zip(report.audit, [["1"], ["1"], ["2"], ["2"], ["1"], ["7"]]))
    assert alerts == [Alert("Data Load Complete", counts)]


def test_compressed_delivery_round_trips(spark, tmp_path):
    expected = make_delivery(spark)
    root = transform.export_delivery(
        expected, str(tmp_path), files=2, compression="gzip"
    )
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".gz"}
    actual = transform.read_delivery(spark, root)
    for name in transform.INPUT_TYPES:
        assert collect_sorted_rows(actual.raw(name)) == collect_sorted_rows(
            expected.raw(name)
        )


def test_warehouse_uses_zstd_and_processed_datasets_use_snappy(finished):
    def get_codecs(root):
        return {path.suffixes[-2] for path in Path(root).rglob("part-*.parquet")}

    assert get_codecs(finished.warehouse.location) == {".zstd"}
    assert get_codecs(finished.processed_root) == {".snappy"}


def test_unreachable_alert_receiver_does_not_fail_run(finished):
    def raise_connection_error(alert):
        raise ConnectionError(alert.title)

    assert (
        dataclasses.replace(finished, alert=raise_connection_error).run().error is None
    )


def alerts_by_run(spark, data_dir):
    alerts = {1: {}, 2: {}, 3: {}}
    for run_no, title, level, field, entries in daily_run_alerts(
        spark, data_dir
    ).collect():
        alerts[run_no].setdefault((title, level), {})[field] = entries
    return alerts.values()


def test_sends_alerts_for_success_failure_and_schema_drift(spark, sample_shop):
    success_alerts, failure_alerts, drift_alerts = alerts_by_run(spark, sample_shop)
    assert list(success_alerts) == [("Data Load Complete", "info")]
    assert failure_alerts == {("Task Failure", "info"): {"task_id": ["transform_data"]}}

    changes = drift_alerts.pop(("Schema Drift Detected", "warn"))
    assert len(changes) == 3 * 4
    assert (changes["users_added"], changes["users_removed"]) == ([], ["location"])
    assert changes["books_type_changes"] == ["pages: bigint -> double"]
    assert changes["transactions_added"] == ["channel"]
    assert "title: false -> true" in changes["books_nullability_changes"]
    assert drift_alerts == {
        ("Schema Drift Detected - Blocking Load", "error"): {
            "stage": ["validate_schema"]
        },
        ("Task Failure", "info"): {"task_id": ["validate_schema"]},
    }


def test_empty_run_sends_zero_data_alert(spark, empty_shop):
    success_alerts, *_ = alerts_by_run(spark, empty_shop)
    assert success_alerts.pop(("Zero Data Loaded", "info")) == {"total_rows": ["0"]}
    assert [list(fields.values()) for fields in success_alerts.values()] == [
        [["0"]] * 6
    ]


def test_schema_drift_overwrites_processed_datasets_but_skips_load(
    spark, run, tmp_path
):
    run.run()
    tables_before = read_tables(run.warehouse)
    write_input_files(
        tmp_path,
        transactions="channel," + FILES["transactions"].replace("\n", "\nweb,", 3),
    )

    report = run.run()
    assert (report.failed_stage, report.gate_status) == (
        "schema_gate",
        "drift_detected",
    )
    assert isinstance(report.error, SchemaDriftError)
    assert set(report.table_statuses.values()) == {"skipped"}
    assert read_tables(run.warehouse) == tables_before
    processed = transform.read_processed(
        spark, transform.processed_paths(run.processed_root)
    )
    assert collect_sorted_rows(processed.transactions.select("channel")) == [
        ("web",),
        ("web",),
    ]

    (tmp_path / "processed/schema/baselines/transactions.schema.json").unlink()
    rerun_report = run.run()
    assert (rerun_report.resumed_stages, rerun_report.error) == (["transform"], None)


@pytest.mark.parametrize(
    ("name", "good", "bad", "message"),
    [
        ("users", "2023-01-01", "2023-02-30", "1 in signup_date, first in record 2"),
        ("transactions", "USER_2", "GUEST", "1 in user_id"),
        ("transactions", "7.0", "seven", "needs a column amount"),
        ("users", "email,", "mail,", "needs a column email"),
    ],
)
def test_malformed_delivery_writes_no_output(run, tmp_path, name, good, bad, message):
    write_input_files(tmp_path, **{name: FILES[name].replace(good, bad)})
    report = run.run()
    assert (report.failed_stage, report.gate_status) == ("transform", None)
    assert isinstance(report.error, MalformedDeliveryError) and message in str(
        report.error
    )
    assert not list(tmp_path.rglob("*.parquet"))


def test_missing_input_error_includes_filename(run, tmp_path):
    (tmp_path / "input/books.csv").unlink()
    error = run.run().error
    assert isinstance(error, FileNotFoundError) and "books.csv" in str(error)


@pytest.mark.parametrize(
    "stop_at", [specs.USERS, specs.FACT_TRANSACTIONS], ids=lambda spec: spec.name
)
def test_crashed_run_resumes_at_load_stage(run, finished, stop_at):
    def simulate_crash(spec):
        if spec is stop_at:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        dataclasses.replace(run, before_publish=simulate_crash).run()
    assert run.warehouse.read(stop_at).isEmpty()

    report = run.run()
    assert (report.resumed_stages, report.gate_status) == (
        ["transform", "schema_gate"],
        "baseline_created",
    )
    assert read_tables(run.warehouse) == read_tables(finished.warehouse)


def crash_before_publish(run, stop_at):
    def simulate_crash(spec):
        if spec is stop_at:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        dataclasses.replace(run, before_publish=simulate_crash).run()


def test_restart_writes_each_table_only_once(run, finished):
    crash_before_publish(run, specs.TRANSACTIONS)
    crash_before_publish(run, specs.FACT_TRANSACTIONS)
    assert run.run().error is None
    assert len(list(Path(run.warehouse.location).glob("*/*/data-*"))) == len(
        specs.ALL_TABLES
    )
    assert all(map(run.warehouse.is_checked, specs.OPERATIONAL_TABLES))
    assert read_tables(run.warehouse) == read_tables(finished.warehouse)


def test_restart_invalidates_staged_data_when_files_parents_or_datasets_change(
    spark, run
):
    users, _, transactions = map(run.warehouse.table, specs.OPERATIONAL_TABLES)
    crash_before_publish(run, specs.TRANSACTIONS)
    next(Path(run.warehouse.location).glob("oltp/transactions/data-*/part-*")).unlink()
    crash_before_publish(run, specs.TRANSACTIONS)
    assert len(transactions.unused_paths()) == 2

    users.replace(users.read().limit(0)).publish()
    crash_before_publish(run, specs.TRANSACTIONS)
    assert (len(transactions.unused_paths()), users.read().count()) == (3, 1)

    transform.write_processed(make_delivery(spark), run.processed_root)
    assert run.run().error is None
    assert collect_sorted_rows(
        transactions.read().select("transaction_id", "amount")
    ) == [(1, 12), (2, 20)]


def test_restart_still_rejects_null_key(run, tmp_path):
    duplicate_and_null_key_rows = "3,USER_1,101.0,4.0,\n,USER_1,101.0,1.0,\n"
    write_input_files(
        tmp_path, transactions=FILES["transactions"] + duplicate_and_null_key_rows
    )
    crash_before_publish(run, specs.BOOKS)
    assert "not_null(transaction_id) in 1 rows" in str(run.run().error)
    assert run.warehouse.read(specs.TRANSACTIONS).isEmpty()


@pytest.mark.parametrize(("failures", "failed_stage"), [(2, None), (3, "load")])
def test_failing_stage_is_attempted_up_to_three_times(run, failures, failed_stage):
    attempts, alerts = [], []

    def simulate_transient_failure(spec):
        if spec is specs.BOOKS:
            attempts.append(spec)
            if len(attempts) <= failures:
                raise OSError("storage hiccup")

    report = dataclasses.replace(
        run, before_publish=simulate_transient_failure, alert=alerts.append
    ).run()
    assert (report.failed_stage, len(attempts)) == (failed_stage, 3)
    assert [alert.fields.get("task_id") for alert in alerts] == [
        failed_stage and ["load_data"]
    ]


def test_constraint_violation_is_not_retried(run, tmp_path):
    write_input_files(
        tmp_path, transactions=FILES["transactions"].replace("101.0", "999.0")
    )
    published = []
    report = dataclasses.replace(run, before_publish=published.append).run()
    assert (
        isinstance(report.error, ConstraintViolationError)
        and report.failed_stage == "load"
    )
    assert (report.table_statuses["oltp.transactions"], published) == (
        "rejected",
        [specs.USERS, specs.BOOKS],
    )


def test_falls_back_to_processed_data_only_when_warehouse_is_unreachable(
    spark, finished, tmp_path
):
    missing_warehouse = Warehouse(spark, str(tmp_path / "absent"))
    assert (
        open_source(spark, missing_warehouse, finished.processed_root)
        .top_books()
        .count()
        == 1
    )
    with pytest.raises(NoDataAvailableError):
        open_source(spark, missing_warehouse, str(tmp_path)).top_books()

    empty_warehouse = Warehouse(spark, str(tmp_path / "empty")).create()
    assert (
        open_source(spark, empty_warehouse, finished.processed_root)
        .top_books()
        .isEmpty()
    )
    partial_warehouse = Warehouse(spark, str(tmp_path / "partial"))
    partial_warehouse.table(specs.USERS).create(specs.USERS.schema)
    with pytest.raises(FileNotFoundError):
        open_source(spark, partial_warehouse, finished.processed_root).top_books()


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        exit_code = cli.main(args, spark)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_cli_distinguishes_bad_requests_from_missing_data(finished, command, tmp_path):
    path_args = (
        "--processed",
        finished.processed_root,
        "--warehouse",
        finished.warehouse.location,
    )
    assert command("sales", "2030-01-01", *path_args) == (0, [])
    assert [row["date"] for row in command("trend", "2030-01-01", *path_args)[1]] == [
        "2024-01-02",
        "2024-01-01",
    ]
    assert command("top-books", "--limit", "0", *path_args) == (
        cli.EXIT_BAD_REQUEST,
        [],
    )
    assert command("top-books", "--processed", str(tmp_path)) == (cli.EXIT_NO_DATA, [])


def test_cli_restore_and_query_write_output_without_overwriting(
    spark, odd_shop, command, tmp_path
):
    restore_args = (
        "restore",
        "--data",
        odd_shop,
        "--warehouse",
        str(tmp_path / "warehouse"),
    )
    exit_code, tables = command(*restore_args)
    assert (exit_code, sorted(table["row_count"] for table in tables)) == (
        0,
        [0] * 6 + [24, 27, 600],
    )

    query_args = (
        "query",
        "fill_timestamps",
        "--data",
        odd_shop,
        "--output",
        str(tmp_path / "times"),
    )
    assert command(*query_args) == (0, [])
    assert spark.read.parquet(query_args[-1]).count() == 700
    assert command(*restore_args) == command(*query_args) == (cli.EXIT_BAD_REQUEST, [])
