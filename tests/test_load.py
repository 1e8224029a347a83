"""Tests for loading the OLTP and OLAP warehouse tables. The invalid records are synthetic."""

import contextlib
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.made_up_shop import KEY_REQUESTS_SCHEMA
from tests.small_delivery import BOOKS, SALES, USERS, make_delivery, processed
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    collect_sorted_rows,
    sql_rows,
)
from tillstar.errors import ConstraintViolationError
from tillstar.jobs.serving import WarehouseSource
from tillstar.plans.star import dim_date
from tillstar.plans.summaries import daily_book_sales
from tillstar.queries import jobs, merges
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Draft, StoredTable
from tillstar.warehouse import changes, referential, rules, specs
from tillstar.warehouse.load import (
    build_analytic,
    load_warehouse,
    get_operational_sources,
    refresh_star,
)
from tillstar.warehouse.quarantine import load_with_quarantine
from tillstar.warehouse.store import Warehouse

NEW_USER = (0, "Di", "di@shop.example", None, None, "Town")
TIME = "2025-01-01 10:00:00"
VIOLATION_CASES = {
    "user without id": (
        specs.USERS,
        "not_null(id)",
        {"users": [*USERS, (None, *NEW_USER[1:])]},
    ),
    "huge year": (
        specs.BOOKS,
        "types",
        {"books": [(101, "T", None, None, 1.0, "1", 2**31, 1, None)]},
    ),
    "negative pages": (
        specs.BOOKS,
        "range(pages)",
        {"books": [(7, "T", None, None, 1.0, "1", 1, -1, None)]},
    ),
    "stored isbn": (specs.BOOKS, "unique(isbn)", {"books": [(7, *BOOKS[0][1:])]}),
    "unknown book": (
        specs.TRANSACTIONS,
        "parent(book_id)",
        {"sales": [(9, "1", "999", 1.0, TIME)]},
    ),
    "no time": (
        specs.TRANSACTIONS,
        "not_null(timestamp)",
        {"sales": [(9, "1", "101", 1.0, None)]},
    ),
    "superseded undated sale": (
        specs.DIM_DATE,
        "not_null(date)",
        {"sales": [(1, "1", "101", 1.0, None), *SALES]},
    ),
}


def read_tables(warehouse, table_specs=specs.ALL_TABLES):
    return {
        spec.name: collect_sorted_rows(warehouse.read(spec)) for spec in table_specs
    }


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    initial_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    load_warehouse(initial_warehouse, processed(spark)).raise_if_rejected()
    return initial_warehouse


@pytest.fixture
def warehouse(spark, first_load, tmp_path):
    """Return a copy of the warehouse after its initial load."""
    warehouse_copy = Warehouse(spark, str(tmp_path / "warehouse"))
    return changes.restore(
        warehouse_copy, {spec: first_load.read(spec) for spec in specs.ALL_TABLES}
    )


def test_tables_match_declared_schemas(first_load):
    for spec in specs.ALL_TABLES:
        assert first_load.read(spec).dtypes == list(spec.columns.items())


def test_empty_and_updated_tables_are_queryable_with_sql(spark, warehouse, tmp_path):
    spending_sql = """SELECT name, sum(amount) FROM shop_oltp.transactions
                  JOIN shop_olap.dim_user USING (user_id) GROUP BY name"""
    Warehouse(spark, str(tmp_path / "new")).create().register_views("shop_")
    assert (
        spark.sql("SHOW TABLES IN shop_olap").count(),
        collect_sorted_rows(spark.sql(spending_sql)),
    ) == (6, [])

    late_sale_df = make_delivery(spark, sales=[(9, "1", "101", 1.0, TIME)]).transactions
    changes.insert_new(warehouse, specs.TRANSACTIONS, late_sale_df)
    warehouse.register_views("shop_")
    assert collect_sorted_rows(spark.sql(spending_sql)) == [
        ("Ann", Decimal(1)),
        ("Bo", Decimal(32)),
    ]


def test_load_preserves_history_and_overwrites_star_schema(spark, warehouse):
    superseded_invalid_book = (101, None, None, None, -1.0, "002", 2**40, -1, None)
    next_batch = processed(
        spark,
        users=[NEW_USER],
        books=[superseded_invalid_book, BOOKS[1]],
        sales=[(3, "0", "101", 1.0, TIME)],
    )
    assert set(load_warehouse(warehouse, next_batch).statuses().values()) == {"loaded"}
    assert [len(rows) for rows in read_tables(warehouse).values()] == [
        3,
        2,
        3,
        1,
        1,
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("fault", VIOLATION_CASES)
def test_load_stops_at_first_invalid_table_and_rolls_it_back(spark, warehouse, fault):
    rejected_spec, rule, records = VIOLATION_CASES[fault]
    position = specs.ALL_TABLES.index(rejected_spec)
    unchanged_specs = specs.ALL_TABLES[position:]
    files_before = [
        sorted(warehouse.read(spec).inputFiles()) for spec in unchanged_specs
    ]

    result = load_warehouse(warehouse, processed(spark, **records))
    expected = ["loaded"] * position + ["rejected"] + ["skipped"] * (8 - position)
    assert list(result.statuses().values()) == expected
    assert [
        sorted(warehouse.read(spec).inputFiles()) for spec in unchanged_specs
    ] == files_before
    assert not [
        path
        for spec in unchanged_specs
        for path in warehouse.table(spec).unused_paths()
    ]
    with pytest.raises(ConstraintViolationError) as exc_info:
        result.raise_if_rejected()
    assert rejected_spec.name in str(exc_info.value) and rule in str(exc_info.value)


def test_failed_operational_load_does_not_build_star_schema(spark, warehouse):
    def fail_on_transactions(spec):
        if spec is specs.TRANSACTIONS:
            raise OSError("storage hiccup")

    with pytest.raises(OSError, match="hiccup"):
        load_warehouse(warehouse, processed(spark), fail_on_transactions)
    assert warehouse.table(specs.TRANSACTIONS).unused_paths()
    assert not [
        path
        for spec in specs.ANALYTIC_TABLES
        for path in warehouse.table(spec).unused_paths()
    ]


@pytest.mark.parametrize(
    "sales", [[], [(None, "1", "101", 1.0, None), *SALES, *SALES]], ids=["empty", "odd"]
)
def test_date_dimension_is_built_without_rescanning_sales(spark, sales):
    cleaned = processed(spark, sales=sales)
    materialized = cleaned._replace(daily_sales=materialize(cleaned.daily_sales))
    dates_df = build_analytic(materialized, lambda spec, df: df)[specs.DIM_DATE]
    assert set(dates_df.inputFiles()) == set(materialized.daily_sales.inputFiles())
    assert collect_sorted_rows(dates_df) == collect_sorted_rows(
        dim_date(materialized.transactions)
    )


def test_only_anomalous_keys_are_deduplicated_before_merge(spark):
    prices = [(1, 1.0), (1, 2.0), (2, 1e12), (2, 3.0), (3, 4.0), (3, 1e12), (None, 5.0)]
    prices += [(None, 5.0), *[(4, 6.0)] * rules.MANY_VERSIONS, (4, 7.0)]
    rows = [(line_no, *price) for line_no, price in enumerate(prices)]
    books_df = make_df(
        spark, "line_no bigint, book_id bigint, base_price double", rows, partitions=3
    )

    regular_rows, anomalous_rows = (
        collect_sorted_rows(df.select("book_id", "base_price", "fits"))
        for df in rules.split_by_key_anomaly(books_df, specs.BOOKS)
    )
    assert regular_rows == [(1, 1, True), (1, 2, True)]
    assert anomalous_rows == [
        *[(None, 5, True)] * 2,
        (2, 3, True),
        (3, None, False),
        (4, 7, True),
    ]


def test_loads_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, warehouse, tmp_path
):
    books = [
        (7, "Good", None, None, 1.0, "7", 1, 1, None),
        (101, "Dear", None, None, 1e12, None, 1, 1, None),
    ]
    books += [(8, "Copy", *BOOKS[0][2:])]
    sales = [
        (sale, "USER_1", str(book), 1.0, TIME)
        for sale, book in ((10, 7), (11, 8), (12, 101))
    ]
    sources = get_operational_sources(make_delivery(spark, books=books, sales=sales))

    quarantined = load_with_quarantine(warehouse, sources, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantined[specs.BOOKS]) == [
        (2, *books[1], "does_not_fit"),
        (3, *books[2], "isbn_conflict"),
    ]
    quarantined_sales_df = quarantined[specs.TRANSACTIONS].select(
        "transaction_id", "reason"
    )
    assert collect_sorted_rows(quarantined_sales_df) == [(11, "no_parent")]
    assert collect_sorted_rows(warehouse.read(specs.BOOKS).select("book_id", "title"))[
        :2
    ] == [
        (7, "Good"),
        (101, "One"),
    ]
    assert [
        row[0] for row in collect_sorted_rows(warehouse.read(specs.TRANSACTIONS))
    ] == [1, 2, 10, 12]


def test_only_omitted_columns_get_defaults(spark, warehouse):
    load_time = dt.datetime(2025, 3, 9, 2, 30)
    source_df = make_df(
        spark, "line_no int, user_id bigint, book_id bigint", [(9, 1, 101), (4, 2, 102)]
    )
    changes.append_with_defaults(warehouse, specs.TRANSACTIONS, source_df, load_time)
    null_timestamp_df = source_df.limit(1).withColumn(
        "timestamp", F.lit(None).cast("timestamp_ntz")
    )
    changes.append_with_defaults(
        warehouse, specs.TRANSACTIONS, null_timestamp_df, load_time
    )
    assert collect_sorted_rows(warehouse.read(specs.TRANSACTIONS))[2:] == [
        (3, 2, 102, None, load_time),
        (4, 1, 101, None, load_time),
        (5, 1, 101, None, None),
    ]


def test_surrogate_key_assignment_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_df(spark, "id bigint, key bigint", [(50, 1)])).publish()
    for _ in range(2):
        changes.assign_surrogate_keys(
            table,
            make_df(spark, "id bigint", [(60,), (None,), (50,), (7,), (7,)]),
            "id",
            "key",
        )
        assert collect_sorted_rows(table.read()) == [(7, 2), (50, 1), (60, 3)]


def test_correction_moves_sale_between_summary_rows(spark, warehouse, tmp_path):
    summary = StoredTable(spark, str(tmp_path / "summary"))
    changes.initialize_summary(warehouse, summary)
    corrected_sale = (2, "USER_1", "101", 3.0, "2024-12-30 23:00:00")
    correction_df = make_delivery(spark, sales=[corrected_sale]).transactions
    for _ in range(2):
        changes.upsert_with_summary(warehouse, summary, correction_df)
        assert collect_sorted_rows(changes.read_summary(summary)) == [
            (dt.date(2024, 12, 30), 101, 15, 2, 2)
        ]
    recomputed_df = daily_book_sales(warehouse.read(specs.TRANSACTIONS))
    assert collect_sorted_rows(changes.read_summary(summary)) == collect_sorted_rows(
        recomputed_df
    )


def test_id_updates_and_deletes_apply_to_parent_tables(spark, warehouse):
    rows = [
        (1, "rekey", 2, 20, 101, 102),
        (2, "rekey", None, None, 102, 5),
        (3, "delete", 1, None, 5, None),
    ]
    requests_df = make_df(spark, KEY_REQUESTS_SCHEMA, rows)
    referential.cascade_id_updates(warehouse, requests_df)
    outcomes_df = referential.delete_unreferenced(warehouse, requests_df)
    assert collect_sorted_rows(outcomes_df) == [
        ("book", 5, 1, "restricted"),
        ("user", 1, 0, "deleted"),
    ]
    users, books, sales = read_tables(warehouse, specs.OPERATIONAL_TABLES).values()
    assert ([row[0] for row in users], [row[0] for row in books]) == ([20], [5, 101])
    assert [row[:3] for row in sales] == [(1, 20, 101), (2, 20, 5)]


class SimulatedCrash(BaseException):
    pass


@pytest.mark.parametrize("publishes_done", range(1, 5))
def test_interrupted_id_update_resumes_without_revalidation(
    spark, warehouse, monkeypatch, publishes_done
):
    chained_updates = [(1, "rekey", 2, 20, 102, 5), (2, "rekey", 20, 30, 101, 102)]
    requests_df = make_df(spark, KEY_REQUESTS_SCHEMA, chained_updates)
    original_publish = Draft.publish
    published = []

    def publish_or_crash(draft, **kwargs):
        if len(published) == publishes_done:
            raise SimulatedCrash
        published.append(original_publish(draft, **kwargs))

    with monkeypatch.context() as patcher, pytest.raises(SimulatedCrash):
        patcher.setattr(Draft, "publish", publish_or_crash)
        referential.cascade_id_updates(warehouse, requests_df)
    referential.cascade_id_updates(warehouse, requests_df)
    users, books, sales = read_tables(warehouse, specs.OPERATIONAL_TABLES).values()
    assert ([row[0] for row in users], [row[0] for row in books]) == ([1, 20], [5, 101])
    assert [row[:3] for row in sales] == [(1, 20, 101), (2, 20, 5)]


def test_load_stopped_before_fact_table_does_not_expose_other_users_sales(
    spark, warehouse
):
    def crash_on_fact_table(spec):
        if spec is specs.FACT_TRANSACTIONS:
            raise SimulatedCrash

    load_warehouse(warehouse, processed(spark)).raise_if_rejected()
    purchases_before = collect_sorted_rows(WarehouseSource(warehouse).purchases())
    assert [row[0] for row in purchases_before] == [2, 2]
    key_shifting_records = {
        "users": [*USERS, NEW_USER],
        "books": [*BOOKS, (7, "T", *[None] * 7)],
    }
    for sales, crash_hook in (
        (VIOLATION_CASES["superseded undated sale"][2]["sales"], None),
        (SALES, crash_on_fact_table),
    ):
        with contextlib.suppress(SimulatedCrash):
            load_warehouse(
                warehouse,
                processed(spark, **key_shifting_records, sales=sales),
                crash_hook,
            )
        assert warehouse.read(specs.DIM_USER).count() == 3
        assert (
            collect_sorted_rows(WarehouseSource(warehouse).purchases())
            == purchases_before
        )
        assert WarehouseSource(warehouse).purchases(user_id=1).isEmpty()

    warehouse.register_views("stopped_")
    buyers_sql = (
        "SELECT user_id FROM {0}.fact_transactions JOIN {0}.dim_user USING (user_sk)"
    )
    assert collect_sorted_rows(spark.sql(buyers_sql.format("stopped_olap"))) == [
        (2,),
        (2,),
    ]
    _, users_df = warehouse.read_together(specs.FACT_TRANSACTIONS, specs.DIM_USER)
    assert users_df.inputFiles()[0].split("/")[-2] not in "".join(
        warehouse.unused_paths()
    )


def test_star_refresh_preserves_decimal_precision(spark, warehouse):
    refresh_star(
        warehouse, processed(spark, sales=[(1, "1", "101", 3e12 + 0.25, TIME)])
    )
    assert warehouse.read(specs.FACT_TRANSACTIONS).first().amount == Decimal(
        "3000000000000.25"
    )
    assert "double" not in {
        t for spec in specs.ANALYTIC_TABLES for _, t in warehouse.read(spec).dtypes
    }


@pytest.fixture
def old_files(spark, warehouse):
    """Append ten files of historical sales for user 1, ten days per file, and return their paths."""
    history_df = spark.range(1000, 2000, 1, 10).selectExpr(
        "id AS transaction_id",
        "1L AS user_id",
        "101L AS book_id",
        "CAST(1 AS decimal(12,2)) AS amount",
        "timestampadd(DAY, id div 10, timestamp_ntz'2020-01-01') AS timestamp",
    )
    draft = warehouse.table(specs.TRANSACTIONS).append(history_df)
    draft.publish()
    return set(draft.read_written().inputFiles())


def test_history_is_validated_only_on_first_load_or_after_unvalidated_change(
    spark, warehouse, old_files, monkeypatch
):
    original_broken_rules = rules.broken_rules
    history_file_counts = []

    def record_history_file_count(violations):
        history_file_counts.append(
            len(old_files & set(violations[specs.TRANSACTIONS.name].inputFiles()))
        )
        return original_broken_rules(violations)

    monkeypatch.setattr(rules, "broken_rules", record_history_file_count)
    assert load_warehouse(warehouse, processed(spark)).rejected is None
    invalid_records = VIOLATION_CASES["stored isbn"][2]
    assert (
        load_warehouse(warehouse, processed(spark, **invalid_records)).rejected
        is specs.BOOKS
    )

    orphan_df = make_delivery(spark, sales=[(5000, "1", "999", 1.0, TIME)]).transactions
    changes.insert_new(warehouse, specs.TRANSACTIONS, orphan_df)
    assert load_warehouse(warehouse, processed(spark)).rejected is specs.TRANSACTIONS
    assert history_file_counts == [10, 0, 10]


def test_incremental_changes_skip_unaffected_history(
    spark, warehouse, old_files, tmp_path, monkeypatch
):
    summary = StoredTable(spark, str(tmp_path / "sum"))
    original_matching = changes.matching
    row_counts = []
    changes.initialize_summary(warehouse, summary)

    def record_row_count(df, keys):
        row_counts.append(df.count())
        return original_matching(df, keys)

    monkeypatch.setattr(changes, "matching", record_row_count)
    late_sale_df = make_delivery(
        spark, sales=[(9000, "2", "101", 5.0, "2020-04-10 10:00:00")]
    ).transactions
    changes.upsert_with_summary(warehouse, summary, late_sale_df)
    assert row_counts == [1, 11]
    assert (dt.date(2020, 4, 10), 101, 15, 11, 2) in collect_sorted_rows(
        changes.read_summary(summary)
    )

    requests_df = make_df(spark, KEY_REQUESTS_SCHEMA, [(1, "rekey", 2, 3, 8, 9)])
    referential.cascade_id_updates(warehouse, requests_df)
    sales_df = warehouse.read(specs.TRANSACTIONS)
    assert (
        old_files < set(sales_df.inputFiles())
        and sales_df.filter("user_id = 3").count() == 3
    )


@pytest.fixture(scope="module")
def sample_totals(sample_shop):
    """Return the expected (name, row count, monetary total) of all nine tables after the sample load."""
    totals_sql = f"""
        SELECT 'oltp.users', count(*), NULL FROM ({merges.UPSERT_USERS_SQL})
        UNION ALL SELECT 'oltp.books', count(*), sum(base_price) FROM ({merges.UPSERT_BOOKS_SQL})
        UNION ALL SELECT 'oltp.transactions', count(*), sum(amount)
          FROM ({merges.UPSERT_TRANSACTIONS_SQL})
        UNION ALL SELECT table_name, row_count, money_total FROM ({jobs.STAR_REFRESH_JOB_SQL})"""
    return sql_rows(sample_shop, totals_sql)


def stored_counts(shop):
    return {
        spec.name: len(sql_rows(shop, f"FROM {spec.name.replace('.', '_')}"))
        for spec in specs.OPERATIONAL_TABLES
    }


def test_sample_batch_loads_standalone_and_in_daily_job(
    spark, sample_shop, sample_totals
):
    expected = [(name, "loaded", count, total) for name, count, total in sample_totals]
    assert_same_rows(
        collect_rows(jobs.warehouse_load_job(spark, sample_shop)), expected
    )
    expected_daily = [(*row, "baseline_created") for row in expected]
    assert_same_rows(
        collect_rows(jobs.daily_batch_job(spark, sample_shop)), expected_daily
    )


def test_restarted_sample_run_matches_uninterrupted_run(
    spark, sample_shop, sample_totals
):
    merged_counts = {
        name: count
        for name, count, _ in sample_totals
        if name in ("oltp.users", "oltp.books")
    }
    counts_at_failure = stored_counts(sample_shop) | merged_counts
    expected = [
        (name, counts_at_failure.get(name, 0), count, total)
        for name, count, total in sample_totals
    ]
    assert_same_rows(
        collect_rows(jobs.daily_batch_restart(spark, sample_shop)), expected
    )


def test_invalid_sample_batch_stops_at_books_table(spark, sample_shop):
    counts_before = stored_counts(sample_shop)
    user_count = len(sql_rows(sample_shop, merges.UPSERT_MISSING_COLUMNS_SQL))
    statuses = {"oltp.users": "loaded", "oltp.books": "rejected"}
    counts_after = counts_before | {"oltp.users": user_count}
    assert collect_sorted_rows(
        jobs.warehouse_load_rollback(spark, sample_shop)
    ) == sorted(
        (
            spec.name,
            statuses.get(spec.name, "skipped"),
            counts_before.get(spec.name, 0),
            counts_after.get(spec.name, 0),
        )
        for spec in specs.ALL_TABLES
    )
