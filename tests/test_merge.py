from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, collect_sorted_rows
from tillstar.operators import constraints, merge
from tillstar.operators.constraints import Bounds
from tillstar.operators.dedupe import deduplicate, deduplicate_non_null_keys

PEOPLE_SCHEMA = "id bigint, name string, age int"
TABLES = st.dictionaries(
    st.tuples(st.integers(0, 3), st.sampled_from([None, "", "a"])),
    st.none() | st.integers(0, 9),
)


@pytest.fixture
def target(spark):
    return make_df(spark, PEOPLE_SCHEMA, [(1, "Ann", 30), (2, "Bo", 40)])


@pytest.mark.parametrize(
    ("update_columns", "known_row"),
    [(None, (2, None, 41)), (["name"], (2, None, 40)), ([], (2, "Bo", 40))],
)
def test_upsert_changes_only_update_columns_for_matched_keys(
    spark, target, update_columns, known_row
):
    source_df = make_df(spark, PEOPLE_SCHEMA, [(2, None, 41), (3, "Cy", 50)])
    merged_df = merge.upsert(target, source_df, ["id"], update_columns)
    assert collect_sorted_rows(merged_df) == [(1, "Ann", 30), known_row, (3, "Cy", 50)]


@pytest.mark.parametrize(
    ("update_columns", "known_row"), [(None, (2, None, 42)), (["age"], (2, "Bo", 42))]
)
def test_upsert_uses_latest_record_for_duplicate_keys(
    spark, target, update_columns, known_row
):
    versions = [
        (2, None, 42, -1),
        (2, "Bob", 41, -2),
        (3, "C", 49, 3),
        (3, "Cy", None, 4),
    ]
    source_df = make_df(
        spark, f"{PEOPLE_SCHEMA}, line_no bigint", versions, partitions=3
    )
    merged_df = merge.upsert(target, source_df, ["id"], update_columns, order="line_no")
    assert collect_sorted_rows(merged_df) == [
        (1, "Ann", 30),
        known_row,
        (3, "Cy", None),
    ]
    with pytest.raises(ValueError, match="one row per key"):
        merge.upsert(target, source_df, ["id"], add_columns=["age"], order="line_no")


def test_upsert_matches_columns_by_name_and_preserves_omitted_columns(spark, target):
    source_df = make_df(
        spark, "extra string, age int, id bigint", [("x", 41, 2), ("y", 50, 3)]
    )
    assert collect_sorted_rows(merge.upsert(target, source_df, ["id"])) == [
        (1, "Ann", 30),
        (2, "Bo", 41),
        (3, None, 50),
    ]


def test_upsert_accumulates_additive_columns(spark, target):
    source_df = make_df(spark, "id bigint, age int", [(2, 1), (3, 1)])
    merged_df = merge.upsert(target, source_df, ["id"], add_columns=["age"])
    assert collect_sorted_rows(merged_df) == [
        (1, "Ann", 30),
        (2, "Bo", 41),
        (3, None, 1),
    ]
    assert merged_df.dtypes == target.dtypes


@pytest.mark.parametrize(
    "operator", [merge.upsert, merge.new_rows, merge.change_summary]
)
def test_rejects_source_without_merge_key(target, operator):
    with pytest.raises(ValueError, match="id"):
        operator(target, target.drop("id"), ["id"])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(stored=TABLES, delivered=TABLES)
def test_composite_key_upsert_is_idempotent_and_matches_dict_update(
    spark, stored, delivered
):
    def to_df(values):
        return make_df(
            spark,
            "a int, b string, value int",
            [(*key, value) for key, value in values.items()],
        )

    merged_df = merge.upsert(to_df(stored), to_df(delivered), ["a", "b"])
    assert collect_sorted_rows(
        merge.upsert(merged_df, to_df(delivered), ["a", "b"])
    ) == collect_sorted_rows(to_df(stored | delivered))


def test_change_summary_distinguishes_null_from_empty_string(spark):
    target_df = make_df(spark, PEOPLE_SCHEMA, [(1, None, 1), (2, None, 2), (3, "a", 3)])
    source_df = make_df(
        spark, PEOPLE_SCHEMA, [(1, None, 1), (2, "", 2), (4, None, None)]
    )
    assert collect_sorted_rows(merge.change_summary(target_df, source_df, ["id"])) == [
        (1, 1, 1, 1)
    ]


def test_deduplicate_keeps_entire_latest_record(spark):
    rows = [(1, 9, None), (1, 2, "old"), (None, 3, "a"), (None, 4, "b")]
    versions_df = make_df(spark, "id int, line_no int, name string", rows, partitions=3)
    assert collect_sorted_rows(
        deduplicate(versions_df, ["id"], "line_no", "versions")
    ) == [
        (None, 4, "b", 2),
        (1, 9, None, 2),
    ]
    assert collect_sorted_rows(
        deduplicate_non_null_keys(versions_df, "id", "line_no")
    ) == [rows[2], rows[3], rows[0]]


def test_cast_columns_rounds_half_away_from_zero_and_flags_overflow(spark):
    rows = [
        (1, -1.005, -2.5),
        (2, 9999999999.995, 1.0),
        (3, None, 2147483647.5),
        (4, None, None),
    ]
    source_df = make_df(spark, "line int, price double, pages double", rows)
    assert collect_sorted_rows(
        constraints.cast_columns(source_df, {"price": "decimal(12,2)", "pages": "int"})
    ) == [
        (1, Decimal("-1.01"), -3, True),
        (2, None, 1, False),
        (3, None, None, False),
        (4, None, None, True),
    ]


def test_bounds_are_inclusive_and_allow_null_and_nan(spark):
    months_df = make_df(
        spark,
        "line int, month double",
        enumerate([0.999, 1.0, 12.0, 12.5, None, float("nan")]),
    )
    violations_df = constraints.find_range_violations(
        months_df, ["line"], [Bounds("month", 1, 12)]
    )
    assert collect_sorted_rows(violations_df) == [
        (0, "month", 0.999),
        (3, "month", 12.5),
    ]


def test_null_violates_primary_key_but_not_unique_or_foreign_key(spark):
    keys_df = make_df(spark, "id int", [(None,), (None,), (1,), (1,), (2,)])
    assert collect_sorted_rows(constraints.find_unique_violations(keys_df, "id")) == [
        (1, 2)
    ]
    assert collect_sorted_rows(
        constraints.find_unique_violations(keys_df, "id", primary_key=True)
    ) == [(None, 2), (1, 2)]
    parents_df = make_df(spark, "parent int", [(1,), (None,)])
    assert collect_sorted_rows(constraints.find_orphans(keys_df, "id", parents_df)) == [
        (2,)
    ]
