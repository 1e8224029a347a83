"""Test sliced window operators against a plain Python loop over the sorted rows."""

import datetime as dt
import random
import statistics
from collections import Counter
from functools import reduce
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import support
from tests.support import final_plan, make_df, collect_sorted_rows
from tillstar.operators import ordering, ranking

BIGINTS = st.integers(-(2**63), 2**63 - 1)
VALUES_BY_POSITION = st.dictionaries(
    BIGINTS, st.none() | st.integers(-50, 50), max_size=200
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def skip_nulls(combine):
    def step(acc, current):
        non_null = [value for value in (acc, current) if value is not None]
        return reduce(combine, non_null) if non_null else None

    return step


@pytest.mark.parametrize(
    ("operator", "combine"),
    [(ordering.forward_fill, lambda _, current: current), (ordering.running_max, max)],
)
@HYPOTHESIS_SETTINGS
@given(values=VALUES_BY_POSITION)
def test_running_value_matches_python_reference(spark, operator, combine, values):
    df = make_df(spark, "position bigint, value int", values.items(), partitions=3)
    result = operator(df, ["position"], F.col("value"), "running").drop("value")
    positions = sorted(values)
    expected = accumulate(
        (values[position] for position in positions), skip_nulls(combine)
    )
    assert collect_sorted_rows(result) == list(zip(positions, expected))


@pytest.mark.parametrize("partitions", ["1", "3", "100"])
def test_forward_fill_spans_all_null_slices_for_any_partition_count(spark, partitions):
    df = spark.range(5000).withColumn(
        "value", F.when(F.col("id").isin(10, 4000), F.col("id"))
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        filled = ordering.forward_fill(df, ["id"], F.col("value"), "filled")
        assert collect_sorted_rows(filled.groupBy("filled").count()) == [
            (None, 10),
            (10, 3990),
            (4000, 1000),
        ]


def grouped_rows():
    """Build skewed rows with timestamps a microsecond apart; a third share one group and timestamp."""
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 10, 2)
    uniform_rows = [
        (
            rng.choice([None, "", "b", "🐢"]),
            start + dt.timedelta(microseconds=rng.randrange(9)),
            row_id,
        )
        for row_id in range(400)
    ]
    return uniform_rows + [("hot", start, row_id) for row_id in range(400, 600)]


def test_row_number_and_lag_restart_per_group(spark):
    df = make_df(
        spark,
        "group string, time timestamp_ntz, id bigint",
        grouped_rows(),
        partitions=5,
    )
    numbered = ordering.with_row_number(df, ["time", "id"], "number", within=["group"])
    result = ordering.with_lag(
        numbered, ["time", "id"], F.col("id"), "previous", ["group"]
    )

    expected, counts, previous_ids = [], Counter(), {}
    for group, _, row_id in sorted(grouped_rows(), key=lambda row: row[1:]):
        counts[group] += 1
        expected.append((row_id, counts[group], previous_ids.get(group)))
        previous_ids[group] = row_id
    assert collect_sorted_rows(result.select("id", "number", "previous")) == sorted(
        expected
    )


@pytest.mark.parametrize(("gap", "scans"), [(30, 1), (20_000, 2)])
def test_forward_fill_scans_once_unless_long_gap_is_split(spark, gap, scans):
    value = F.when(
        (F.col("id") % 9 != 8) & ~F.col("id").between(1000, 1000 + gap), F.col("id")
    )
    filled = ordering.forward_fill(spark.range(60_000), ["id"], value, "filled")
    assert final_plan(filled).count("Range (") == scans
    global_window_fill = F.last(value, ignorenulls=True).over(Window.orderBy("id"))
    assert collect_sorted_rows(filled) == collect_sorted_rows(
        spark.range(60_000).withColumn("filled", global_window_fill)
    )


def test_slices_stay_small_with_skewed_keys(spark):
    skewed_key = F.when(F.col("id") < 3, F.col("id") * 2**61).otherwise(F.col("id"))
    keys = spark.range(60_000).select(skewed_key.alias(ordering._KEY))
    sliced = ordering._with_slice_ids(
        keys, list(ordering._sample_boundaries(keys, F.lit(True)))
    )
    assert (
        max(count for _, count in sliced.groupBy(ordering._SLICE).count().collect())
        < 60_000 / 8
    )


def test_exact_median_of_weighted_values(spark):
    rng = random.Random(5)
    rows = [
        (rng.randrange(9), float(rng.randrange(40)), rng.randint(1, 4))
        for _ in range(300)
    ]
    rows += [(20, 1.0, 1), (21, 1.0, 2), (21, 4.0, 2)]
    df = make_df(spark, "group int, value double, copies int", rows)
    result = ranking.exact_median(
        df, "group", F.col("value"), F.col("copies"), "median"
    )
    assert collect_sorted_rows(result) == [
        (
            group,
            statistics.median(
                value for g, value, weight in rows if g == group for _ in range(weight)
            ),
        )
        for group in sorted({row[0] for row in rows})
    ]


def test_tied_values_share_quantile_score(spark):
    values = [1] * 7 + [2, 3, 3]
    df = make_df(spark, "value int", [(value,) for value in values])
    scored = ranking.with_quantile_scores(
        df, {"up": F.col("value"), "down": -F.col("value")}, 5
    )
    assert collect_sorted_rows(scored.distinct()) == [(1, 1, 2), (2, 4, 2), (3, 5, 1)]
