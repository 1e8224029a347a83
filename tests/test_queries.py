"""Test each built-in query against its reference SQL on typical, edge-case and empty tables."""

import inspect

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, final_plan
from tillstar.queries import get_all_queries, jobs, requests
from tillstar.session import map_concurrently

QUERIES = {
    query: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in get_all_queries().items()
}
WITH_SQL = [query for query, sql in QUERIES.items() if sql]
# Alerts for an empty run are tested separately.
WITHOUT_SQL = [
    q for q, sql in QUERIES.items() if not sql and q is not jobs.daily_run_alerts
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(autouse=True)
def only_scalable_plans_are_written(monkeypatch):
    """Check write plans, where jobs, merges and streams do their work, for unscalable operators."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    yield
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(spark, query, sample_shop, odd_shop, empty_shop):
    def run_query(data_dir):
        result = query(spark, data_dir)
        return result, final_plan(result)

    results = map_concurrently(spark, [sample_shop, odd_shop, empty_shop], run_query)
    for data_dir, (result, plan) in results.items():
        assert_matches_sql(result, QUERIES[query], data_dir)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, empty_shop, query):
    assert query(spark, empty_shop).collect() == []


@pytest.mark.parametrize(
    "query", [q for q in QUERIES if inspect.getmodule(q) is requests]
)
def test_invalid_request_is_rejected_before_using_spark(query):
    invalid_values = {"limit": 0, "date": "2023-02-29"}
    param_names = invalid_values.keys() & inspect.signature(query).parameters.keys()
    assert param_names
    for name in param_names:
        with pytest.raises(ValueError, match=name):
            query(None, None, **{name: invalid_values[name]})
