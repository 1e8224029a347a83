"""Test helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, schema_or_ddl, rows, partitions=None):
    """Create a DataFrame from tuples and a StructType or DDL schema, optionally repartitioned."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df.repartition(partitions) if partitions else df


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return sorted(collect_rows(df), key=lambda row: [(v is not None, v) for v in row])


def _connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def sql_rows(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    return _connect(data_dir).execute(sql).fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a relative tolerance of 1e-12 for floats."""

    def floats_last_sort_key(row):
        return [
            repr(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12) or repr(left) == repr(right)
        return left == right and type(left) is type(right)

    actual, expected = (
        sorted(rows, key=floats_last_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(values_match, *pair))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    connection = _connect(data_dir)
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(collect_rows(df), expected.fetchall())


def final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
