"""Cast rows to a table's schema and validate them against its constraints."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators import constraints
from tillstar.operators.dedupe import deduplicate, deduplicate_non_null_keys
from tillstar.operators.joins import (
    matching,
    anti_join_keys,
    union_all,
    union_with_label,
)
from tillstar.operators.merge import require_columns, upsert
from tillstar.operators.pruning import build_key_filter
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize
from tillstar.warehouse.specs import TableSpec

ReadTable = Callable[[TableSpec], DataFrame]

# A merge shuffles all versions of a key to one task, so keys above this are deduplicated first.
MANY_VERSIONS = 1000


def prepare_rows(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the latest row per key and all null-key rows, cast them, and add the ``fits`` flag."""
    require_columns(delivered, [spec.key])
    return constraints.cast_columns(
        deduplicate_non_null_keys(delivered, spec.key, "line_no"), spec.columns
    )


def split_by_key_anomaly(
    delivered: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split rows into normal keys (cast only) and anomalous keys (passed to ``prepare_rows``).

    A key is anomalous if it is null, has a row that does not fit the column types, or has more
    than ``MANY_VERSIONS`` rows. Detection shuffles only the keys. Normal rows are not shuffled
    here, because the merge deduplicates them itself.
    """
    require_columns(delivered, [spec.key])
    typed_df = constraints.cast_columns(
        delivered.withColumn("_key", F.col(spec.key)), spec.columns
    )
    is_normal = F.bool_and(constraints.FITS_COLUMN) & F.count("_key").between(
        1, MANY_VERSIONS
    )
    classified_df = typed_df.groupBy(F.col("_key").alias(spec.key)).agg(
        is_normal.alias("is_usual")
    )
    anomalous_keys = materialize(
        classified_df.filter(~F.col("is_usual")).select(spec.key)
    )
    if all_normal := anomalous_keys.isEmpty():
        # Spark cannot infer that a file is empty; limit(0) lets the optimizer prune the joins below.
        anomalous_keys = anomalous_keys.limit(0)
    normal_df = constraints.cast_columns(
        anti_join_keys(delivered, anomalous_keys), spec.columns
    )
    anomalous_df = prepare_rows(matching(delivered, anomalous_keys), spec)
    return normal_df, anomalous_df if all_normal else materialize(anomalous_df)


def split_null_keys(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with non-null keys, which can be merged, and those with null keys."""
    return df.filter(F.isnotnull(spec.key)), df.filter(F.isnull(spec.key))


def build_merge_source(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest row per non-null key, cast to the table's types. Failed casts are null."""
    require_columns(delivered, [spec.key])
    latest_df = deduplicate(
        delivered.filter(F.col(spec.key).isNotNull()), [spec.key], "line_no"
    )
    source_columns = [name for name in spec.columns if name in delivered.columns]
    return constraints.cast_columns(latest_df, spec.columns).select(*source_columns)


def find_violations(
    df: DataFrame, typed_df: DataFrame, spec: TableSpec, read_table: ReadTable
) -> DataFrame:
    """Return the ``rule`` and ``num_rows`` of each constraint violation in ``df``.

    ``typed_df`` holds the new rows of ``df`` with their ``fits`` flag; a false flag violates the
    "types" rule. ``read_table`` returns the full contents of the table or a parent table. Keys in
    ``df`` must not occur in the rest of the table, which a merge guarantees.
    """
    # Parquet statistics let row-level checks skip the scan, unless one tests a timestamp_ntz.
    # Check those columns along with the foreign keys, which need a full scan anyway.
    ntz_columns = [
        name for name in spec.not_null if spec.columns[name] == "timestamp_ntz"
    ]
    row_check_df = df.drop(*ntz_columns) if spec.parents else df
    violations = [
        find_row_violations(row_check_df, typed_df, spec),
        _find_unique_violations(df, spec.key),
    ]
    for name in spec.unique:
        table_df = read_table(spec)
        candidates_df = (
            table_df
            if df is table_df
            else table_df.join(df.select(name), name, "left_semi")
        )
        violations.append(_find_unique_violations(candidates_df, name))
    if spec.parents:
        violations.append(
            _find_foreign_key_violations(df, spec, read_table, not_null=ntz_columns)
        )
    return union_all(violations)


def find_row_violations(
    df: DataFrame, typed_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return row-level violations (not-null, range and type) for the columns present."""
    checks = {
        f"not_null({name})": F.isnull(name)
        for name in spec.required
        if name in df.columns
    }
    checks |= {
        f"range({rule.column})": rule.is_broken()
        for rule in spec.bounds
        if rule.column in df.columns
    }
    violated_rules = F.array(
        *[F.when(condition, rule) for rule, condition in checks.items()]
    )
    invalid_df = df.filter(reduce(or_, checks.values()))
    violations_df = invalid_df.select(
        F.explode(violated_rules).alias("rule"), F.lit(1).alias("num_rows")
    ).dropna()
    return violations_df.union(
        typed_df.filter(~F.col(constraints.FITS_COLUMN)).select(
            F.lit("types"), F.lit(1)
        )
    )


def count_violations(offences_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count the violating rows per ``table_name`` and ``rule``."""
    violations_df = union_with_label("table_name", offences_by_table)
    return violations_df.groupBy("table_name", "rule").agg(
        F.sum("num_rows").alias("num_rows")
    )


def broken_rules(offences_by_table: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """Format the result of ``count_violations`` as messages, keyed by table name."""
    return _format_violations(offences_by_table)


def validate_replacement(
    tables: Mapping[TableSpec, DataFrame], typed_tables: Mapping[TableSpec, DataFrame]
) -> dict[str, list[str]]:
    """Return violation messages per table for a full refresh of tables and their parents."""
    return _format_violations(
        {
            s.name: find_violations(df, typed_tables[s], s, tables.get)
            for s, df in tables.items()
        }
    )


def _format_violations(
    offences_by_table: Mapping[str, DataFrame],
) -> dict[str, list[str]]:
    messages = {table: [] for table in offences_by_table}
    for table, rule, count in sorted(count_violations(offences_by_table).collect()):
        messages[table].append(f"{rule} in {count} rows")
    return messages


def preflight(
    delivered: Mapping[TableSpec, DataFrame], read_table: ReadTable
) -> DataFrame:
    """Count the violations the tables would have after merging the delivered rows.

    This is a dry run: the merge is simulated on only the stored rows that the delivery replaces.
    """
    spark = next(iter(delivered.values())).sparkSession
    sources = map_concurrently(
        spark, delivered, lambda s: materialize(prepare_rows(delivered[s], s))
    )

    def find_violations_after_merge(spec: TableSpec) -> DataFrame:
        source, null_key_df = split_null_keys(sources[spec], spec)
        stored = read_table(spec)
        source_keys = source.select(spec.key)
        matched_df = stored.filter(build_key_filter(source_keys)).join(
            source_keys, spec.key, "left_semi"
        )
        merged_df = upsert(matched_df, source, [spec.key]).unionByName(
            null_key_df, allowMissingColumns=True
        )
        merged_df = materialize(merged_df.select(*spec.columns))

        # Spark pushes the row-level checks below this join, so only violating rows reach it.
        table_df = stored.join(source_keys, spec.key, "left_anti").unionByName(
            merged_df
        )
        violations = [find_row_violations(table_df, sources[spec], spec)]
        violations += [_find_unique_violations(table_df, name) for name in spec.unique]
        for name, parent in spec.parents.items():
            parent_keys = union_all(
                df.select(parent.key) for df in (read_table(parent), sources[parent])
            )
            orphans_df = find_orphans_after_merge(
                stored, merged_df, spec.key, name, parent_keys
            )
            rule = F.lit(f"parent({name})").alias("rule")
            violations.append(orphans_df.select(rule, F.lit(1).alias("num_rows")))
        return union_all(violations)

    violations_by_spec = map_concurrently(spark, sources, find_violations_after_merge)
    return count_violations({spec.name: df for spec, df in violations_by_spec.items()})


def find_orphans_after_merge(
    stored: DataFrame, source: DataFrame, key: str, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return ``key`` and ``column`` for rows that would be orphans after merging ``source``.

    Stored rows are only aggregated by foreign key, then filtered to the few missing parent keys.
    """
    missing_keys = materialize(
        _find_missing_parents(stored, column, parent_keys).select(column)
    )
    stored_orphans_df = stored.join(missing_keys, column, "left_semi").join(
        source, key, "left_anti"
    )
    source_orphans_df = constraints.find_orphans(source, column, parent_keys)
    return stored_orphans_df.select(key, column).union(
        source_orphans_df.select(key, column)
    )


def _find_unique_violations(df: DataFrame, column: str) -> DataFrame:
    duplicates_df = constraints.find_unique_violations(df, column)
    return duplicates_df.select(F.lit(f"unique({column})").alias("rule"), "num_rows")


def _find_foreign_key_violations(
    df: DataFrame, spec: TableSpec, read_table: ReadTable, not_null: Sequence[str]
) -> DataFrame:
    """Check all foreign keys with one scan and one join on (parent index, key).

    Nulls in ``not_null`` columns are counted in the same scan, as references that never match.
    """
    keys_by_rule = {f"parent({name})": F.col(name) for name in spec.parents}
    keys_by_rule |= {
        f"not_null({name})": F.when(F.isnull(name), 0) for name in not_null
    }
    foreign_keys = df.select(
        F.posexplode(F.array(*keys_by_rule.values())).alias("parent", "key")
    )
    key_dfs = [
        read_table(parent).select(parent.key).toDF("key")
        for parent in spec.parents.values()
    ]
    parent_keys = union_with_label("parent", dict(enumerate(key_dfs)))
    rule = F.lit(list(keys_by_rule))[F.col("parent")].alias("rule")
    return _find_missing_parents(foreign_keys, ["parent", "key"], parent_keys).select(
        rule, "num_rows"
    )


def _find_missing_parents(
    df: DataFrame, on: str | list[str], parent_keys: DataFrame
) -> DataFrame:
    counts_df = df.groupBy(on).agg(F.count("*").alias("num_rows"))
    return constraints.find_orphans(counts_df, on, parent_keys)
