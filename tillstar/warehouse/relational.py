"""Relational backend for the nine warehouse tables, with constraints enforced by the database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from tillstar.errors import ConstraintViolationError
from tillstar.operators.constraints import cast_columns
from tillstar.plans.summaries import ProcessedDelivery
from tillstar.sources.database import Database, copy_statement, quote, quote_table
from tillstar.sources.scratch import materialize
from tillstar.warehouse import rules, specs
from tillstar.warehouse.load import (
    BeforePublishHook,
    LoadResult,
    build_analytic,
    get_operational_sources,
)
from tillstar.warehouse.specs import TableSpec


class DatabaseWarehouse:
    """A warehouse that maps each namespace to a database schema."""

    def __init__(self, database: Database):
        self.spark = database.spark
        self.database = database

    def create(self) -> DatabaseWarehouse:
        """Create any missing schemas and tables, with their constraints and indexes."""
        for spec in specs.ALL_TABLES:
            constraints = list(_generate_constraint_clauses(spec))
            self.database.create_table(
                spec.name, spec.schema, constraints, spec.indexed
            )
        return self

    def connect(self) -> None:
        """Raise ``WarehouseUnreachableError`` if the database connection fails."""
        self.database.connect()

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table over parallel connections. Filters are pushed down to the database."""
        return self.database.read(spec.name, split_by=spec.key)

    def read_together(self, fact: TableSpec, *dimensions: TableSpec) -> list[DataFrame]:
        """Read a fact table and its dimensions, which a load replaces in a single transaction."""
        return [self.read(spec) for spec in (fact, *dimensions)]


class _TableRejectedError(Exception):
    """Raised when a table fails validation. ``args`` holds its spec and violation messages."""


def load_database(
    warehouse: DatabaseWarehouse,
    processed: ProcessedDelivery,
    before_publish: BeforePublishHook | None = None,
) -> LoadResult:
    """Upsert operational tables, one transaction each, then atomically replace the star schema."""
    warehouse.create()
    loaded = []
    try:
        for spec, incoming_df in get_operational_sources(processed).items():
            with _attribute_violations_to(spec):
                source_df = _validate_rows(rules.prepare_rows(incoming_df, spec), spec)
                if before_publish:
                    before_publish(spec)
                warehouse.database.upsert(spec.name, source_df, [spec.key])
            loaded.append(spec)
        analytic_tables = build_analytic(
            processed,
            lambda spec, df: _validate_rows(cast_columns(df, spec.columns), spec),
        )
        _replace_tables_atomically(warehouse.database, analytic_tables, before_publish)
    except _TableRejectedError as error:
        return LoadResult(loaded, *error.args)
    return LoadResult([*loaded, *analytic_tables])


@contextmanager
def _attribute_violations_to(spec: TableSpec) -> Iterator[None]:
    try:
        yield
    except ConstraintViolationError as violation:
        raise _TableRejectedError(spec, [str(violation)]) from violation


def _validate_rows(typed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Check row-level constraints before any row is sent, and return the rows to write."""
    df = materialize(typed_df)
    violations = rules.broken_rules(
        {spec.name: rules.find_row_violations(df, df, spec)}
    )[spec.name]
    if violations:
        raise _TableRejectedError(spec, violations)
    return df.select(*[name for name in spec.columns if name in df.columns])


def _replace_tables_atomically(
    database: Database,
    tables: Mapping[TableSpec, DataFrame],
    before_publish: BeforePublishHook | None,
) -> None:
    with ExitStack() as stack:
        staging_tables = {
            spec: stack.enter_context(database.staged(tables[spec], spec.name))
            for spec in tables
        }
        execute = stack.enter_context(database.transaction())
        for spec in reversed(staging_tables):
            execute(f"DELETE FROM {quote_table(spec.name)}")
        for spec, staging_table in staging_tables.items():
            with _attribute_violations_to(spec):
                execute(copy_statement(staging_table, spec.name, spec.columns))
            if before_publish:
                before_publish(spec)


def _generate_constraint_clauses(spec: TableSpec) -> Iterator[str]:
    yield f"PRIMARY KEY ({quote(spec.key)})"
    for name in spec.not_null:
        yield f"CHECK ({quote(name)} IS NOT NULL)"
    for name in spec.unique:
        yield f"UNIQUE ({quote(name)})"
    for rule in spec.bounds:
        for comparison, limit in ((">=", rule.low), ("<=", rule.high)):
            if limit is not None:
                yield f"CHECK ({quote(rule.column)} {comparison} {limit})"
    for name, parent in spec.parents.items():
        foreign_key = (
            f"FOREIGN KEY ({quote(name)}) REFERENCES {quote_table(parent.name)}"
        )
        yield f"{foreign_key} ON DELETE RESTRICT"
