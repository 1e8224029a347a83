"""Load a cleaned delivery into the nine warehouse tables, committing each table atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import ConstraintViolationError
from tillstar.operators import merge
from tillstar.operators.constraints import FITS_COLUMN, cast_columns
from tillstar.plans import star
from tillstar.plans.cleaning import Delivery
from tillstar.plans.summaries import ProcessedDelivery
from tillstar.session import map_concurrently
from tillstar.sources.table import Draft
from tillstar.warehouse import rules, specs
from tillstar.warehouse.progress import LoadProgress
from tillstar.warehouse.specs import TableSpec
from tillstar.warehouse.store import BUILT_WITH, CHECKED_WITH, MONEY_COLUMNS, Warehouse

log = logging.getLogger(__name__)

BeforePublishHook = Callable[[TableSpec], None]


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load: the loaded tables, and any rejected table with its violations."""

    loaded: Sequence[TableSpec] = ()
    rejected: TableSpec | None = None
    broken_rules: Sequence[str] = ()

    def statuses(self) -> dict[str, str]:
        """Map each table name to "loaded", "rejected" or "skipped"."""
        status_by_spec = dict.fromkeys(self.loaded, "loaded") | {
            self.rejected: "rejected"
        }
        return {
            spec.name: status_by_spec.get(spec, "skipped") for spec in specs.ALL_TABLES
        }

    def raise_if_rejected(self) -> None:
        """Raise ``ConstraintViolationError`` naming the rejected table and violations, if any."""
        if self.rejected:
            raise ConstraintViolationError(
                f"{self.rejected.name} breaks {', '.join(self.broken_rules)}"
            )


class _StagedTable(NamedTuple):
    """A table's draft and the DataFrames needed to validate it.

    ``content`` is the full table, ``in_doubt`` is the subset that needs validation, and
    ``converted`` holds the incoming rows to check after casting.
    """

    draft: Draft
    content: DataFrame
    in_doubt: DataFrame
    converted: DataFrame


def load_warehouse(
    warehouse: Warehouse,
    processed: ProcessedDelivery,
    before_publish: BeforePublishHook | None = None,
    progress: LoadProgress | None = None,
) -> LoadResult:
    """Upsert the three operational tables, then overwrite the six analytic tables.

    Tables in each group are staged and validated together, then published sequentially, parents
    first. This avoids building the star schema when an operational table fails. The first table
    that violates a constraint is rejected, leaving it and all later tables unchanged.
    ``before_publish`` is called for each table once it is written and validated.

    An operational table is fully validated only on its first load or after an unvalidated write.
    Otherwise validation covers only the rows written by this load.

    Pass the ``progress`` of an interrupted load to publish its validated drafts without rebuilding.
    """
    warehouse.create()
    for tables, stage_tables, validate in (
        (specs.OPERATIONAL_TABLES, _draft_operational, _validate_drafts),
        (specs.ANALYTIC_TABLES, _draft_analytic, _validate_star_drafts),
    ):
        drafts = progress.resume(tables) if progress else None
        violations_by_table = {}
        if not drafts:
            candidates = stage_tables(warehouse, processed)
            violations_by_table = validate(candidates)
            drafts = {spec: candidate.draft for spec, candidate in candidates.items()}
            if progress and not any(violations_by_table.values()):
                progress.record(drafts)

        for index, spec in enumerate(tables):
            if violations := violations_by_table.get(spec.name):
                log.error(
                    "%s is rejected: it would break %s",
                    spec.name,
                    ", ".join(violations),
                )
                for unpublished_spec in tables[index:]:
                    drafts[unpublished_spec].discard()
                return LoadResult(
                    specs.ALL_TABLES[: specs.ALL_TABLES.index(spec)], spec, violations
                )
            if not drafts[spec].is_published():
                _publish(spec, drafts, before_publish)
    return LoadResult(specs.ALL_TABLES)


def refresh_star(
    warehouse: Warehouse,
    processed: ProcessedDelivery,
    before_publish: BeforePublishHook | None = None,
) -> None:
    """Overwrite the six analytic tables using maximum-precision decimals, skipping validation.

    Nothing is published until all six are written. If the refresh fails at any point,
    ``Warehouse.read_together`` returns a consistent snapshot of either the old or new star schema.
    """
    drafts = {}

    def stage_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        widened_df = cast_columns(
            df, dict.fromkeys(MONEY_COLUMNS, specs.MAX_PRECISION_MONEY_TYPE)
        ).drop(FITS_COLUMN)
        drafts[spec] = warehouse.table(spec).replace(widened_df)
        return drafts[spec].read()

    warehouse.create()
    for spec in build_analytic(processed, stage_table):
        _publish(spec, drafts, before_publish)


def _publish(
    spec: TableSpec,
    drafts: Mapping[TableSpec, Draft],
    before_publish: BeforePublishHook | None,
) -> None:
    if before_publish:
        before_publish(spec)
    if spec in specs.ANALYTIC_TABLES:
        property_name, tables = BUILT_WITH, (
            spec,
            *specs.FACT_TRANSACTIONS.parents.values(),
        )
    else:
        property_name, tables = CHECKED_WITH, (spec, *spec.parents.values())
    published_tables = specs.ALL_TABLES[: specs.ALL_TABLES.index(spec) + 1]
    versions = {
        table.name: drafts[table].version
        for table in tables
        if table in published_tables
    }
    drafts[spec].publish(**{property_name: versions})


def get_operational_sources(
    cleaned: Delivery | ProcessedDelivery,
) -> dict[TableSpec, DataFrame]:
    """Map each operational table to its cleaned source DataFrame."""
    return dict(
        zip(
            specs.OPERATIONAL_TABLES,
            (cleaned.users, cleaned.books, cleaned.transactions),
        )
    )


def build_analytic(
    processed: ProcessedDelivery,
    write_table: Callable[[TableSpec, DataFrame], DataFrame],
) -> dict[TableSpec, DataFrame]:
    """Build the analytic tables in load order.

    ``write_table`` writes a table and returns the written rows, so the fact table gets its keys
    from the same dimensions it is loaded with. Dates come from the daily summary, which has one
    row per date plus one for undated sales.
    """
    spark = processed.users.sparkSession
    sales_df = processed.transactions
    dates_df = processed.daily_sales.select(F.col("date").alias("timestamp"))
    builders = {
        specs.DIM_USER: lambda: star.dim_user(processed.users),
        specs.DIM_BOOK: lambda: star.dim_book(processed.books),
        specs.DIM_DATE: lambda: star.dim_date(dates_df),
    }
    dimensions = map_concurrently(
        spark, builders, lambda spec: write_table(spec, builders[spec]())
    )

    fact_df = star.fact_transactions(
        sales_df, dimensions[specs.DIM_USER], dimensions[specs.DIM_BOOK]
    )
    facts = {
        # Sort by user so purchase history queries read only a Parquet page or two per file.
        specs.FACT_TRANSACTIONS: fact_df.sortWithinPartitions("user_sk"),
        specs.FACT_DAILY_SALES: processed.daily_sales,
        specs.FACT_BOOK_SALES: processed.book_sales,
    }
    return dimensions | map_concurrently(
        spark, facts, lambda spec: write_table(spec, facts[spec])
    )


def _draft_operational(
    warehouse: Warehouse, processed: ProcessedDelivery
) -> dict[TableSpec, _StagedTable]:
    sources = get_operational_sources(processed)

    def stage_table(spec: TableSpec) -> _StagedTable:
        regular_df, converted_df = rules.split_by_key_anomaly(sources[spec], spec)
        keyed_df, null_key_df = rules.split_null_keys(converted_df, spec)
        source_df = regular_df.unionByName(keyed_df)
        draft = warehouse.table(spec).rewrite(
            source_df.select(spec.key),
            lambda target_df: merge.upsert(
                target_df, source_df, [spec.key], order="line_no"
            ),
        )
        staged_df, written_df = (
            df.unionByName(null_key_df, allowMissingColumns=True)
            for df in (draft.read(), draft.read_written())
        )
        unvalidated_df = written_df if warehouse.is_checked(spec) else staged_df
        return _StagedTable(draft, staged_df, unvalidated_df, converted_df)

    return map_concurrently(warehouse.spark, sources, stage_table)


def _draft_analytic(
    warehouse: Warehouse, processed: ProcessedDelivery
) -> dict[TableSpec, _StagedTable]:
    candidates = {}

    def stage_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        draft = warehouse.table(spec).replace(
            cast_columns(df, spec.columns).drop(FITS_COLUMN)
        )
        # Failed casts in required columns appear as nulls in the draft and need no separate check.
        nullable_columns = {
            name: dtype
            for name, dtype in spec.columns.items()
            if name not in spec.required
        }
        staged_df = draft.read()
        candidates[spec] = _StagedTable(
            draft, staged_df, staged_df, cast_columns(df, nullable_columns)
        )
        return staged_df

    build_analytic(processed, stage_table)
    return candidates


def _validate_star_drafts(
    candidates: Mapping[TableSpec, _StagedTable],
) -> dict[str, list[str]]:
    return rules.validate_replacement(
        {spec: candidate.content for spec, candidate in candidates.items()},
        {spec: candidate.converted for spec, candidate in candidates.items()},
    )


def _validate_drafts(
    candidates: Mapping[TableSpec, _StagedTable],
) -> dict[str, list[str]]:
    """Validate all drafts in one query, checking foreign keys against the parent tables' drafts."""
    staged_dfs = {spec: candidate.content for spec, candidate in candidates.items()}
    return rules.broken_rules(
        {
            spec.name: rules.find_violations(
                candidate.in_doubt, candidate.converted, spec, staged_dfs.get
            )
            for spec, candidate in candidates.items()
        }
    )
