"""Daily pipeline: transform, schema gate, load and audit, each reading persisted upstream output."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from tillstar.errors import InvalidDeliveryError, SchemaDriftError
from tillstar.jobs import alerts, transform
from tillstar.jobs.journal import RunJournal
from tillstar.jobs.schema_gate import check_schemas
from tillstar.plans.summaries import ProcessedDelivery, build_load_audit
from tillstar.warehouse.load import BeforePublishHook, LoadResult, load_warehouse
from tillstar.warehouse.progress import LoadProgress
from tillstar.warehouse.relational import DatabaseWarehouse, load_database
from tillstar.warehouse.store import Warehouse

log = logging.getLogger(__name__)

MAX_RETRIES = 2


@dataclass
class RunReport:
    """The outcome of a pipeline run. ``failed_stage`` and ``error`` are set if it failed."""

    gate_status: str | None = None
    table_statuses: Mapping[str, str] = field(default_factory=LoadResult().statuses)
    audit: Mapping[str, Any] | None = None
    resumed_stages: list[str] = field(default_factory=list)
    failed_stage: str | None = None
    error: Exception | None = None


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run that loads one delivery of CSV files into the warehouse.

    ``processed_root`` holds the five processed datasets, the schema gate's files under ``schema``
    and the run journal under ``runs``. A failed stage is retried up to twice unless the input data
    is invalid. Rerunning with the same inputs resumes an incomplete run at the failed stage. The
    load is idempotent, so it is safe to resume after a failure at any point. For a file-based
    warehouse, tables that were already written and validated are not rebuilt.

    ``alert`` receives the row counts on success or the failed stage on failure, along with any
    schema drift. Each alert is sent once, regardless of retries.
    """

    input_root: str
    processed_root: str
    warehouse: Warehouse | DatabaseWarehouse
    retry_delay_seconds: float = 60
    alert: alerts.AlertHandler = alerts.log_alert
    before_publish: BeforePublishHook | None = None

    def run(self) -> RunReport:
        """Run the stages in order, stopping if one fails, and return the run report."""
        spark, report = self.warehouse.spark, RunReport()
        fingerprint = transform.fingerprint(spark, self.input_root)
        journal = RunJournal(
            spark, f"{self.processed_root}/runs", fingerprint, last_stage="audit"
        )

        def run_stage(name: str, stage_fn: Callable[[], Any]) -> Any:
            report.failed_stage = name
            outcome = journal.outcome(name)
            if outcome is not None:
                report.resumed_stages.append(name)
                return outcome
            outcome = self._with_retries(name, stage_fn)
            journal.record(name, outcome)
            return outcome

        try:
            processed = transform.read_processed(
                spark, run_stage("transform", self._transform)
            )
            report.gate_status = run_stage(
                "schema_gate", lambda: self._gate(processed, report)
            )
            report.table_statuses = run_stage(
                "load", lambda: self._load(processed, report, journal)
            )
            report.audit = run_stage("audit", lambda: self._audit(processed))
            report.failed_stage = None
        except Exception as error:
            report.error = error
            log.error(
                "run %d stopped at its %s: %r", journal.run, report.failed_stage, error
            )
            if isinstance(error, SchemaDriftError):
                alerts.send_alerts(self.alert, alerts.build_drift_alerts(error.changes))
            alerts.send_alerts(
                self.alert, alerts.build_failure_alerts(report.failed_stage)
            )
        return report

    def _transform(self) -> dict[str, str]:
        return transform.transform(
            self.warehouse.spark, self.input_root, self.processed_root
        )

    def _gate(self, processed: ProcessedDelivery, report: RunReport) -> str:
        result = check_schemas(
            self.warehouse.spark, processed.cleaned(), f"{self.processed_root}/schema"
        )
        report.gate_status = result.status
        result.raise_on_drift()
        return result.status

    def _load(
        self, processed: ProcessedDelivery, report: RunReport, journal: RunJournal
    ) -> dict[str, str]:
        if isinstance(self.warehouse, DatabaseWarehouse):
            result = load_database(self.warehouse, processed, self.before_publish)
        else:
            progress = LoadProgress(
                self.warehouse, processed, journal.location_for("load")
            )
            result = load_warehouse(
                self.warehouse, processed, self.before_publish, progress
            )
        report.table_statuses = result.statuses()
        result.raise_if_rejected()
        return result.statuses()

    def _audit(self, processed: ProcessedDelivery) -> dict[str, Any]:
        audit = build_load_audit(processed).first().asDict()
        alerts.send_alerts(self.alert, alerts.build_load_alerts(audit))
        return audit

    def _with_retries(self, stage: str, stage_fn: Callable[[], Any]) -> Any:
        for retries_left in range(MAX_RETRIES, -1, -1):
            start_time = time.monotonic()
            try:
                outcome = stage_fn()
            except Exception as error:
                if isinstance(error, InvalidDeliveryError) or not retries_left:
                    raise
                log.warning(
                    "stage %s failed and will be tried again", stage, exc_info=True
                )
                time.sleep(self.retry_delay_seconds)
            else:
                log.info(
                    "stage %s finished in %.1f s", stage, time.monotonic() - start_time
                )
                return outcome
