"""Operational alerts for the daily pipeline."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

log = logging.getLogger(__name__)

_LOG_LEVELS = {"info": logging.INFO, "warn": logging.WARNING, "error": logging.ERROR}

# Maps each pipeline stage to the task ID reported in alerts.
TASK_IDS = {
    "transform": "transform_data",
    "schema_gate": "validate_schema",
    "load": "load_data",
    "audit": "load_data",
}


@dataclass(frozen=True)
class Alert:
    """A message with named fields, each a list of strings. The level is "info", "warn" or "error"."""

    title: str
    fields: Mapping[str, Sequence[str]]
    level: str = "info"


AlertHandler = Callable[[Alert], None]


def log_alert(alert: Alert) -> None:
    """Log an alert. This is the default handler; supply your own for chat or paging services."""
    log.log(_LOG_LEVELS[alert.level], "%s: %s", alert.title, alert.fields)


def send_alerts(handler: AlertHandler, alerts: Sequence[Alert]) -> None:
    """Send each alert to the handler, logging any failures instead of raising."""
    for alert in alerts:
        try:
            handler(alert)
        except Exception:
            log.exception("could not send %s", alert)


def build_load_alerts(audit: Mapping[str, Any]) -> list[Alert]:
    """Build a row count alert for a completed load, plus a second alert if no rows were loaded."""
    counts = {
        name: [str(count)] for name, count in audit.items() if name != "zero_rows"
    }
    zero_row_alerts = (
        [Alert("Zero Data Loaded", {"total_rows": ["0"]})] if audit["zero_rows"] else []
    )
    return [Alert("Data Load Complete", counts), *zero_row_alerts]


def build_drift_alerts(changes: Mapping[str, Sequence[str]]) -> list[Alert]:
    """Build one alert listing all schema changes and another reporting that the load is blocked."""
    blocked_fields = {"stage": [TASK_IDS["schema_gate"]]}
    return [
        Alert("Schema Drift Detected", changes, "warn"),
        Alert("Schema Drift Detected - Blocking Load", blocked_fields, "error"),
    ]


def build_failure_alerts(stage: str) -> list[Alert]:
    """Build an alert identifying the failed stage."""
    return [Alert("Task Failure", {"task_id": [TASK_IDS[stage]]})]
