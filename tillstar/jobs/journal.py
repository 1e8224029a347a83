"""Persistent state of a daily run, so that a restart can skip completed stages."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from tillstar.sources.files import Folder

_STARTED = "started"


class RunJournal:
    """Track progress in one numbered folder per run, with one JSON file per completed stage.

    The latest run is resumed if it has the same ``run_key`` and has not completed ``last_stage``.
    Otherwise a new run begins.
    """

    def __init__(
        self, spark: SparkSession, location: str, run_key: str, last_stage: str
    ):
        self._folder = Folder(spark, location)
        self.run = max(map(int, self._folder.names()), default=0)
        if self.outcome(_STARTED) != run_key or self.outcome(last_stage) is not None:
            self.run += 1
            self.record(_STARTED, run_key)

    def outcome(self, stage: str) -> Any:
        """Return a stage's recorded outcome for this run, or ``None`` if it has not completed."""
        name = self._file(stage)
        return self._folder.read_json(name) if self._folder.has(name) else None

    def record(self, stage: str, outcome: Any) -> None:
        """Mark a stage as completed and persist its outcome."""
        self._folder.create_json(self._file(stage), outcome)

    def location_for(self, stage: str) -> str:
        """Return the folder where a stage of this run can checkpoint its progress."""
        return self._folder.path_of(f"{self.run:06d}/{stage}")

    def _file(self, stage: str) -> str:
        return f"{self.run:06d}/{stage}.json"
