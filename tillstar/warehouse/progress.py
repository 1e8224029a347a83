"""Durable load checkpoints that let a restarted load reuse validated drafts."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from tillstar.plans.summaries import ProcessedDelivery
from tillstar.sources.files import Folder
from tillstar.sources.table import Draft
from tillstar.warehouse.specs import TableSpec
from tillstar.warehouse.store import Warehouse


class LoadProgress:
    """A checkpoint directory with one JSON file per group of drafts validated together.

    Child tables are validated against their parents' drafts, so a group can only be resumed in
    full, and only with the same input files.
    """

    def __init__(
        self, warehouse: Warehouse, processed: ProcessedDelivery, location: str
    ):
        self._warehouse = warehouse
        self._folder = Folder(warehouse.spark, location)
        input_files = sorted(path for df in processed for path in df.inputFiles())
        self._source = hashlib.sha256("\n".join(input_files).encode()).hexdigest()

    def record(self, drafts: Mapping[TableSpec, Draft]) -> None:
        """Save a checkpoint for drafts that have been written and passed validation."""
        draft_records = {spec.name: draft.record() for spec, draft in drafts.items()}
        filename = f"{len(self._folder.names()):06d}.json"
        self._folder.create_json(
            filename, {"source": self._source, "tables": draft_records}
        )

    def resume(self, specs: Sequence[TableSpec]) -> dict[TableSpec, Draft] | None:
        """Return the checkpointed drafts for these tables if all are still valid, else ``None``."""
        for checkpoint in map(self._folder.read_json, self._folder.names()):
            draft_records = checkpoint["tables"]
            if checkpoint["source"] == self._source and set(draft_records) == {
                spec.name for spec in specs
            }:
                drafts = {
                    spec: self._warehouse.table(spec).resume(draft_records[spec.name])
                    for spec in specs
                }
                if all(drafts.values()):
                    return drafts
        return None
