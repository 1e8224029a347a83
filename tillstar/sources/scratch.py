"""Intermediate data stored in the shared checkpoint directory so it survives executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.files import Folder, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], ManagedFolder] = {}
_scratch_roots_lock = threading.Lock()
_step_folders: ContextVar[list[ManagedFolder]] = ContextVar("steps")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def _new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    with _scratch_roots_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        root_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if root_key not in _scratch_roots:
            _scratch_roots[root_key] = ManagedFolder(
                Folder(spark, checkpoint_dir), "tillstar"
            )
            _scratch_roots[root_key].remove_at_exit()
    return ManagedFolder(_scratch_roots[root_key], prefix)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    return _new_scratch_folder(spark, prefix).path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates lineage like ``checkpoint``, and gives downstream plans column pruning and
    accurate size statistics for join planning. ``compression`` overrides the session's Parquet
    codec.
    """
    folder = _new_scratch_folder(rows.sparkSession, "rows")
    _step_folders.get([]).append(folder)
    return _written(rows, folder.path, compression)


@contextmanager
def keeping_only_the_last() -> Iterator[None]:
    """On exit, delete all but the last result that this thread materialized in the block."""
    folders = []
    token = _step_folders.set(folders)
    try:
        yield
    finally:
        _step_folders.reset(token)
        _step_folders.get([]).extend(folders[-1:])
        for folder in folders[:-1]:
            folder.remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on block exit so long-running jobs do not leak files."""
    folder = _new_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _written(rows, folder.path)
    finally:
        folder.remove()


def _written(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
