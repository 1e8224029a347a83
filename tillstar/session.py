"""Spark session setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings never affect results, but the jobs rely on them for performance at scale.
SCALE_SETTINGS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow splitting as soon as a partition exceeds the target partition size.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Apply per-group limits before the shuffle, up to the maximum limit allowed in a request.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    # Keep streaming state off the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_scale_settings(spark: SparkSession) -> SparkSession:
    """Apply any ``SCALE_SETTINGS`` that are not already set on the session."""
    for name, value in SCALE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from spark-submit."""
    defaults = {
        "spark.app.name": "tillstar",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # A run builds hundreds of plans, so skip call-site tracking and reuse generated code.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return apply_scale_settings(
        SparkSession.builder.config(map={**defaults, **(settings or {})}).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent actions concurrently, so small jobs can use slots a large job leaves idle.

    All actions finish before the first error, if any, is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inherit_job_group(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}


def map_concurrently(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``action`` for each key using ``run_concurrently``."""
    return run_concurrently(spark, {key: partial(action, key) for key in keys})
