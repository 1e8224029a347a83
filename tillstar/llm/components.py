"""Connected components of duplicate graphs, which are mostly cliques and stars."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import broadcast_if_small, stage
from tillstar.operators.graph import connected_components

# Maximum number of edges a task buffers in memory, at 16 bytes each.
EDGES_AT_ONCE = 1_000_000

_CONTRACTIONS = 3


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its smallest reachable node.

    Each task contracts its edges into stars rooted at their smallest nodes, which preserves
    connectivity (local contraction; Łącki, Mirrokni and Włodarczyk, 2018). Once at most
    ``EDGES_AT_ONCE`` edges remain, a final contraction runs in a single partition. A graph that
    stays larger falls back to the general algorithm, which needs more passes but has no size limit.
    """
    bidirectional = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    contract = partial(_contract_partition, EDGES_AT_ONCE)
    for _ in range(_CONTRACTIONS):
        edges = stage(edges.mapInArrow(contract, "a long, b long"))
        if edges.count() <= EDGES_AT_ONCE:
            return (
                edges.coalesce(1)
                .mapInArrow(contract, edges.schema)
                .toDF("node", "component")
            )
        edges = (
            edges.filter("a != b")
            .select(F.inline(bidirectional))
            .hint("rebalance", "a")
        )
    return connected_components(edges)


def with_component_ids(
    nodes: DataFrame, labels: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``: the minimum id in a ``node``'s component, or its own id if unlabeled."""
    joined = nodes.join(broadcast_if_small(stage(labels)), "node", "left")
    matched = joined.filter(F.isnotnull("component"))
    min_ids = stage(
        matched.groupBy("component").agg(F.min(id_column).alias("component_id"))
    )
    return (
        joined.withColumn("component", F.coalesce("component", "node"))
        .join(broadcast_if_small(min_ids), "component", "left")
        .withColumn("component_id", F.coalesce("component_id", id_column))
        .drop("component")
    )


def local_connected_components(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node index for each of ``count`` nodes, computed in memory."""
    labels = np.arange(count)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, count = [], 0
    for batch in batches:
        if buffer and count + len(batch) > limit:
            yield _contract_edges(buffer)
            buffer, count = [], 0
        buffer.append(batch)
        count += len(batch)
    if buffer:
        yield _contract_edges(buffer)


def _contract_edges(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in "ab" for batch in batches]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[local_connected_components(len(nodes), *indices.reshape(2, -1))]
    return pa.record_batch({"a": nodes, "b": roots})
