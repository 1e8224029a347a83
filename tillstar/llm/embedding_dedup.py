"""Cluster near-duplicate embeddings with a pivot-permutation index.

Each vector is represented by its nearest reference points (pivots), ordered by distance (Amato
and Savino, 2008; Tellez, Chávez and Navarro, 2013). Similar vectors share most of these pivots.
Each pivot has an inverted list of the vectors assigned to it. Two vectors are a candidate pair if
they co-occur in enough lists, and every pair is verified by cosine similarity in double precision.

Where pivots are dense, similar vectors share fewer of their nearest pivots. The number of pivots
per vector is therefore calibrated on each dataset so that pairs at the threshold become candidates.

A pair is processed only in the list of its lowest shared pivot, so it is counted once. Long lists
are split by a second shared pivot, and those still too long are compared in tiles. Tasks return
counts and a spanning forest, which avoids materializing every pair in a dense cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    lengths_to_offsets,
    apply_per_group,
)
from tillstar.llm.components import (
    components,
    local_connected_components,
    with_component_ids,
)
from tillstar.llm.frames import stage
from tillstar.operators.joins import join_aggregated
from tillstar.sources.scratch import keeping_only_the_last

_PIVOTS_PER_SQRT_N = 8
_MAX_PIVOT_COSINE = 0.9
_MAX_SCORES_PER_BATCH = 1 << 21
_TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Candidate pairs share at least ``least_shared`` pivots. Each vector is assigned its ``nearest``
    pivots, or more if needed to reach the target ``recall`` on synthetic pairs at the threshold.
    For n vectors there are ``8 * sqrt(n)`` pivots, capped at ``max_pivots`` and drawn from a sample
    at most twice that size. Tasks compare blocks of about ``block_size`` vectors.
    """

    nearest: int = 10
    least_shared: int = 2
    max_pivots: int = 16_384
    block_size: int = 1024
    seed: int = 0
    recall: float = 0.999

    def __post_init__(self):
        if not 2 <= self.least_shared <= self.nearest <= min(self.max_pivots, 100):
            raise ValueError(
                "need 2 <= least_shared <= nearest <= min(max_pivots, 100)"
            )
        if not 0 < self.recall <= 1:
            raise ValueError("recall must be in (0, 1]")


@keeping_only_the_last()
def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Candidates with cosine similarity of at least ``threshold`` are linked; identical vectors always
    are. ``n_links`` counts the other directly linked rows, including exact duplicates.
    ``component_id`` is the smallest reachable id, and ``kept`` is true if it equals ``vec_id``.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. A row with a null id has no
    links, has a null component and is kept. Rows with duplicate ids are each evaluated on their own
    vector. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("hi", "lo"))
    )
    hashed = vectors.select("vec_id", "embedding", digest.alias("digest"))
    distinct = hashed.filter(_is_valid_vector()).groupBy("digest")
    distinct = distinct.agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    distinct = stage(distinct.withColumn("node", F.monotonically_increasing_id()))

    matches = stage(_search(distinct, threshold, index))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    labels = components(matches.select("node", "label").toDF("a", "b"))
    nodes = with_component_ids(distinct, labels, "vec_id").join(
        link_counts, "node", "left"
    )

    valid_df = hashed.filter(_is_valid_vector()).join(
        nodes.select("digest", n_links, "component_id"), "digest"
    )
    invalid_df = hashed.filter(~_is_valid_vector()).withColumns(
        {"n_links": F.lit(0).cast("bigint"), "component_id": F.col("vec_id")}
    )
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return stage(
        valid_df.unionByName(invalid_df).select(
            "vec_id", "n_links", "component_id", is_canonical
        )
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return F.coalesce(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero, F.lit(False)
    )


def _search(distinct: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Return the ``links`` count and local component ``label`` per tile and linked ``node``."""
    num_vectors = distinct.count()
    pivots, holdout = _sample_pivots(distinct, num_vectors, index)
    num_probes = _estimate_num_probes(holdout[-_TRIAL_PAIRS:], pivots, threshold, index)
    broadcast_pivots = distinct.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def assign_pivots(embeddings: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            _nearest_pivots(embeddings, broadcast_pivots.value, num_probes)
        )

    indexed = stage(
        distinct.select(
            "node", "copies", "embedding", assign_pivots("embedding").alias("pivots")
        )
    )
    max_postings = num_vectors * math.comb(num_probes, 2)
    splits = min(max_postings // (len(pivots) * 2 * index.block_size) + 1, len(pivots))
    postings = indexed.select(
        "*", F.size("embedding").alias("width"), F.inline(_inverted_list_keys(splits))
    )

    keys = ["width", "pivot", "split"]
    list_sizes = postings.groupBy(*keys).count().filter(F.col("count") > 1)
    num_blocks = F.ceil(F.col("count") / index.block_size).cast("int")
    tiles = (
        join_aggregated(postings, list_sizes, keys)
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    find_links = partial(_link_tile, threshold, index.least_shared, splits)
    return apply_per_group(
        tiles, [*keys, "low", "high"], find_links, "node long, links long, label long"
    )


def _inverted_list_keys(splits: int) -> Column:
    """Return a vector's (``pivot``, ``split``) keys, bucketing its higher pivot ids into splits."""

    def build_keys(pivot: Column) -> Column:
        higher_pivots = F.filter("pivots", lambda other: other > pivot)
        split_ids = F.array_distinct(
            F.transform(higher_pivots, lambda other: other % splits)
        )
        return F.transform(
            split_ids,
            lambda split: F.struct(pivot.alias("pivot"), split.alias("split")),
        )

    return F.flatten(F.transform("pivots", build_keys))


def _sample_pivots(
    distinct: DataFrame, num_vectors: int, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivots and the remaining sampled vectors.

    Near duplicates in the sample are skipped; random vectors make up any shortfall in pivots.
    """
    num_pivots = int(
        np.clip(
            _PIVOTS_PER_SQRT_N * math.sqrt(num_vectors), index.nearest, index.max_pivots
        )
    )
    sample_key = F.xxhash64(F.lit(index.seed), "digest")
    sample_df = distinct.filter(
        F.pmod(sample_key, F.lit(max(num_vectors, 1))) < 2 * num_pivots
    ).orderBy(sample_key)
    sample = (
        sample_df.limit(2 * num_pivots)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    dim = int(np.median(sample.value_lengths())) if len(sample) else 1

    points = _to_unit_vectors(sample, dim)
    is_distinct = np.ones(len(points), bool)
    batch_size = max(_MAX_SCORES_PER_BATCH // max(len(points), 1), 1)
    for start in range(0, len(points), batch_size):
        is_close = points[start : start + batch_size] @ points.T > _MAX_PIVOT_COSINE
        is_distinct[start : start + batch_size] = ~np.tril(is_close, start - 1).any(
            axis=1
        )
    fallback = np.random.default_rng(index.seed).standard_normal(
        (num_pivots, dim), np.float32
    )
    selected = np.flatnonzero(is_distinct)[:num_pivots]
    return np.concatenate([points[selected], _l2_normalize(fallback)])[
        :num_pivots
    ], np.delete(points, selected, 0)


def _estimate_num_probes(
    points: np.ndarray, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> int:
    """Estimate the number of pivots per vector needed to reach ``index.recall`` on synthetic pairs.

    Each point is paired with a copy rotated towards its nearest point below the threshold, until
    the pair's cosine similarity equals the threshold. The pairs therefore follow the distribution
    of the real vectors and vary in the same directions.
    """
    if not len(points):
        return index.nearest
    batch_size = max(_MAX_SCORES_PER_BATCH // max(len(pivots), len(points)), 1)
    rng = np.random.default_rng([index.seed, 1])
    probe_counts = []
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        cosines = batch @ points.T
        below_threshold = cosines < threshold
        targets = points[np.where(below_threshold, cosines, -2).argmax(axis=1)]
        random_targets = rng.standard_normal(batch.shape, np.float32)
        targets = np.where(
            below_threshold.any(axis=1, keepdims=True), targets, random_targets
        )
        orthogonal = _l2_normalize(
            targets - (targets * batch).sum(axis=1, keepdims=True) * batch
        )
        rotated = threshold * batch + math.sqrt(1 - threshold**2) * orthogonal

        ranks = [np.argsort(-side @ pivots.T).argsort() for side in (batch, rotated)]
        kth = index.least_shared - 1
        probe_counts.append(np.partition(np.maximum(*ranks), kth)[:, kth] + 1)
    num_probes = np.quantile(
        np.concatenate(probe_counts), index.recall, method="higher"
    )
    return max(int(num_probes), index.nearest)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first dividing by its maximum absolute value to avoid overflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Return unit vectors of size ``dim``, zero-padding or summing by index modulo ``dim``."""
    lengths = embeddings.value_lengths().to_numpy()
    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    flat_indices = (
        row_ids * dim
        + (np.arange(len(row_ids)) - lengths_to_offsets(lengths)[row_ids]) % dim
    )
    resized = np.bincount(
        flat_indices, embeddings.flatten().to_numpy(), len(lengths) * dim
    )
    return _l2_normalize(resized.reshape(-1, dim)).astype(np.float32)


def _nearest_pivots(
    embeddings: pa.Array, pivots: np.ndarray, num_probes: int
) -> np.ndarray:
    """Return the indices of each vector's nearest pivots, ordered by increasing distance."""
    batch_size = max(_MAX_SCORES_PER_BATCH // len(pivots), 1)
    parts = []
    for start in range(0, len(embeddings), batch_size):
        distances = (
            -_to_unit_vectors(embeddings[start : start + batch_size], pivots.shape[1])
            @ pivots.T
        )
        closest = np.argpartition(distances, num_probes - 1, axis=1)[:, :num_probes]
        order = np.argsort(np.take_along_axis(distances, closest, 1), axis=1)
        parts.append(np.take_along_axis(closest, order, 1))
    return np.concatenate(parts).astype(np.int32)


def _link_tile(
    threshold: float, least_shared: int, splits: int, tile: pa.RecordBatch
) -> list[np.ndarray]:
    pivot, split, low, high = (
        tile[key][0].as_py() for key in ("pivot", "split", "low", "high")
    )
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    # Filter by cosine first: it is cheaper than comparing many pivots and prunes most vectors.
    points = _l2_normalize(list_array_to_matrix(tile["embedding"]).astype(np.float64))
    pair_mask = (left[:, None] < right) | (low != high)
    pair_mask &= points[left] @ points[right].T >= threshold
    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    pair_mask = pair_mask[np.ix_(row_mask, col_mask)]

    sorted_pivots = np.sort(list_array_to_matrix(tile["pivots"]), axis=1)
    local_ids = np.unique(sorted_pivots, return_inverse=True)[1].reshape(
        sorted_pivots.shape
    )
    inverted_index = np.zeros((local_ids.max() + 1, len(right)), bool)
    inverted_index[local_ids[right], np.arange(len(right))[:, None]] = True

    num_shared = np.zeros(
        (len(left), len(right)), np.min_scalar_type(sorted_pivots.shape[1])
    )
    for col in range(sorted_pivots.shape[1]):
        is_shared = inverted_index[local_ids[left, col]]
        pivot_id = sorted_pivots[left, col, None]
        in_other_list = (num_shared == 0) & (pivot_id != pivot) | (num_shared == 1) & (
            pivot_id % splits != split
        )
        pair_mask &= ~(is_shared & in_other_list)
        num_shared += is_shared

    a, b = np.nonzero(pair_mask & (num_shared >= least_shared))
    src = np.append(left[a], right[b])
    dst = np.append(right[b], left[a])

    links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    labels = nodes[local_connected_components(len(nodes), src, dst)]
    return [values[links > 0] for values in (nodes, links, labels)]
