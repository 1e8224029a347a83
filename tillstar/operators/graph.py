"""Iterative graph algorithms built from joins and aggregates, without adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_aggregated
from tillstar.sources.scratch import keeping_only_the_last, materialize

_PASSES_BY_ID = 2
_JUMPS_PER_PASS = 3
_ITERATIONS_PER_PLAN = 5


@keeping_only_the_last()
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its smallest reachable node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    neighbour with the lowest hash until no edges remain. Each pass shrinks the graph by a constant
    fraction, so even a long chain needs only a logarithmic number of passes. The first passes use
    the id instead of a hash, which contracts a star of any size centred on its lowest id in one
    pass. Node ids are bigints; nodes with only self-loops are excluded.
    """
    mappings = []
    remaining = materialize(_normalize_edges(edges))
    while not remaining.isEmpty():
        mapping = _find_min_neighbours(remaining, passes_done=len(mappings))
        mappings.append(mapping)
        remaining = materialize(
            _normalize_edges(_moved(_moved(remaining, "a", mapping), "b", mapping))
        )
    if not mappings:
        return remaining.toDF("node", "component")

    roots = mappings.pop()
    while mappings:
        roots = _moved(mappings.pop(), "into", roots)
    roots = materialize(roots)
    components = roots.groupBy("into").agg(F.min("node").alias("component"))
    return materialize(
        join_aggregated(roots, components, "into").select("node", "component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, passes_done: int) -> DataFrame:
    """Map each ``node`` to ``into``, the minimum of itself and its neighbours by id or hash."""
    sort_key_a, sort_key_b = (
        (
            F.col(endpoint)
            if passes_done < _PASSES_BY_ID
            else F.xxhash64(endpoint, F.lit(passes_done))
        )
        for endpoint in "ab"
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(sort_key_a <= sort_key_b, F.col("a"))
        .otherwise(F.col("b"))
        .alias("into"),
        F.least(sort_key_a, sort_key_b).alias("lot"),
    )
    return endpoints.groupBy("node").agg(F.min_by("into", "lot").alias("into"))


def _moved(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.select(F.col("node").alias(column), F.col("into").alias("_moved"))
    joined = join_aggregated(df, targets, column, "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).select(*df.columns)


@keeping_only_the_last()
def follow_chains(steps: DataFrame) -> DataFrame:
    """Follow the single ``next`` pointer of each ``node`` until reaching a terminal node.

    Returns ``node``, its terminal node ``end`` and the number of ``hops``; the last two are null if
    the path enters a cycle. Uses pointer jumping, so the distance covered grows geometrically with
    each pass. If a pass completes no path, all remaining paths lead to cycles.
    """
    paths = materialize(
        steps.select(
            "node",
            "next",
            F.lit(1).cast("bigint").alias("hops"),
            F.lit(False).alias("done"),
        )
    )
    num_pending, prev_pending = paths.count(), None
    while num_pending not in (0, prev_pending):
        successors = paths.toDF("next", "further", "further_hops", "further_done")
        for _ in range(_JUMPS_PER_PASS):
            paths = paths.join(successors, "next", "left").select(
                "node",
                F.coalesce("further", "next").alias("next"),
                (F.col("hops") + F.zeroifnull("further_hops")).alias("hops"),
                F.coalesce("further_done", F.lit(True)).alias("done"),
            )
        paths = materialize(paths)
        num_pending, prev_pending = paths.filter(~F.col("done")).count(), num_pending
    done = F.col("done")
    return paths.select(
        "node",
        F.when(done, F.col("next")).alias("end"),
        F.when(done, F.col("hops")).alias("hops"),
    )


@keeping_only_the_last()
def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from edges (``source``, ``target``, ``weight``).

    All nodes share a base score: the teleport term plus the contribution of dangling nodes. It is
    stored once, on a sentinel node with a null id. Each iteration then reads the scores only once,
    with one join and one aggregate, so several iterations fit in one query plan.
    """
    nodes = materialize(nodes.select("node"))
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(
        _build_transition_weights(nodes, materialize(edges), num_nodes)
    )

    def build_sentinel(score: float) -> DataFrame:
        null_node = F.lit(None).cast(nodes.schema["node"].dataType).alias("node")
        return nodes.sparkSession.range(0, 1, 1, 1).select(
            null_node, F.lit(score).alias("score")
        )

    scores = materialize(build_sentinel(1 / num_nodes))
    teleport = build_sentinel((1 - damping) / num_nodes)
    join_condition = F.col("source").eqNullSafe(F.col("node"))
    contribution = (damping * F.col("score") * F.col("share")).alias("score")
    for iteration in range(1, iterations + 1):
        inflow = transitions.join(scores.hint("rebalance"), join_condition)
        inflow = inflow.select(F.col("target").alias("node"), contribution).unionByName(
            teleport
        )
        scores = inflow.groupBy("node").agg(F.sum("score").alias("score"))
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            scores = materialize(scores)

    base_score = scores.filter(F.col("node").isNull()).select("score").scalar()
    scored = nodes.join(scores, "node", "left")
    return materialize(scored.withColumn("score", F.zeroifnull("score") + base_score))


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, num_nodes: int
) -> DataFrame:
    """Compute the ``share`` of each ``source`` node's score that is passed to each ``target``.

    A null id is the sentinel node that holds the base score.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_shares = join_aggregated(edges, out_weights, "source").select(
        "source", "target", (F.col("weight") / F.col("outgoing")).alias("share")
    )
    dangling_nodes = nodes.toDF("source").join(out_weights, "source", "left_anti")
    transitions = edge_shares.unionByName(
        dangling_nodes.withColumn("share", F.lit(1 / num_nodes)),
        allowMissingColumns=True,
    )
    sentinel_transitions = transitions.groupBy("target").agg(
        F.sum("share").alias("share")
    )
    return transitions.unionByName(sentinel_transitions, allowMissingColumns=True)
