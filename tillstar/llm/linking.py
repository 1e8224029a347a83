"""Link matching nodes within groups of any size without materialising all pairs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import apply_per_group
from tillstar.llm.components import components
from tillstar.llm.frames import broadcast_if_small, stage

# Takes a tile's payloads and returns a function that maps a row index to a mask of matching rows.
Matcher = Callable[[pa.Array], Callable[[int], np.ndarray]]

_LABELLED_SCHEMA = "group long, blocks int, hub long, node long, label long"


class LinkResult(NamedTuple):
    """Per-block node labels, plus any cross-block edges and members of unfinished groups."""

    labelled: DataFrame
    across: DataFrame | None = None
    unfinished: DataFrame | None = None

    def edges(self) -> DataFrame:
        """Return edges (``a``, ``b``) that span all matches found."""
        block_edges = _labels_to_edges(self.labelled)
        return block_edges if self.across is None else block_edges.union(self.across)

    def components(self) -> DataFrame:
        """Return each ``node``'s connected ``component``. Assumes the groups are disjoint."""
        if self.across is None:
            return self.labelled.select(
                "node", F.col("label").alias("component")
            ).distinct()
        return components(self.edges())


def link_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, finish_all: bool
) -> LinkResult:
    """Link the nodes that match, directly or transitively, within each group.

    ``members`` has ``group``, ``node``, the number of ``blocks`` needed to split the group into
    task-sized chunks, and a representative member as its ``hub``. ``payloads`` maps each ``node``
    to its ``payload``. Both are read several times and should be staged.

    Members are first compared within their block and with the hub. Near-duplicates all link to the
    hub this way and need no further comparison with each other. Members not linked to the hub are
    compared with every block. A group with more than one block of unlinked members is returned as
    ``unfinished``, unless ``finish_all`` is set.
    """
    is_hub = F.col("node") == F.col("hub")
    block_ids = F.when(is_hub, _all_bucket_ids("blocks")).otherwise(
        F.array(_hash_bucket_id("blocks"))
    )
    block_rows = payloads.join(broadcast_if_small(members), "node").withColumns(
        {"block": F.explode(block_ids), "label": F.col("node"), "probes": F.lit(True)}
    )
    labelled = stage(_merge_tiles(block_rows, ["group", "block"], matcher))

    large_groups = labelled.filter(F.col("blocks") > 1)
    is_unlinked = F.col("label") != F.col("hub")
    if large_groups.filter(is_unlinked).isEmpty():
        return LinkResult(labelled)

    n_unlinked_blocks = F.ceil(
        F.count_if(is_unlinked) * F.max("blocks") / F.count("*")
    ).cast("int")
    block_counts = large_groups.groupBy("group", "hub").agg(
        n_unlinked_blocks.alias("stray_blocks")
    )
    block_counts = stage(block_counts.filter("stray_blocks > 0"))
    large_groups = stage(
        large_groups.join(broadcast_if_small(block_counts), ["group", "hub"])
    )
    should_finish = (F.col("stray_blocks") == 1) | F.lit(finish_all)

    # Exclude the hub: it has already been compared with every member, and has one row per block.
    pending = payloads.join(
        broadcast_if_small(large_groups.filter(should_finish & ~is_hub)), "node"
    )
    probe_rows = pending.filter(is_unlinked).withColumns(
        {
            "row": _hash_bucket_id("stray_blocks"),
            "block": F.explode(_all_bucket_ids("blocks")),
        }
    )
    candidate_rows = pending.withColumns(
        {
            "row": F.explode(_all_bucket_ids("stray_blocks")),
            "block": _hash_bucket_id("blocks"),
        }
    )
    tiles = probe_rows.withColumn("probes", F.lit(True)).unionByName(
        candidate_rows.withColumn("probes", F.lit(False))
    )
    cross_block_edges = stage(
        _labels_to_edges(_merge_tiles(tiles, ["group", "row", "block"], matcher))
    )
    if finish_all or block_counts.filter(~should_finish).isEmpty():
        return LinkResult(labelled, cross_block_edges)
    unfinished_hubs = block_counts.filter(~should_finish).select("group", "hub")
    unfinished_members = large_groups.filter(~should_finish & ~is_hub).select(
        "group", "node"
    )
    return LinkResult(
        labelled, cross_block_edges, unfinished_members.union(unfinished_hubs)
    )


def _hash_bucket_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), F.col(count_col)).cast("int")


def _all_bucket_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _labels_to_edges(labelled: DataFrame) -> DataFrame:
    return (
        labelled.filter(F.col("node") != F.col("label"))
        .select("node", "label")
        .toDF("a", "b")
    )


def _merge_tiles(df: DataFrame, keys: list[str], matcher: Matcher) -> DataFrame:
    return apply_per_group(df, keys, partial(_merge_tile, matcher), _LABELLED_SCHEMA)


def _merge_tile(matcher: Matcher, tile: pa.RecordBatch) -> list[np.ndarray]:
    """Merge each probe row's matches under one label: the hub's if present, else the smallest."""
    group, blocks, hubs, nodes = (
        tile[c].to_numpy() for c in ("group", "blocks", "hub", "node")
    )
    labels = tile["label"].to_numpy().copy()
    hub = hubs[0]
    find_matches = matcher(tile["payload"])
    probes = np.flatnonzero(tile["probes"].to_numpy(zero_copy_only=False))
    for row in probes[np.argsort(nodes[probes] != hub, kind="stable")]:
        if labels[row] != hub or nodes[row] == hub:
            matched_labels = labels[find_matches(row)]
            if (matched_labels != labels[row]).any():
                labels[np.isin(labels, matched_labels)] = (
                    hub if hub in matched_labels else matched_labels.min()
                )
    return [group, blocks, hubs, nodes, labels]
