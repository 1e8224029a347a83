"""Exact set overlap joins for items that share groups, such as books sharing baskets or readers.

The input contains distinct (``item``, ``group``) memberships. A self-join on group is quadratic in
the size of the largest group, so both operators use prefix filtering (Chaudhuri, Ganti and Kaushik,
2006). Groups are ordered by ascending size. Two items that share several groups must share one that
is not among the largest of either, so the largest groups never generate candidate pairs. They are
only looked up to complete the counts of candidates generated by other groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_aggregated
from tillstar.operators.ordering import with_row_number
from tillstar.sources.scratch import materialize

# After prefix filtering, each group is self-joined in tiles of about this many items per side.
TILE_SIDE = 512
# Groups above this size generate a similarity candidate only if no smaller group is guaranteed to.
CROWDED_GROUP = 64


def find_frequent_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` sharing at least two groups, counted in ``shared``."""
    ranked = materialize(_with_group_rank(memberships).filter(F.col("rank.size") > 1))
    max_ranks = ranked.groupBy("item").agg(F.max("rank").alias("largest"))
    prefixes = join_aggregated(ranked, max_ranks, "item").filter(
        F.col("rank") < F.col("largest")
    )
    candidates = _meetings(
        prefixes.select(
            "group",
            F.struct("largest", "item").alias("member"),
            F.lit(True).alias("leads"),
        ),
        F.col("a") < F.col("b"),
    )
    counts = candidates.groupBy("a", F.col("b.item").alias("item")).agg(
        F.count("*").alias("met")
    )

    # The count can miss only one shared group: the smaller of the two items' largest groups.
    membership_flags = ranked.select("item", "group", F.lit(1).alias("present"))
    joined = counts.withColumn("group", F.col("a.largest.group")).join(
        membership_flags, ["item", "group"], "left"
    )
    return joined.select(
        F.least("a.item", "item").alias("item_a"),
        F.greatest("a.item", "item").alias("item_b"),
        (F.col("met") + F.zeroifnull("present")).alias("shared"),
    ).filter(F.col("shared") >= 2)


def find_similar_pairs(
    memberships: DataFrame, threshold: float, min_groups: int
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` whose groups have Jaccard ``similarity`` >= threshold.

    Only items in at least ``min_groups`` groups are considered. ``size_a`` and ``size_b`` are the
    items' group counts.
    """
    sizes = memberships.groupBy("item").agg(F.count("*").alias("size"))
    eligible = join_aggregated(
        memberships, sizes.filter(F.col("size") >= min_groups), "item"
    )
    ranked = materialize(_with_group_rank(eligible))
    candidates = _generate_candidate_pairs(ranked, threshold, min_groups)

    # Compute the exact overlap by probing with the groups of ``a``, the smaller item.
    groups = ranked.select("item", "group")
    overlaps = (
        candidates.withColumn("item", F.col("a.item"))
        .join(groups, "item")
        .withColumn("item", F.col("b.item"))
        .join(groups, ["item", "group"], "left_semi")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    similarity = F.col("shared") / (F.col("a.size") + F.col("b.size") - F.col("shared"))
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    return overlaps.filter(similarity >= threshold).select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        similarity.alias("similarity"),
    )


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: float, min_groups: int
) -> DataFrame:
    """Return a superset of the similar pairs, as (item, size) structs ``a`` and ``b``.

    A similar pair shares at least ``min_overlap`` groups. At the first shared group, both items
    have at least that many groups remaining, at the second one fewer, and so on. Requiring matches
    on the first quarter of these avoids verifying popular items that share a few groups by chance.

    These extra matches are not generated in groups larger than ``CROWDED_GROUP``, and the required
    count is relaxed for any that could fall there. As a result, a few groups containing most items
    generate only the pairs that those groups alone make similar.
    """

    def min_overlap(size_a: Column, size_b: Column) -> Column:
        return F.ceil((size_a + size_b) * (threshold / (1 + threshold)) - 1e-6)

    def min_remaining(overlap: Column, is_large: Column) -> Column:
        return overlap - F.when(is_large, 0).otherwise(F.floor(overlap / 4))

    size = F.col("size")
    is_large = F.col("rank.size") > CROWDED_GROUP
    large_group_counts = ranked.groupBy("item").agg(
        F.count_if(is_large).alias("crowds")
    )
    numbered = with_row_number(ranked, ["rank"], "position", within=["item"])
    overlap_lower_bound = min_overlap(
        size, F.greatest(size * threshold, F.lit(min_groups))
    )
    prefixes = numbered.withColumn("left", size - F.col("position") + 1).filter(
        (F.col("rank.size") > 1)
        & (F.col("left") >= min_remaining(overlap_lower_bound, is_large))
    )
    member = F.struct(
        "size", "item", "left", "crowds", is_large.alias("in_crowd")
    ).alias("member")
    required_overlap = min_overlap(F.col("a.size"), F.col("b.size"))
    smaller_item_bound = min_remaining(min_overlap(size, size), is_large)
    matches = _meetings(
        join_aggregated(prefixes, large_group_counts, "item").select(
            "group", member, (F.col("left") >= smaller_item_bound).alias("leads")
        ),
        (F.col("a") < F.col("b"))
        & (F.col("a.size") >= required_overlap)
        & (
            F.least("a.left", "b.left")
            >= min_remaining(required_overlap, F.col("a.in_crowd"))
        ),
    )
    pair_cols = [F.struct(f"{side}.item", f"{side}.size").alias(side) for side in "ab"]
    counts = matches.groupBy(
        *pair_cols, F.least("a.crowds", "b.crowds").alias("crowds")
    ).count()
    min_matches = F.least(
        1 + F.floor(required_overlap / 4), required_overlap - F.col("crowds")
    )
    return counts.filter(F.col("count") >= min_matches).select("a", "b")


def _with_group_rank(memberships: DataFrame) -> DataFrame:
    """Add ``rank``, a (size, group) struct that orders groups by ascending size."""
    rank = F.struct(F.count("*").alias("size"), "group").alias("rank")
    return join_aggregated(memberships, memberships.groupBy("group").agg(rank), "group")


def _meetings(prefixes: DataFrame, can_pair: Column) -> DataFrame:
    """Self-join each ``group`` in tiles and return the ``member`` pairs that satisfy ``can_pair``.

    ``a`` is a member whose ``leads`` flag is true, and ``b`` is any member of the same group.
    """
    prefixes = materialize(prefixes)
    grid_sizes = prefixes.groupBy("group").agg(
        F.ceil(F.count_if("leads") / TILE_SIDE).alias("rows"),
        F.ceil(F.count("*") / TILE_SIDE).alias("columns"),
    )
    members = join_aggregated(prefixes, grid_sizes.filter(F.col("rows") > 0), "group")

    def hash_bucket(axis: str) -> Column:
        return F.pmod(F.xxhash64("member"), F.col(f"{axis}s")).alias(axis)

    def replicate(axis: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{axis}s") - 1)).alias(axis)

    probes = members.filter("leads")
    left = probes.select(
        "group", hash_bucket("row"), replicate("column"), F.col("member").alias("a")
    )
    right = members.select(
        "group", replicate("row"), hash_bucket("column"), F.col("member").alias("b")
    )
    # Prevent a broadcast: Spark's size estimate ignores the rows replicated across tiles.
    pairs = left.join(right.hint("merge"), ["group", "row", "column"])
    return pairs.filter(can_pair).select("a", "b")
