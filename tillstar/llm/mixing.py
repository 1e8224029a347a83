"""Mix sources to target weights using deterministic hash-based sampling.

A source sampled at 1.4 times its size contributes every document once, plus a second copy of those
whose hash is below a threshold. The threshold comes from a histogram of sizes over the leading hash
bits, and only the bucket in which the budget is exhausted is refined with further bits. Documents
are never sorted, and the mix for a smaller budget is always a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import unique_column_name, stage, text_or_empty
from tillstar.operators.joins import union_all

_HASH_BITS = 60
_BITS_PER_PASS = 12


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``. Null is treated as its own source."""
    return doc_sizes.groupBy("source").agg(
        F.zeroifnull(F.sum("size")).alias("source_size")
    )


def source_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Allocate each budget across rows of ``source``, ``source_size`` and ``weight``.

    A budget is a multiple of the total size of all sources. Each ``target`` is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight. A source with
    a null or non-positive weight gets a target of zero. Returns one row per source and ``budget``.
    """
    if not budgets or min(budgets) < 0 or max_epochs <= 0:
        raise ValueError(
            "give at least one budget, none negative, and a positive max_epochs"
        )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = stage(sources.select("source", "source_size", weight.alias("weight")))
    size_cap = F.col("source_size") * float(max_epochs)

    def allocate_budget(budget: float) -> DataFrame:
        per_weight = _size_per_weight(sources, budget, size_cap)
        target = F.least(size_cap, F.col("weight") * per_weight).alias("target")
        return sources.select(
            "source", "source_size", F.lit(budget).alias("budget"), target
        )

    return union_all(
        allocate_budget(float(budget)) for budget in dict.fromkeys(budgets)
    )


def _size_per_weight(sources: DataFrame, budget: float, size_cap: Column) -> float:
    """Compute the size per unit of weight by water-filling until no more sources hit their cap."""
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= size_cap)
        remaining_budget = budget * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, size_cap))
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_level = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


class SourceMix:
    """Sampling thresholds that meet ``source_targets`` on rows of ``doc_id``, ``source``, ``size``.

    Documents are never split, so a source deviates from its target by at most half a document. The
    hash depends only on ``doc_id`` and ``seed``: results are reproducible under any partitioning,
    and rows of a source that share an id (including null) are sampled together as one document.
    """

    def __init__(self, doc_sizes: DataFrame, targets: DataFrame, seed: int = 0):
        self._lot = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id"), 64 - _HASH_BITS
        )
        hashed_docs = doc_sizes.filter(F.col("size") > 0).select(
            _key(), "size", self._lot.alias("lot")
        )
        self._plan = _find_sampling_thresholds(hashed_docs, targets)

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Return each row once per ``budget``, adding ``source_size``, ``target`` and ``copies``.

        Rows from a source with no target are dropped, and a source with no words gets zero copies.
        Other columns pass through, and empty input returns no rows.
        """
        keyed_docs = docs.select(
            _key(), self._lot.alias("lot"), F.struct("*").alias("row")
        )
        copies = F.col("epochs") + (F.col("lot") < F.col("threshold")).cast("int")
        columns = {
            name.lower(): F.col("row")[name].alias(name) for name in docs.columns
        }
        columns |= {name: F.col(name) for name in ("budget", "source_size", "target")}
        columns["copies"] = copies.alias("copies")
        return keyed_docs.join(self._plan, "key").select(*columns.values())

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the mix for one planned budget, with each row unchanged, once per sampled copy."""
        row_col = unique_column_name(docs, "row")
        copy_counts = self.with_copies(
            docs.select("doc_id", "source", F.struct("*").alias(row_col))
        )
        repeated_rows = F.array_repeat(row_col, F.col("copies").cast("int"))
        return copy_counts.filter(F.col("budget") == float(budget)).select(
            F.inline(repeated_rows)
        )


def _key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _find_sampling_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the full ``epochs`` and the remainder's hash ``threshold`` per source and budget."""
    epochs = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
    search_state = targets.select(
        _key(),
        "budget",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (F.col("target") - epochs * F.col("source_size")).alias("missing"),
        F.lit(0).cast("bigint").alias("threshold"),
    )
    for remaining_bits in range(_HASH_BITS, 0, -_BITS_PER_PASS):
        unfinished = search_state.filter("missing > 0")
        finished = search_state.filter("missing <= 0")
        if unfinished.isEmpty():
            break
        search_state = stage(
            finished.unionByName(
                _refine_thresholds(hashed_docs, unfinished, remaining_bits)
            )
        )
    return search_state


def _refine_thresholds(
    hashed_docs: DataFrame, search_state: DataFrame, remaining_bits: int
) -> DataFrame:
    """Resolve the next bits of each threshold from a histogram of the bucket that contains it."""
    shift = remaining_bits - _BITS_PER_PASS
    search_prefixes = search_state.withColumn(
        "prefix", F.shiftright("threshold", remaining_bits)
    )
    histogram = (
        hashed_docs.withColumn("prefix", F.shiftright("lot", remaining_bits))
        .join(search_prefixes, ["key", "prefix"], "left_semi")
        .groupBy("key", "prefix", F.shiftright("lot", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            (F.min("lot") == F.max("lot")).alias("is_one_lot"),
        )
    )
    # Each window partition holds one histogram, so it has at most 2 ** _BITS_PER_PASS rows.
    bucket_window = Window.partitionBy("key", "budget").orderBy("bucket")
    buckets = histogram.join(search_prefixes, ["key", "prefix"]).withColumns(
        {
            "missing": F.col("missing")
            - (F.sum("size").over(bucket_window) - F.col("size")),
            "is_last": F.lead("bucket").over(bucket_window).isNull(),
        }
    )
    shortfall = F.col("missing")
    has_single_hash = F.col("is_one_lot")
    boundary = buckets.filter(
        (shortfall > 0) & ((shortfall <= F.col("size")) | F.col("is_last"))
    )
    include_bucket = has_single_hash & (2 * shortfall >= F.col("size"))
    return boundary.withColumns(
        {
            "threshold": F.shiftleft(
                F.col("bucket") + include_bucket.cast("int"), shift
            ),
            "missing": F.when(has_single_hash, 0.0).otherwise(shortfall),
        }
    ).select(*search_state.columns)
