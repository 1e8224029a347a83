"""Language identification by selecting the language model that best compresses a text.

Each language has a byte-level context tree, as in prediction by partial matching (Cleary and Witten,
1984; escape method C of Moffat, 1990). A byte is encoded in the longest context in which it was
observed, after an escape from each longer context, excluding the bytes those contexts ruled out.
Counts are static during scoring, so each distinct (context, byte) cost is computed only once.

A tree node is encoded as an integer: a leading 1 followed by the node's bytes. The root is 1.

Trees too large to broadcast are split. Common contexts are broadcast, while rare contexts stay in a
DataFrame that is joined with the texts' bytes. Both paths produce the same code lengths.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    to_list_array,
    chunk_bounds,
    matrix_to_list_array,
    map_text_chunks,
    valid_utf8_text,
)
from tillstar.llm.frames import (
    most_frequent,
    unique_column_name,
    stage,
    with_struct_fields,
)
from tillstar.llm.text import count_term_frequencies, raw_bytes
from tillstar.sources.scratch import keeping_only_the_last

UNDETERMINED = "und"
MAX_ORDER = 6

_ROOT = 1
_COUNTING_BYTES = 4 << 20
_SHARD_NODES = 1 << 20
_PREDICTION = {"lang_pred": "string", "score": "double", "bits_per_byte": "double"}
_PARTLY_CODED = "length long, bits array<double>, nodes array<long>, times array<long>"

# (sorted nodes, code length of each node's last byte, contexts, escape cost of each context)
ContextTree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SplitCounts:
    """Counts per ``lang`` and ``node``, split into ``common`` and ``rare`` contexts."""

    common: pa.Table
    rare: DataFrame


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language. If ``divided`` is set, the trees hold only common contexts."""

    order: int
    trees: Mapping[str, ContextTree]
    divided: SplitCounts | None = None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred``, its probability ``score`` and ``bits_per_byte``.

        Only ``text`` is read, and each row is scored independently. Ties are broken by language
        name. If the text is null or has no letters, or the model is empty, the result is ``und``
        with a score of 0 and null ``bits_per_byte``. Other columns pass through, and empty input
        returns no rows.
        """
        if self.divided is not None:
            return _predict_by_join(self, docs)
        trees_bc = docs.sparkSession.sparkContext.broadcast(dict(self.trees))
        order = self.order
        return_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _PREDICTION.items()
        )
        prediction = map_text_chunks(
            lambda texts: _predict(trees_bc.value, order, texts), return_schema
        )
        return with_struct_fields(docs, prediction, list(_PREDICTION))


def fit_languages(
    docs: DataFrame, order: int = 3, max_nodes: int = 1 << 21
) -> LanguageModels:
    """Fit one model per ``lang`` from contexts of up to ``order`` bytes in the lowercased ``text``.

    Rows with a null ``lang`` are skipped, and rows are not deduplicated. The trees are broadcast, so
    if they exceed ``max_nodes`` nodes in total, the rarest contexts stay in a DataFrame and
    prediction requires shuffles. No counts are pruned. Root contexts, which have at most 256 nodes
    each, are always broadcast.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labelled_df = docs.filter(F.isnotnull("lang")).select(
        "lang", valid_utf8_text().alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_nodes, order), "lang string, node long, count long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("lang", "node").agg(F.sum("count").alias("count"))
    )
    if counts_df.count() <= max_nodes:
        return LanguageModels(order, _build_context_trees(counts_df.toArrow()))

    # A context is never more frequent than its suffixes, so they are broadcast whenever it is.
    context = F.shiftright("node", 8)
    weighted_df = counts_df.withColumn("own", F.col("count"))
    weighted_df = stage(
        weighted_df.withColumn("count", F.sum("own").over(Window.partitionBy(context)))
    )
    common_df = (
        most_frequent(weighted_df, max_nodes)
        .union(weighted_df.filter(context == _ROOT))
        .distinct()
    )
    common_df = stage(common_df.select("lang", "node", F.col("own").alias("count")))
    split_counts = SplitCounts(
        common_df.toArrow(), stage(counts_df.join(common_df, ["lang", "node"], "anti"))
    )
    return LanguageModels(
        order, _build_context_trees(split_counts.common), split_counts
    )


def _build_context_trees(counts: pa.Table) -> dict[str, ContextTree]:
    table, trees = counts.sort_by("node"), {}
    for lang in sorted(pc.unique(table["lang"]).to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = _counts_to_context_tree(
            lang_counts["node"].to_numpy(), lang_counts["count"].to_numpy()
        )
    return trees


def _max_order_nodes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a node per byte, with up to ``order`` bytes of context, and each text's byte length."""
    data, offsets = raw_bytes(pc.utf8_lower(texts))
    nodes = data.astype(np.int64)
    for lag in range(1, order + 1):
        nodes[lag:] |= data[:-lag].astype(np.int64) << 8 * lag
    nodes |= 1 << 8 * (order + 1)
    lengths = np.diff(offsets)
    for position in range(order):
        indices = offsets[:-1][lengths > position] + position
        sentinel = 1 << 8 * (position + 1)
        nodes[indices] = nodes[indices] % sentinel + sentinel
    return nodes, lengths


def _drop_oldest_byte(nodes: np.ndarray) -> np.ndarray:
    """Return each node with its oldest byte removed."""
    sentinels = 256 ** np.arange(MAX_ORDER + 2)
    sentinel = sentinels[np.searchsorted(sentinels, nodes, side="right") - 2]
    return nodes % sentinel + sentinel


def _has_context(nodes: np.ndarray) -> np.ndarray:
    return nodes >> 8 > 1


def _count_nodes(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for start, end in chunk_bounds(texts, _COUNTING_BYTES):
                max_order_nodes, _ = _max_order_nodes(texts[start:end], order)
                nodes, counts = np.unique(max_order_nodes, return_counts=True)
                while len(nodes):
                    langs = pa.repeat(lang, len(nodes))
                    yield pa.record_batch(
                        {"lang": langs, "node": nodes, "count": counts}
                    )
                    has_context = _has_context(nodes)
                    nodes, inverse = np.unique(
                        _drop_oldest_byte(nodes[has_context]), return_inverse=True
                    )
                    counts = np.bincount(inverse, counts[has_context]).astype(np.int64)


def _counts_to_context_tree(nodes: np.ndarray, counts: np.ndarray) -> ContextTree:
    """Convert node counts to a context tree of code lengths.

    A context's escape count is its number of distinct bytes. Those bytes are then excluded from the
    next shorter context, which reduces every code length there by the same amount. That reduction
    is included in the escape cost.
    """
    contexts, context_idx, num_distinct = np.unique(
        nodes >> 8, return_inverse=True, return_counts=True
    )
    context_totals = np.bincount(context_idx, counts) + num_distinct
    probs = counts / context_totals[context_idx]

    backoff_probs = np.full(len(nodes), 1 / 256)
    has_context = _has_context(nodes)
    backoff_probs[has_context] = probs[
        np.searchsorted(nodes, _drop_oldest_byte(nodes[has_context]))
    ]
    remaining_mass = 1 - np.bincount(context_idx, backoff_probs)
    return (
        nodes,
        -np.log2(probs),
        contexts,
        -np.log2(num_distinct / context_totals / remaining_mass),
    )


def _find_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _code_lengths(tree: ContextTree, query_nodes: np.ndarray) -> np.ndarray:
    """Return the code length, in bits, of each node's last byte given its context."""
    nodes, byte_bits, contexts, escape_bits = tree
    bits = np.zeros(len(query_nodes))
    pending = np.arange(len(query_nodes))
    while len(pending):
        indices, found = _find_sorted_keys(nodes, query_nodes)
        bits[pending[found]] += byte_bits[indices[found]]
        pending = pending[~found]
        query_nodes = query_nodes[~found]

        indices, found = _find_sorted_keys(contexts, query_nodes >> 8)
        bits[pending[found]] += escape_bits[indices[found]]
        has_context = _has_context(query_nodes)
        bits[pending[~has_context]] += 8
        pending = pending[has_context]
        query_nodes = _drop_oldest_byte(query_nodes[has_context])
    return bits


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _predict(trees: Mapping[str, ContextTree], order: int, texts: pa.Array) -> pa.Array:
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    is_scorable = _has_letter(texts) & bool(trees)
    if is_scorable.any():
        nodes, lengths = _max_order_nodes(texts.filter(is_scorable), order)
        encoded = pa.array(nodes).dictionary_encode()
        unique_nodes = encoded.dictionary.to_numpy()
        node_idx = encoded.indices.to_numpy()
        costs = np.stack([_code_lengths(tree, unique_nodes) for tree in trees.values()])
        starts = np.cumsum(lengths) - lengths
        bits = np.stack(
            [np.add.reduceat(cost.take(node_idx), starts) for cost in costs]
        )
        langs[is_scorable] = np.array(list(trees), object)[bits.argmin(axis=0)]
        scores[is_scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        bits_per_byte[is_scorable] = bits.min(axis=0) / lengths
    columns = [
        pa.array(langs, pa.string()),
        pa.array(scores),
        pa.array(bits_per_byte, mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(columns, list(_PREDICTION))


@keeping_only_the_last()
def _predict_by_join(models: LanguageModels, docs: DataFrame) -> DataFrame:
    """Score each distinct text on the broadcast contexts, then join in the rare-context costs."""
    trees_bc = docs.sparkSession.sparkContext.broadcast(dict(models.trees))
    order = models.order
    digest = F.unhex(F.sha2(valid_utf8_text(), 256))
    join_key = unique_column_name(docs, "_digest")
    texts_df = docs.select(digest.alias(join_key), "text").dropDuplicates([join_key])
    partial_scores = map_text_chunks(
        lambda chunk: _score_common_contexts(trees_bc.value, order, chunk),
        _PARTLY_CODED,
    )
    partial_df = stage(
        texts_df.select(join_key, partial_scores.alias("partly")).select(
            join_key, "partly.*"
        )
    )

    rare_df = partial_df.select(
        join_key, F.inline(F.arrays_zip("nodes", "times"))
    ).toDF(join_key, "node", "times")
    rare_costs_df = _rare_code_lengths(
        models.divided, stage(rare_df.select("node").distinct())
    )
    common_df = partial_df.filter("length > 0").select(
        join_key, "length", "bits", F.lit(1).alias("times")
    )
    costs_df = common_df.unionByName(
        rare_df.join(stage(rare_costs_df), "node"), allowMissingColumns=True
    )
    bit_sums = (
        F.sum(F.col("times") * F.col("bits")[i]) for i in range(len(models.trees))
    )
    totals_df = costs_df.groupBy(join_key).agg(
        F.max("length").alias("length"), F.array(*bit_sums).alias("bits")
    )

    min_bits = F.array_min("bits")
    lang = F.element_at(
        F.lit(list(models.trees)), F.array_position("bits", min_bits).cast("int")
    )
    score = 1 / F.aggregate(
        "bits", F.lit(0.0), lambda acc, x: acc + F.pow(2, min_bits - x)
    )
    prediction, undetermined = (
        F.struct(
            *(
                F.lit(v).cast(dtype).alias(n)
                for v, (n, dtype) in zip(row, _PREDICTION.items())
            )
        )
        for row in ((lang, score, min_bits / F.col("length")), (UNDETERMINED, 0, None))
    )
    pred_col = unique_column_name(docs, "_prediction")
    predictions_df = stage(totals_df.select(join_key, prediction.alias(pred_col)))
    joined_df = docs.withColumn(join_key, digest).join(predictions_df, join_key, "left")
    return with_struct_fields(
        joined_df, F.coalesce(pred_col, undetermined), list(_PREDICTION)
    ).drop(join_key, pred_col)


def _score_common_contexts(
    trees: Mapping[str, ContextTree], order: int, texts: pa.Array
) -> pa.Array:
    """Return each text's length, per-language bits for common contexts, and unscored nodes.

    Unscored nodes are deduplicated and returned with their counts. A text with no letters is
    treated as empty.
    """
    nodes, lengths = _max_order_nodes(pc.if_else(_has_letter(texts), texts, ""), order)
    encoded = pa.array(nodes).dictionary_encode()
    unique_nodes = encoded.dictionary.to_numpy()
    text_idx = np.repeat(np.arange(len(texts)), lengths)
    rows, node_idx, counts = count_term_frequencies(
        text_idx, encoded.indices.to_numpy()
    )
    is_common = np.any(
        [_find_sorted_keys(tree[2], unique_nodes >> 8)[1] for tree in trees.values()],
        axis=0,
    )
    costs = (_code_lengths(tree, unique_nodes) * is_common for tree in trees.values())
    bits = np.stack(
        [np.bincount(rows, cost[node_idx] * counts, len(texts)) for cost in costs],
        axis=1,
    )

    is_rare = ~is_common[node_idx]
    sizes = np.bincount(rows[is_rare], minlength=len(texts))
    rare_columns = [
        to_list_array(values[is_rare], sizes)
        for values in (unique_nodes[node_idx], counts)
    ]
    columns = [
        pa.array(lengths),
        matrix_to_list_array(bits.astype(np.float64)),
        *rare_columns,
    ]
    return pa.StructArray.from_arrays(columns, ["length", "bits", "nodes", "times"])


def _rare_code_lengths(counts: SplitCounts, query_df: DataFrame) -> DataFrame:
    """Compute per-language ``bits`` for each rare-context ``node`` in ``query_df``.

    Nodes are hash-partitioned into shards by branch key, so a shard plus the common counts contains
    every context that its bytes can escape to.
    """
    broadcast = query_df.sparkSession.sparkContext.broadcast
    common_bc = broadcast(counts.common)
    contexts_bc = broadcast(np.unique(counts.common["node"].to_numpy() >> 8))

    @F.arrow_udf("long")
    def get_branch_key(nodes: pa.Array) -> pa.Array:
        return pa.array(_branch_keys(contexts_bc.value, nodes.to_numpy()))

    def score_shard(shard_counts: pa.Table, queries: pa.Table) -> pa.Table:
        shard_counts = shard_counts.select(common_bc.value.column_names).cast(
            common_bc.value.schema
        )
        trees = _build_context_trees(pa.concat_tables([common_bc.value, shard_counts]))
        nodes = queries["node"].to_numpy()
        bits = np.stack([_code_lengths(tree, nodes) for tree in trees.values()], axis=1)
        return pa.table({"node": nodes, "bits": matrix_to_list_array(bits)})

    num_shards = (counts.rare.count() + query_df.count()) // _SHARD_NODES + 1
    counts_by_shard, queries_by_shard = (
        df.withColumn(
            "shard", F.pmod(F.xxhash64(get_branch_key("node")), num_shards)
        ).groupBy("shard")
        for df in (counts.rare, query_df)
    )
    return counts_by_shard.cogroup(queries_by_shard).applyInArrow(
        score_shard, "node long, bits array<double>"
    )


def _branch_keys(common_contexts: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the shortest suffix of each node's rare context that is not in ``common_contexts``."""
    branches = nodes >> 8
    pending = np.arange(len(nodes))
    while len(pending):
        suffixes = _drop_oldest_byte(branches[pending])
        is_rare = ~_find_sorted_keys(common_contexts, suffixes)[1]
        pending = pending[is_rare]
        branches[pending] = suffixes[is_rare]
    return branches
