"""Cluster near-duplicate documents with a chosen-path set-similarity join.

The join follows Christiani, Pagh and Sivertsen (2018). All documents start at the root of a tree.
Each node samples a few MinHash functions and, for each one, routes every document to the child
keyed by its MinHash value. Two documents reach the same child with probability equal to their
similarity, so a node samples ``1 / threshold`` functions on average: similar pairs stay together
while dissimilar pairs are separated. Sufficiently small nodes are compared exhaustively, and
independent trees are added until the target recall is reached.

The trees compare only sketches and produce candidate groups. Each document's full shingle set is
then sent once to its group, where every link is verified by exact Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    map_text_chunks,
)
from tillstar.llm.components import components, with_component_ids
from tillstar.llm.frames import broadcast_if_small, stage
from tillstar.llm.linking import link_groups
from tillstar.llm.text import slice_by_offsets, raw_bytes, split_words
from tillstar.operators.joins import union_all
from tillstar.sources.scratch import keeping_only_the_last

MINHASHES = 128
LEVELS_PER_PASS = 4
PASSES = 3
MAX_TREES = 200

_SHINGLES_PER_BLOCK = 1 << 20
_DOCUMENTS_PER_BLOCK = 1024
_SKETCH = "n_shingles long, digest binary, minhashes array<int>, payload binary"


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    leaf_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each document is ASCII-lowercased and represented as a set of 64-bit hashed shingles of
    ``shingle_words`` words; a shorter text is a single shingle. Documents whose Jaccard similarity
    is at least ``threshold`` are linked. A pair right at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and identical sets always.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it
    equals the row's own id.

    Null texts and texts without words are never linked. Neither are rows with a null id, which get
    a null component and are kept. Rows that share an id are each evaluated on their own text. Other
    columns are ignored, and empty input returns no rows.
    """
    flagged = _flag_near_duplicates(
        docs, threshold, shingle_words, recall, leaf_size, seed
    )
    return flagged.drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    leaf_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the input rows that ``near_duplicates`` marks as ``kept``, unchanged."""
    flagged = _flag_near_duplicates(
        docs, threshold, shingle_words, recall, leaf_size, seed
    )
    duplicates = broadcast_if_small(
        flagged.filter(~F.col("kept")).select("doc_id", "version")
    )
    join_condition = [
        docs["doc_id"] == duplicates["doc_id"],
        F.xxhash64(docs["text"]) == duplicates["version"],
    ]
    return docs.join(duplicates, join_condition, "left_anti")


def plan_search(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of trees and the minimum number of equal MinHashes for a candidate pair.

    For a pair at the threshold, the number of equal MinHashes is binomially distributed. A tenth of
    the false-negative budget goes to pairs with too few. For the rest, the paths that keep the pair
    together form a branching process, which must survive in at least one tree.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in [0.5, 1] and recall in (0, 1)")
    n_equal = np.arange(MINHASHES + 1)
    binomial_coeffs = np.array(
        [math.comb(MINHASHES, count) for count in n_equal], float
    )
    pmf = (
        binomial_coeffs * threshold**n_equal * (1 - threshold) ** (MINHASHES - n_equal)
    )
    least_equal = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 10, side="right"))

    extra_branch_prob, min_branches = math.modf(1 / threshold)
    extinction_prob = np.zeros(MINHASHES + 1)
    for _ in range(LEVELS_PER_PASS * PASSES):
        branch_miss_prob = 1 - n_equal / MINHASHES * (1 - extinction_prob)
        extinction_prob = branch_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    extinction_prob[:least_equal] = 1
    for n_trees in range(1, MAX_TREES + 1):
        if pmf @ extinction_prob**n_trees <= 1 - recall:
            return n_trees, least_equal
    raise ValueError(f"a recall of {recall} needs more than {MAX_TREES} trees")


@keeping_only_the_last()
def _flag_near_duplicates(
    docs: DataFrame,
    threshold: float,
    width: int,
    recall: float,
    leaf_size: int,
    seed: int,
) -> DataFrame:
    n_trees, least_equal = plan_search(threshold, recall)
    if min(width, leaf_size) < 1:
        raise ValueError("shingle_words and leaf_size must be at least 1")
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    sketch = map_text_chunks(partial(_compute_sketches, width, seed), _SKETCH).alias(
        "sketch"
    )
    doc_sketches = stage(
        texts.select("doc_id", "version", sketch).select(
            "doc_id", "version", "sketch.*"
        )
    )

    can_link = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    first_doc = F.min(
        F.struct("doc_id", "version", "n_shingles", "minhashes", "payload")
    )
    deduplicated = (
        doc_sketches.filter(can_link).groupBy("digest").agg(first_doc.alias("first"))
    )
    node_id = F.monotonically_increasing_id().alias("node")
    distinct_sets = stage(deduplicated.select(node_id, "digest", "first.*"))

    candidate_groups = _find_candidate_groups(
        distinct_sets, threshold, n_trees, least_equal, leaf_size, seed
    )
    confirmed = _confirmed_components(
        texts, distinct_sets, candidate_groups, threshold, width
    )
    component_ids = with_component_ids(
        distinct_sets.select("node", "digest", "doc_id"), confirmed, "doc_id"
    )

    doc_sketches = doc_sketches.select("doc_id", "version", "n_shingles", "digest")
    linked = doc_sketches.filter(can_link).join(
        component_ids.drop("node", "doc_id"), "digest"
    )
    unlinkable = doc_sketches.filter(~can_link).withColumn(
        "component_id", F.col("doc_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return stage(
        unlinkable.unionByName(linked).drop("digest").withColumn("kept", is_kept)
    )


def _find_candidate_groups(
    distinct_sets: DataFrame,
    threshold: float,
    n_trees: int,
    least_equal: int,
    leaf_size: int,
    seed: int,
) -> DataFrame:
    """Return each ``node`` that has a candidate match, with its ``group`` and ``centrality``.

    Centrality is the total size of the tree nodes that contain a document. It is highest for the
    document most similar to the rest of its candidate group.
    """
    roots = F.transform(
        F.sequence(F.lit(1), F.lit(n_trees)), lambda t: F.xxhash64(F.lit(seed), t)
    )
    minhashes = distinct_sets.select("node", "minhashes")
    sketches = distinct_sets.select("node", "payload")
    paths = minhashes.withColumn("group", F.explode(roots))
    passes, edges = [], []
    matcher = partial(_sketch_matcher, least_equal)
    while True:
        passes.append(stage(_shared_tree_nodes(_descend(paths, threshold), leaf_size)))
        link_result = link_groups(
            passes[-1], sketches, matcher, finish_all=len(passes) == PASSES
        )
        edges.append(link_result.edges())
        if link_result.unfinished is None:
            break
        paths = stage(
            minhashes.join(broadcast_if_small(link_result.unfinished), "node")
        )

    centrality = passes[0].groupBy("node").agg(F.sum("size").alias("centrality"))
    return (
        stage(components(union_all(edges)))
        .toDF("node", "group")
        .join(centrality, "node")
    )


def _descend(paths: DataFrame, threshold: float) -> DataFrame:
    """Route each document ``LEVELS_PER_PASS`` levels down from its tree node (``group``)."""
    for _ in range(LEVELS_PER_PASS):
        uniform_draw = F.pmod(F.xxhash64("group"), F.lit(1 << 20)) / (1 << 20)
        branches = F.sequence(
            F.lit(1), F.floor(1 / threshold + uniform_draw).cast("int")
        )
        hash_index = F.pmod(F.xxhash64("group", "branch"), F.lit(MINHASHES)).cast("int")
        child = F.xxhash64("group", "branch", F.get("minhashes", hash_index))
        paths = paths.withColumn("branch", F.explode(branches)).withColumn(
            "group", child
        )
    return paths.select("group", "node")


def _shared_tree_nodes(paths: DataFrame, leaf_size: int) -> DataFrame:
    """Return the members of multi-document tree nodes, deduplicating nodes by member set.

    Nodes larger than ``leaf_size`` are not deduplicated, since each may branch differently.
    """
    tree_nodes = paths.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("hub"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    dedup_key = F.when(F.col("size") <= leaf_size, F.col("roster")).otherwise(
        F.col("group")
    )
    distinct_nodes = (
        tree_nodes.filter(F.col("size") > 1)
        .groupBy(dedup_key.alias("roster"), "size", "hub")
        .agg(F.min("group").alias("group"))
        .withColumn("blocks", F.ceil(F.col("size") / leaf_size).cast("int"))
        .drop("roster")
    )
    return paths.join(broadcast_if_small(stage(distinct_nodes)), "group")


def _confirmed_components(
    texts: DataFrame,
    distinct_sets: DataFrame,
    candidate_groups: DataFrame,
    threshold: float,
    width: int,
) -> DataFrame:
    """Split candidate groups into connected components using exact Jaccard similarity."""
    members = stage(
        candidate_groups.join(
            distinct_sets.select("node", "doc_id", "version", "n_shingles"), "node"
        )
    )
    member_keys = broadcast_if_small(members.select("doc_id", "version", "node"))
    member_texts = texts.join(member_keys, ["doc_id", "version"]).dropDuplicates(
        ["node"]
    )
    shingles = map_text_chunks(
        lambda chunk: to_list_array(*_shingle_sets(width, chunk)), "array<bigint>"
    )
    payloads = stage(member_texts.select("node", shingles.alias("payload")))

    size = F.count("*")
    blocks_needed = F.greatest(
        F.sum("n_shingles") / _SHINGLES_PER_BLOCK, size / _DOCUMENTS_PER_BLOCK
    )
    groups = members.groupBy("group").agg(
        F.least(F.ceil(blocks_needed), size).cast("int").alias("blocks"),
        F.max_by("node", "centrality").alias("hub"),
    )
    matcher = partial(_set_matcher, Fraction(threshold).limit_denominator(10_000))
    members = members.select("group", "node").join(
        broadcast_if_small(stage(groups)), "group"
    )
    return link_groups(members, payloads, matcher, finish_all=True).components()


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def _shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text."""
    vocabulary, codes, row_ids = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        codes
    ]

    shingles = word_hashes.copy()
    for step in range(1, width):
        extended = _mix64(shingles[:-step]) + word_hashes[step:]
        np.copyto(shingles[:-step], extended, where=row_ids[:-step] == row_ids[step:])

    def sorted_unique(values: np.ndarray) -> np.ndarray:
        values = np.sort(values.view(np.int64))
        return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))

    word_counts = np.bincount(row_ids, minlength=len(texts))
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    sets = [
        sorted_unique(shingles[start : start + n])
        for start, n in zip(lengths_to_offsets(word_counts), shingle_counts)
    ]
    return np.concatenate(sets), np.array([len(shingle_set) for shingle_set in sets])


def _compute_sketches(width: int, seed: int, texts: pa.Array) -> pa.Array:
    """Compute each text's shingle count, set digest, MinHashes and their low bytes for matching."""
    shingles, sizes = _shingle_sets(width, texts)
    offsets = lengths_to_offsets(sizes)
    non_empty = sizes > 0
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]

    hashes32 = _mix64(shingles.view(np.uint64)).astype(np.uint32)
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=MINHASHES, dtype=np.uint32)
        | 1
    )
    starts = offsets[:-1][non_empty]
    minhashes = np.zeros((len(texts), MINHASHES), np.uint32)
    for hash_index, multiplier in enumerate(multipliers):
        minhashes[non_empty, hash_index] = np.minimum.reduceat(
            hashes32 * multiplier, starts
        )

    sketch_offsets = np.arange(len(texts) + 1) * MINHASHES
    low_bytes = slice_by_offsets(
        minhashes.astype(np.uint8), sketch_offsets, pa.binary()
    )
    columns = [
        pa.array(sizes),
        pa.array(digests),
        matrix_to_list_array(minhashes.view(np.int32)),
        low_bytes,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", "digest", "minhashes", "payload"]
    )


def _sketch_matcher(
    least_equal: int, payloads: pa.Array
) -> Callable[[int], np.ndarray]:
    sketches = raw_bytes(payloads)[0].reshape(-1, MINHASHES)
    return lambda row: (sketches == sketches[row]).sum(axis=1) >= least_equal


def _set_matcher(
    threshold: Fraction, payloads: pa.Array
) -> Callable[[int], np.ndarray]:
    sizes = payloads.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    encoded = payloads.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)

    def find_matches(row: int) -> np.ndarray:
        in_probe_set = np.zeros(len(encoded.dictionary), np.int32)
        in_probe_set[codes[offsets[row] : offsets[row + 1]]] = 1
        overlap = np.add.reduceat(
            in_probe_set.take(codes), offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        return (
            overlap * threshold.denominator
            >= (sizes + sizes[row] - overlap) * threshold.numerator
        )

    return find_matches
