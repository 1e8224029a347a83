"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    chunk_bounds,
    matrix_to_list_array,
    lengths_to_offsets,
    valid_utf8_text,
)
from tillstar.llm.frames import stage
from tillstar.llm.island import Island
from tillstar.llm.text import slice_by_offsets, raw_bytes, split_pretokens
from tillstar.llm.tokenizing import ID_TYPE, PretokenEncoder, broadcast_encoder
from tillstar.operators.ordering import with_row_number

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PACKINGS_SCHEMA = "shard long, island int, sizes array<int>, bins array<int>, used int, evenness double"
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the island-model genetic algorithm.

    Pieces are distributed into shards of at most ``shard_size``, which are packed independently.
    Each shard has ``islands`` populations, which run as separate tasks. In each of ``epochs``
    epochs, an island generates ``children`` candidate packings, then migrates its ``elites`` best
    packings to the next island in the ring.
    """

    shard_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    elites: int = 1
    seed: int = 0

    def __post_init__(self):
        if min(self.shard_size, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "shard_size, islands, population and epochs must be at least 1"
            )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` within the
    document's tokens, and its ``token_ids`` as little-endian unsigned 32-bit integers. Null or
    empty text yields only the end id. Rows are processed independently, even if their ids are null
    or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    split_batches = partial(
        _tokenize_and_split_batches,
        broadcast_encoder(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(split_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within the sequence.

    Each sequence is filled contiguously from offset 0, up to ``capacity``. A length that is null or
    outside [1, capacity] raises an error. Duplicate rows are packed separately. Ties are broken by
    row hash, so the result does not depend on partitioning.

    Pieces are assigned to shards round-robin in length order, so every shard has the same length
    distribution as the full input, and packing shards independently costs less than one extra
    sequence per shard.
    """
    is_valid_length = F.col("length").between(1, capacity)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error("a length does not fit")
    )
    rows = pieces.select(
        length.alias("length"),
        F.xxhash64(F.struct("*")).alias("tie"),
        F.monotonically_increasing_id().alias("copy"),
        F.struct("*").alias("row"),
    )
    ranked = with_row_number(stage(rows), ["length", "tie", "copy"], "rank")
    ranked = stage(ranked.select("row", "length", (F.col("rank") - 1).alias("rank")))

    short_pieces = ranked.filter(F.col("length") < capacity)
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    columns = {name.lower(): F.col("row")[name].alias(name) for name in pieces.columns}
    columns["sequence_id"] = F.col("sequence_id")
    columns["offset"] = (F.sum("length").over(sequence_window) - F.col("length")).alias(
        "offset"
    )
    return (
        ranked.join(
            stage(_evolve_shards(short_pieces, capacity, config)), "rank", "left"
        )
        .withColumn("sequence_id", F.coalesce("sequence_id", "rank"))
        .select(*columns.values())
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``token_ids`` and ``spans``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    spans = F.transform("parts", lambda part: part.dropFields("token_ids"))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id", token_ids.alias("token_ids"), spans.alias("spans")
    )


def _evolve_shards(
    short_pieces: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Pack each shard and map each ``rank`` to a ``sequence_id``. No id exceeds the maximum rank."""
    num_shards = max(-(-short_pieces.count() // config.shard_size), 1)
    sizes = F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("sizes")
    island_ids = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    packings = (
        short_pieces.groupBy((F.col("rank") % num_shards).alias("shard"))
        .agg(sizes)
        .withColumns({"island": island_ids, "bins": F.lit(None).cast("array<int>")})
    )
    # Islands hold little data but are compute-heavy, so AQE must not coalesce their partitions.
    shuffle_partitions = int(
        short_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(num_shards * config.islands, shuffle_partitions)
    for epoch in range(config.epochs):
        islands = packings.repartition(num_tasks, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = islands.applyInArrow(
            _make_epoch_task(capacity, config, epoch), _PACKINGS_SCHEMA
        )

    best_bins = F.min(F.struct("used", "evenness", "bins"))["bins"].alias("bins")
    assignments = (
        packings.groupBy("shard").agg(best_bins).select("shard", F.posexplode("bins"))
    )
    return assignments.select(
        (F.col("pos").cast("bigint") * num_shards + F.col("shard")).alias("rank"),
        (F.col("col").cast("bigint") * num_shards + F.col("shard")).alias(
            "sequence_id"
        ),
    )


def _make_epoch_task(
    capacity: int, config: EvolutionConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that evolves an island for one epoch and copies its elites to the next island."""

    def evolve_island(table: pa.Table) -> pa.Table:
        shard_id = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        sizes = table["sizes"][0].values.to_numpy()
        island = Island(sizes, capacity, (config.seed, shard_id, island_id, epoch))
        initial_population = [
            bins.values.to_numpy() for bins in table["bins"].drop_null()
        ]
        population = island.evolve(
            initial_population, config.population, config.children
        )
        elites = population[: config.elites]

        target_islands = [island_id] * len(population) + [
            (island_id + 1) % config.islands
        ] * len(elites)
        bins_used, evenness = zip(*map(island.cost, population + elites))
        return pa.table(
            {
                "shard": pa.array([shard_id] * len(target_islands), pa.int64()),
                "island": pa.array(target_islands, pa.int32()),
                "sizes": matrix_to_list_array(np.tile(sizes, (len(target_islands), 1))),
                "bins": matrix_to_list_array(np.stack(population + elites)),
                "used": pa.array(bins_used, pa.int32()),
                "evenness": pa.array(evenness),
            }
        )

    return evolve_island


def _tokenize_and_split_batches(
    encoder: Callable[[], PretokenEncoder],
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], _CHUNK_BYTES):
            token_ids, offsets = _encode(encoder(), batch["text"][start:end])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1

            piece_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - lengths_to_offsets(piece_counts)[row_indices]
            )
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(start + row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "token_ids": slice_by_offsets(
                        token_ids,
                        lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize,
                        pa.binary(),
                    ),
                }
            )


def _encode(encoder: PretokenEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offset of each text."""
    vocabulary, codes, row_indices = split_pretokens(texts)
    encoded = encoder.encode_or_recall(vocabulary).cast(pa.large_binary())
    data, offsets = raw_bytes(encoded.take(codes))
    pretoken_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    return data.view(ID_TYPE), offsets[pretoken_offsets] // ID_TYPE.itemsize
