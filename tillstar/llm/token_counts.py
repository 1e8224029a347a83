"""Count tokens without encoding entire documents.

A corpus has far fewer distinct pre-tokens than words. Each is tokenized once, and a document's token
count is the sum of each pre-token's frequency multiplied by its number of subword pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import chunk_bounds, valid_utf8_text
from tillstar.llm.frames import most_frequent, stage
from tillstar.llm.text import count_term_frequencies, split_pretokens
from tillstar.llm.tokenizing import ID_TYPE, broadcast_encoder

MAX_COMMON_BYTES = 48

_CHUNK_BYTES = 4 << 20
_USAGE_SCHEMA = "doc_id long, version long, pretoken string, frequency long, n_bytes long, counted long"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_rows: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full text of each input row.

    Counts match the tokenizer's output with no special tokens added; a special token within the
    text counts as one token. Null text has 0 bytes and 0 tokens. Rows with null or duplicate ids
    keep their own counts. Other columns are ignored, and empty input returns no rows.

    The join is split by key frequency to handle skew. Up to ``max_broadcast_rows`` frequent
    pre-tokens of at most ``MAX_COMMON_BYTES`` are broadcast, which keeps the hot keys and most rows
    out of the shuffle. The rest use a regular join, so the limit never affects the counts.
    """
    text_hash = F.xxhash64("text").alias("version")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_hash, valid_utf8_text().alias("text")
    )
    piece_counts = stage(count_pretoken_pieces(docs, tokenizer_path))
    short_pretokens = piece_counts.filter(
        F.octet_length("pretoken") <= MAX_COMMON_BYTES
    )
    common = (
        most_frequent(short_pretokens, max_broadcast_rows)
        .select("pretoken", "pieces")
        .toArrow()
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(common.combine_chunks())
    usage = texts.mapInArrow(
        partial(_count_pretoken_usage, common_broadcast), _USAGE_SCHEMA
    )

    # Subtotal rows have a null pre-token. Salt their join key to avoid skew; totals are unaffected.
    join_key = F.coalesce("pretoken", F.concat_ws(" ", "doc_id", "version"))
    token_count = F.coalesce("counted", F.col("frequency") * F.col("pieces"))
    totals = (
        usage.withColumn("pretoken", join_key)
        .join(piece_counts, "pretoken", "left")
        .groupBy("doc_id", "version")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.count("n_bytes").cast("int").alias("copies"),
            F.sum(token_count).alias("tokens"),
        )
    )
    tokens_per_copy = F.explode(
        F.array_repeat(F.expr("tokens div copies"), F.col("copies"))
    )
    return totals.select("doc_id", "n_bytes", tokens_per_copy.alias("n_tokens"))


def count_pretoken_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus ``count`` and number of subword ``pieces``."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("int")
    def count_pieces(pretokens: pa.Array) -> pa.Array:
        byte_lengths = pc.binary_length(get_encoder().encode(pretokens))
        return pa.array(byte_lengths.to_numpy() // ID_TYPE.itemsize)

    texts = docs.select(valid_utf8_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_pretokens, "pretoken string, count long")
    pretoken_counts = partial_counts.groupBy("pretoken").agg(
        F.sum("count").alias("count")
    )
    return pretoken_counts.withColumn("pieces", count_pieces("pretoken"))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end] for start, end in chunk_bounds(batch["text"], _CHUNK_BYTES)
        )


def _count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        vocabulary, codes, _ = split_pretokens(chunk["text"])
        yield pa.record_batch({"pretoken": vocabulary, "count": np.bincount(codes)})


def _count_pretoken_usage(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token subtotal for broadcast pre-tokens, and frequencies for the rest."""
    for chunk in _iter_chunks(batches):
        vocabulary, codes, row_indices = split_pretokens(chunk["text"])
        row_indices, codes, frequencies = count_term_frequencies(row_indices, codes)
        lookup_indices = pc.index_in(vocabulary, common.value["pretoken"])
        piece_counts = (
            common.value["pieces"].take(lookup_indices).fill_null(-1).to_numpy()[codes]
        )
        is_rare = piece_counts < 0

        doc_keys = chunk.select(["doc_id", "version"])
        subtotals = np.bincount(
            row_indices[~is_rare], (frequencies * piece_counts)[~is_rare], len(chunk)
        ).astype(np.int64)
        n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
        yield _build_usage_batch(doc_keys, n_bytes=n_bytes, counted=subtotals)
        rare_pretokens = vocabulary.take(codes[is_rare])
        yield _build_usage_batch(
            doc_keys.take(row_indices[is_rare]),
            pretoken=rare_pretokens,
            frequency=frequencies[is_rare],
        )


def _build_usage_batch(
    doc_keys: pa.RecordBatch, **overrides: pa.Array | np.ndarray
) -> pa.RecordBatch:
    columns = {name: doc_keys[name] for name in doc_keys.column_names}
    columns["pretoken"] = pa.nulls(len(doc_keys), pa.string())
    for name in ("frequency", "n_bytes", "counted"):
        columns[name] = pa.nulls(len(doc_keys), pa.int64())
    return pa.record_batch(columns | overrides)
