"""Helpers for running vectorized Arrow and NumPy code on bounded-size batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.frames import text_or_empty

CHUNK_BYTES = 1 << 20


def valid_utf8_text() -> Column:
    """Return the full ``text``, replacing invalid UTF-8 (which Arrow rejects) with U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``chunk_bytes`` of text. A single text is never split."""
    return runs(np.cumsum(pc.binary_length(texts).to_numpy()) // chunk_bytes)


def runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` ranges of consecutive rows with equal keys."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return pairwise([0, *(np.flatnonzero(key_changed) + 1).tolist(), len(keys[0])])


def map_text_chunks(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in chunks of rows, producing one value per row."""

    @F.arrow_udf(return_type)
    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in chunk_bounds(texts)]
        )

    return process_chunks(valid_utf8_text())


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    output_ddl: str,
) -> DataFrame:
    """Group rows by integer keys and apply ``func`` to each group to compute the output columns.

    The caller must bound the group sizes. Unlike ``applyInArrow``, this sends many groups to
    Python in one batch, which matters when most groups have only two or three rows.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_groups(groups: Sequence[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if groups:
            columns = [np.concatenate(parts) for parts in zip(*map(func, groups))]
            yield pa.record_batch(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            bounds = runs(*(batch[key].to_numpy() for key in keys))
            groups = [batch.slice(start, end - start) for start, end in bounds]
            pending = groups[-1:]
            yield from process_groups(groups[:-1])
        yield from process_groups(pending)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
