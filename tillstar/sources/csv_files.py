"""Read and write CSV files with headers, preserving values and record order.

Quotes in quoted fields are escaped by doubling, and backslashes are literal. An empty field is
null, and ``""`` is an empty string.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.errors import MalformedDeliveryError
from tillstar.functions.names import column
from tillstar.functions.parsing import (
    TYPE_BITS,
    empty_to_null,
    narrowest_type,
    type_bits,
)
from tillstar.operators.ordering import with_running_totals
from tillstar.sources.csv_splits import (
    MAX_BROADCAST_SPLITS,
    prepare_parallel_read,
    natural_sort_key,
)
from tillstar.sources.csv_text import split_fields
from tillstar.sources.scratch import materialize

LINE_NO = "line_no"

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_SPLIT = "_split"
_SPLIT_ID = "_split_id"
_READ_ORDER = "_read_order"
_RAGGED = "_ragged_record"
_HELPERS = (_SPLIT, _SPLIT_ID, _READ_ORDER, _RAGGED)
# Spark has no error classes for these data errors, so match on the message text.
_FAULTS_BY_WORDING = {
    "CSV header": "files with different headers, or a blank or repeated column name",
    "Unescaped quote character": "a misplaced quote",
}


def write_csv(
    df: DataFrame, path: str, files: int | None = None, compression: str | None = None
) -> None:
    """Write a new CSV directory, ordering files and records by ``line_no`` and then dropping it."""
    partitioned = (
        df.repartitionByRange(files, LINE_NO)
        if files
        else df.repartitionByRange(LINE_NO)
    )
    _build_writer(partitioned.sortWithinPartitions(LINE_NO)).csv(
        path, compression=compression
    )


def add_header_file(df: DataFrame, path: str) -> None:
    """Append a header-only file, as delivered by an upstream source with no records."""
    _build_writer(df.limit(0)).mode("append").csv(path)


def _build_writer(df: DataFrame) -> DataFrameWriter:
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return df.drop(LINE_NO).write.options(**_DIALECT, **whitespace_options)


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or a directory of files with the same header, adding ``line_no``.

    ``line_no`` numbers the records from 1 across files, in natural sort order of the file names.
    A column uses its declared type in ``types`` if all values fit; otherwise it gets the narrowest
    compatible type of bigint, double, boolean and string. Short records are padded with nulls.
    A record longer than the header or an unclosed quote raises ``MalformedDeliveryError``.

    The data is parsed once and materialized in the checkpoint directory. Large files are read in
    parallel.
    """
    raw_df = _materialize_csv(spark, path)
    names = [name for name in raw_df.columns if name not in _HELPERS]
    types = types or {}
    infer_cols = [name for name in names if types.get(name) != "string"]
    splits = materialize(_describe_splits(raw_df, len(names), infer_cols))

    type_exprs = [
        _resolve_column_type(index, types.get(name))
        for index, name in enumerate(infer_cols)
    ]
    num_splits, num_overlong, *dtypes = splits.agg(
        F.count("*"), F.sum("overlong"), *type_exprs
    ).first()
    if num_overlong:
        raise MalformedDeliveryError(
            f"{num_overlong} records in {path} are longer than the header"
        )

    casts = {
        name: empty_to_null(column(name)).cast(dtype)
        for name, dtype in zip(infer_cols, dtypes)
        if dtype != "string"
    }
    numbered = _with_line_numbers(raw_df, splits, num_splits)
    return numbered.select(
        LINE_NO, *[casts.get(name, column(name)).alias(name) for name in names]
    )


def _scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings, tagging each record with its input split and read order."""
    options = _DIALECT | {
        "multiLine": True,
        "unescapedQuoteHandling": "RAISE_ERROR",
        # Spark reads "" as null when nullValue is the empty string, so use a unique sentinel.
        "nullValue": uuid.uuid4().hex,
    }
    try:
        header = spark.read.options(**options).csv(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(path) from error
        raise
    if not header:
        raise MalformedDeliveryError(f"{path} has no header")
    if reserved := {LINE_NO, *_HELPERS}.intersection(header.names):
        raise MalformedDeliveryError(
            f"{path} uses the reserved column names {sorted(reserved)}"
        )

    prepared_csv = prepare_parallel_read(spark, path, header.names)
    options["multiLine"] = prepared_csv.whole_files
    schema = StructType([*header, StructField(_RAGGED, StringType())])
    reader = spark.read.options(
        **options, enforceSchema=False, columnNameOfCorruptRecord=_RAGGED
    )
    split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    helper_cols = {
        _SPLIT: split,
        # Every later pass joins on the split, and a hash is a much cheaper join key than a path.
        _SPLIT_ID: F.xxhash64(split),
        _READ_ORDER: F.monotonically_increasing_id(),
    }
    return reader.schema(schema).csv(prepared_csv.path).withColumns(helper_cols)


def _materialize_csv(spark: SparkSession, path: str) -> DataFrame:
    try:
        return materialize(_scan_csv(spark, path), compression="zstd")
    except Py4JJavaError as error:
        for message_fragment, reason in _FAULTS_BY_WORDING.items():
            if message_fragment in str(error):
                raise MalformedDeliveryError(f"{path} has {reason}") from error
        raise


def _describe_splits(
    raw_df: DataFrame, num_cols: int, infer_cols: Sequence[str]
) -> DataFrame:
    """Compute per-split record counts and the common ``type_bits`` of each column to infer."""
    type_masks = [
        F.bit_and(type_bits(column(name), allow_not_finite=True)) for name in infer_cols
    ]
    return raw_df.groupBy(_SPLIT_ID, _SPLIT).agg(
        F.count("*").alias("records"),
        F.max(_READ_ORDER).alias("last"),
        F.count_if(F.array_size(split_fields(F.col(_RAGGED))) > num_cols).alias(
            "overlong"
        ),
        F.array(*type_masks).cast("array<int>").alias("bits"),
    )


def _resolve_column_type(index: int, declared_type: str | None) -> Column:
    """Return an aggregate expression that resolves a column's type name across all splits."""
    type_mask = F.bit_and(F.col("bits")[index])
    if declared_type is None:
        return narrowest_type(type_mask)
    is_incompatible = type_mask.bitwiseAND(TYPE_BITS[declared_type]) == 0
    return F.when(is_incompatible, narrowest_type(type_mask)).otherwise(declared_type)


def _with_line_numbers(
    raw_df: DataFrame, splits: DataFrame, num_splits: int
) -> DataFrame:
    """Add ``line_no`` from per-split offsets, avoiding a global sort of the records."""
    sort_keys = [natural_sort_key(F.col(_SPLIT)["file_path"]), _SPLIT]
    running_counts = with_running_totals(
        splits, sort_keys, {"records_so_far": F.col("records")}
    )
    offset = (F.col("records_so_far") - F.col("last")).alias("_offset")
    offsets = materialize(running_counts.select(_SPLIT_ID, offset))
    if num_splits <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    line_no = F.col(_READ_ORDER) + F.col("_offset")
    return raw_df.join(offsets, _SPLIT_ID).withColumn(LINE_NO, line_no)
