"""Parallel reads of CSV files whose quoted fields may contain line breaks.

Spark either splits a file at any line, which breaks multiline records, or reads the whole file in
one task. This module first runs a splittable text scan to determine whether each split starts
inside a quoted field. If no record spans lines, the files are read in splits as they are. Otherwise
they are rewritten at record boundaries into standalone CSV files of about one split each.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.errors import MalformedDeliveryError
from tillstar.operators.ordering import with_row_number
from tillstar.sources.scratch import materialize, new_scratch_path

# Broadcast split metadata for up to this many input splits; above that, use a shuffle join.
MAX_BROADCAST_SPLITS = 2_000_000

# A quote opens a value only at the start of a field. All quantifiers are possessive.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CLOSING_QUOTE = r'"[\x00-\x20]*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}{_CLOSING_QUOTE}|(?!")[^,]*+)'
_OPEN_QUOTED_FIELD_PATTERN = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_MULTILINE_RECORD_END_PATTERN = rf"\A{_QUOTED_TEXT}{_CLOSING_QUOTE}(?:,{_FIELD})*+\z"


class PreparedCsv(NamedTuple):
    """The CSV path to read, and whether its files must be read without splitting."""

    path: str
    whole_files: bool


def prepare_parallel_read(
    spark: SparkSession, path: str, header: Sequence[str]
) -> PreparedCsv:
    """Prepare a path for parallel reading. An unclosed quote raises ``MalformedDeliveryError``."""
    lines = _read_lines(spark, path)
    splits = _with_entry_states(_describe_splits(lines))
    unclosed_quote_file, has_multi_split_file, is_unsafe_to_split = splits.agg(
        F.min(F.when(F.col("is_last") & F.col("ends_inside"), F.col("file"))),
        F.bool_or(F.col("start") > 0),
        F.bool_or("is_delicate"),
    ).first()
    if unclosed_quote_file:
        raise MalformedDeliveryError(
            f"{unclosed_quote_file} has a quote left open, or a misplaced quote"
        )
    if has_multi_split_file and is_unsafe_to_split:
        # Another scan could split the files differently, so materialize lines with their splits.
        return PreparedCsv(
            _split_at_record_boundaries(materialize(lines), header), True
        )
    return PreparedCsv(path, not has_multi_split_file)


def natural_sort_key(name: Column) -> Column:
    """Zero-pad the numbers in a name so that "part-9" sorts before "part-10"."""
    padded = F.regexp_replace(name, r"[0-9]+", "0" * 20 + "$0")
    return F.regexp_replace(padded, r"0*([0-9]{20,})", "$1")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("order"),
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's final quote state when starting outside and inside a quoted field."""
    line = F.col("value")
    flagged_lines = lines.withColumns(
        {
            "opens": line.contains('"') & line.rlike(_OPEN_QUOTED_FIELD_PATTERN),
            "closes": line.contains('"') & line.rlike(_MULTILINE_RECORD_END_PATTERN),
        }
    )
    transition = F.when(
        F.col("opens") | F.col("closes"), F.struct("order", "opens", "closes")
    )

    def ends_in_quotes(starts_in_quotes: bool) -> Column:
        return F.aggregate(
            F.sort_array(F.collect_list(transition)),
            F.lit(starts_in_quotes),
            lambda in_quotes, x: F.when(in_quotes, ~x["closes"]).otherwise(x["opens"]),
        )

    # Without multiLine, the reader also ends a line at a bare CR and drops whitespace-only lines.
    has_text = ~line.isin("", "\r")
    is_blank = has_text & (line < "!") & line.rlike(r"\A[\x00-\x20]++\z")
    has_bare_cr = line.contains("\r") & (F.instr(line, "\r") < F.length(line))
    return flagged_lines.groupBy("file", "start").agg(
        ends_in_quotes(False).alias("from_outside"),
        ends_in_quotes(True).alias("from_inside"),
        F.min(F.when(F.col("closes"), F.col("order"))).alias("first_close"),
        F.bool_or(F.col("opens") | is_blank | has_bare_cr).alias("is_delicate"),
        F.bool_or(has_text).alias("has_text"),
        F.min_by(line.endswith("\r"), "order").alias("has_returns"),
    )


def _with_entry_states(splits: DataFrame) -> DataFrame:
    """Propagate the quote state through each file. A split preserves, flips or resets it."""
    file_window = Window.partitionBy("file").orderBy("start")
    is_flipped = (
        F.count_if(F.col("from_outside") & ~F.col("from_inside")).over(file_window) % 2
        == 1
    )
    resets_state = F.col("from_outside") == F.col("from_inside")
    base_state = F.when(resets_state, F.col("from_outside") != F.col("is_flipped"))
    last_base_state = F.coalesce(
        F.last(base_state, ignorenulls=True).over(file_window), F.lit(False)
    )
    return (
        splits.withColumn("is_flipped", is_flipped)
        .withColumn("ends_inside", last_base_state != F.col("is_flipped"))
        .withColumns(
            {
                "starts_inside": F.lag("ends_inside", 1, False).over(file_window),
                "is_last": F.lead("start").over(file_window).isNull(),
            }
        )
    )


def _split_at_record_boundaries(lines: DataFrame, header: Sequence[str]) -> str:
    """Write one file per split, moving continuation lines to the file where their record starts."""
    splits = materialize(_with_entry_states(_describe_splits(lines)))
    file_window = Window.partitionBy("file").orderBy("start")
    prior_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    has_record_start = ~F.col("starts_inside") | F.isnotnull("first_close")
    parts = with_row_number(
        splits, [natural_sort_key(F.col("file")), "file", "start"], "part"
    )
    parts = materialize(
        parts.select(
            F.xxhash64("file", "start").alias("split"),
            "part",
            "starts_inside",
            "first_close",
            F.max(F.when(has_record_start, F.col("part")))
            .over(prior_window)
            .alias("open_part"),
            (has_record_start & F.bool_or("has_text").over(prior_window)).alias(
                "needs_header"
            ),
            F.first("has_returns").over(file_window).alias("has_returns"),
        )
    )
    header_line = ",".join('"' + name.replace('"', '""') + '"' for name in header)
    headers = parts.filter("needs_header").select(
        "part",
        F.lit(-1).alias("order"),
        F.when(F.col("has_returns"), header_line + "\r")
        .otherwise(header_line)
        .alias("value"),
    )
    part_lookup = F.broadcast(parts) if parts.count() <= MAX_BROADCAST_SPLITS else parts
    in_current_part = ~F.col("starts_inside") | (F.col("order") > F.col("first_close"))
    part = (
        F.when(in_current_part, F.col("part"))
        .otherwise(F.col("open_part"))
        .alias("part")
    )
    joined = lines.withColumn("split", F.xxhash64("file", "start")).join(
        part_lookup, "split"
    )

    output_dir = new_scratch_path(lines.sparkSession, "csv-parts")
    output_df = (
        joined.select(part, "order", "value").unionByName(headers).repartition("part")
    )
    output_df.sortWithinPartitions("part", "order").drop("order").write.partitionBy(
        "part"
    ).text(output_dir)
    return f"{output_dir}/part=*/*.txt"
