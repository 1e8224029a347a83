"""Data-skipping filters for looking up a small set of keys in a large table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

MAX_RANGES = 32


def build_key_filter(keys: DataFrame) -> Column:
    """Build a filter on the first key column that matches every key; see ``build_range_filter``."""
    key_col = keys.columns[0]
    return build_range_filter(
        keys.select(F.col(key_col).alias("low"), F.col(key_col).alias("high")), key_col
    )


def build_range_filter(ranges_df: DataFrame, column_name: str) -> Column:
    """Build a filter on a column that covers every inclusive ``low`` to ``high`` range.

    The filter has at most ``MAX_RANGES`` literal ranges, which Parquet checks against its
    statistics. A batch with today's sales and one old correction can thus skip the data in between.
    """
    data_type = ranges_df.schema["low"].dataType
    column = F.col(column_name)
    bound_exprs = [F.min("low").cast("string"), F.max("high").cast("string")]
    low, high, null_count = ranges_df.agg(
        *bound_exprs, F.count_if(F.isnull("low"))
    ).first()
    ranges = [(low, high)]
    if isinstance(data_type, IntegralType) and low is not None:
        bucket_width = (int(high) - int(low)) // (MAX_RANGES - 1) + 1
        buckets = (
            ranges_df.dropna()
            .groupBy(F.expr(f"low div {bucket_width}"))
            .agg(*bound_exprs)
        )
        ranges = [bucket[1:] for bucket in sorted(buckets.collect())]
    predicates = [
        column.between(*[F.lit(bound).cast(data_type) for bound in bounds])
        for bounds in ranges
    ]
    return reduce(or_, predicates + [column.isNull()] * bool(null_count))
