"""Gap-based sessionization that avoids shuffling all of a key's rows to one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import MICROS_PER_SECOND, epoch_micros
from tillstar.operators.joins import join_aggregated


def with_session_id(
    df: DataFrame, key: str, time_col: str, gap_seconds: int, output_col: str
) -> DataFrame:
    """Add a session id that is unique within each ``key``.

    A session ends when the key's next row is more than ``gap_seconds`` later. Rows are grouped into
    time buckets as wide as the gap, so no bucket spans two sessions. The per-key window sees only
    each bucket's first and last timestamp, so its size depends on the time range, not the row count.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    micros = F.col("_micros")
    bucketed = df.withColumn("_micros", epoch_micros(F.col(time_col))).withColumn(
        "_slot", micros - F.pmod(micros, F.lit(gap_micros))
    )
    bucket_bounds = bucketed.groupBy(key, "_slot").agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")
    )

    window = Window.partitionBy(key).orderBy("_slot")
    continues_session = F.coalesce(
        F.col("first") - F.lag("last").over(window) <= gap_micros, F.lit(False)
    )
    session_start_bucket = F.max(F.when(~F.col("continues"), F.col("_slot"))).over(
        window
    )
    continuation_buckets = (
        bucket_bounds.withColumn("continues", continues_session)
        .withColumn("_opening_slot", session_start_bucket)
        .filter("continues")
        .select(key, "_slot", "_opening_slot")
    )
    joined = join_aggregated(bucketed, continuation_buckets, [key, "_slot"], "left")
    return joined.select(
        *df.columns, F.coalesce("_opening_slot", "_slot").alias(output_col)
    )
