"""Top-k lists, exact medians and exact quantile scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import join_aggregated
from tillstar.operators.ordering import Order, with_running_totals


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top k rows with their ``rank``. Each task keeps k rows, avoiding a global sort."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn("rank", rank)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top k rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so each task sends at most k rows for a hot
    key. It skips this partial limit after a join on the same columns, even when the join is later
    split for skew. Wrapping the group columns in a struct ensures the partial limit is always used.
    """
    rank = F.row_number().over(
        Window.partitionBy(F.struct(*group_cols)).orderBy(*order)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def exact_median(
    df: DataFrame, group_col: str, value: Column, frequency: Column, output_col: str
) -> DataFrame:
    """Compute the exact median per non-null group, averaging the middle two for an even count.

    Each row represents ``frequency`` values. Spark's ``median`` buffers a group's values in one
    task's memory; this counts each distinct value and finds the middle with a cumulative count.
    """
    counts = df.groupBy(group_col, value.alias(output_col)).agg(
        F.sum(frequency).alias("copies")
    )
    num_below = F.col("below")
    group_size = F.col("size")
    is_middle = (2 * num_below <= group_size) & (
        group_size <= 2 * (num_below + F.col("copies"))
    )
    return (
        _with_cumulative_counts(counts, group_col, output_col)
        .filter(is_middle)
        .groupBy(group_col)
        .agg(F.avg(output_col).alias(output_col))
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a score from 1 to ``num_quantiles`` per measure, by the fraction of strictly lower rows.

    Ties get the same score. Only the minimum value for each score is collected, and rows are
    compared against those thresholds, which avoids a skewed shuffle on heavily tied values.
    """
    values = df.select(*[measure.alias(name) for name, measure in measures.items()])
    counts = (
        values.unpivot([], None, "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("copies"))
    )
    score = F.expr(f"1 + ({num_quantiles} * below) div size").alias("score")
    thresholds = (
        _with_cumulative_counts(counts, "measure", "value")
        .groupBy("measure", score)
        .agg(F.min("value"))
    )

    scores = dict.fromkeys(measures, F.lit(1))
    for name, quantile, threshold in sorted(thresholds.collect()):
        scores[name] = F.when(measures[name] >= threshold, quantile).otherwise(
            scores[name]
        )
    return df.withColumns(scores)


def _with_cumulative_counts(
    counts: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Add the group ``size`` and the number of smaller values (``below``) to each value count."""
    group_sizes = counts.groupBy(group_col).agg(F.sum("copies").alias("size"))
    cumulative = with_running_totals(
        counts, [value_col], {"seen": F.col("copies")}, within=[group_col]
    )
    return join_aggregated(cumulative, group_sizes, group_col).withColumn(
        "below", F.col("seen") - F.col("copies")
    )
