"""Distributed prefix scans: running values over a global order without a single-task sort.

A window over a whole table or a skewed group would run in a single task. These operators instead
range-partition the rows into slices of similar size. Each slice is its own window partition and
receives one carry value that summarises the preceding slices. Boundaries are sampled from the data,
so gaps, outliers and skewed groups do not unbalance the slices. They do not affect the result.

An order is a list of columns or expressions that is unique per row, sorted ascending with nulls
first. Sampling the boundaries eagerly reads the order columns once, when the operator is called.

A forward fill needs no carry value for a slice that starts with a non-null value. It therefore uses
only such rows as boundaries and reads its input just once more, unless a long run of nulls would
make one slice too large.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

Order = Sequence[Column | str]

# Several slices per shuffle partition average out the variation in slice size. MAX_SLICES caps the
# boundary list and the broadcast table of carry values, regardless of data volume.
SLICES_PER_PARTITION = 8
MAX_SLICES = 65_536

_KEY = "_order_key"
_SLICE = "_slice"
_CARRIED = "_carried_"


class _ScanAggregator(NamedTuple):
    """Functions that compute a running value within slices and combine it across them."""

    within_slice: Callable[[Column, WindowSpec], Column]
    slice_summary: Callable[[Column, Column], Column]
    across_slices: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    starts_afresh: Callable[[Column], Column] = lambda _: F.lit(False)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _last_non_null_by(value: Column, key: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), key))


def _cumulative(
    agg_fn: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


_RUNNING_SUM = _ScanAggregator(
    _cumulative(F.sum), lambda value, _: F.sum(value), F.sum, _null_safe_add
)
_RUNNING_MAX = _ScanAggregator(
    _cumulative(F.max), lambda value, _: F.max(value), F.max, F.greatest
)
_FORWARD_FILL = _ScanAggregator(
    _cumulative(_last_non_null),
    _last_non_null_by,
    _last_non_null,
    F.coalesce,
    F.isnotnull,
)
_LAG = _ScanAggregator(
    lambda value, window: F.lag(value).over(window),
    _last_non_null_by,
    _last_non_null,
    F.coalesce,
)


def with_running_totals(
    rows: DataFrame,
    order: Order,
    values: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each value's cumulative sum, including the current row, per ``within`` group."""
    return _prefix_scan(rows, order, values, _RUNNING_SUM, within)


def with_row_number(
    rows: DataFrame, order: Order, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive bigint row number, starting at 1 in each ``within`` group."""
    return with_running_totals(rows, order, {name: F.lit(1)}, within)


def running_max(rows: DataFrame, order: Order, value: Column, name: str) -> DataFrame:
    """Add the cumulative maximum of ``value``, including the current row."""
    return _prefix_scan(rows, order, {name: value}, _RUNNING_MAX)


def forward_fill(
    rows: DataFrame, order: Order, value: Column, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``value``, replacing nulls with the last preceding non-null value in the group."""
    return _prefix_scan(rows, order, {name: value}, _FORWARD_FILL, within)


def with_lag(
    rows: DataFrame, order: Order, value: Column, name: str, within: Sequence[str]
) -> DataFrame:
    """Add the previous row's ``value`` in the same group, or null for a group's first row."""
    group = F.struct(*within)
    labelled = F.struct(group.alias("group"), value.alias("value"))
    scanned = _prefix_scan(rows, [*within, *order], {name: labelled}, _LAG)
    return scanned.withColumn(
        name, F.when(F.col(name)["group"] == group, F.col(name)["value"])
    )


def _prefix_scan(
    rows: DataFrame,
    order: Order,
    values: Mapping[str, Column],
    agg: _ScanAggregator,
    within: Sequence[str] = (),
) -> DataFrame:
    sort_cols = [
        F.col(col) if isinstance(col, str) else col for col in (*within, *order)
    ]
    fields = [col.alias(f"part{index}") for index, col in enumerate(sort_cols)]
    key = F.struct(*fields) if len(sort_cols) > 1 else sort_cols[0]
    keyed = rows.withColumns({_KEY: key, **values})
    bounds = _sample_boundaries(
        keyed, F.least(F.lit(True), *[agg.starts_afresh(F.col(n)) for n in values])
    )
    carry_run_lengths = (
        len(list(run)) for resets, run in groupby(bounds.values()) if not resets
    )
    needs_carry = max(carry_run_lengths, default=0) >= SLICES_PER_PARTITION
    sliced = _with_slice_ids(
        keyed, [bound for bound, resets in bounds.items() if resets or needs_carry]
    )

    window = Window.partitionBy(_SLICE, *within).orderBy(*order)
    partials = sliced.withColumns(
        {name: agg.within_slice(F.col(name), window) for name in values}
    )
    if not needs_carry:
        return partials.drop(_KEY, _SLICE)

    carry_df = _compute_carry_values(sliced, list(values), agg, within)
    carry_df = carry_df.toDF(*[_CARRIED + name for name in carry_df.columns])
    # Plain equality on the slice id lets Spark eliminate this join when the values are unused.
    join_conditions = [F.col(_SLICE) == F.col(_CARRIED + _SLICE)]
    join_conditions += [
        F.col(name).eqNullSafe(F.col(_CARRIED + name)) for name in within
    ]
    return (
        partials.join(F.broadcast(carry_df), join_conditions, "left")
        .withColumns(
            {name: agg.combine(F.col(name), F.col(_CARRIED + name)) for name in values}
        )
        .drop(_KEY, _SLICE, *carry_df.columns)
    )


def _compute_carry_values(
    sliced: DataFrame,
    columns: Sequence[str],
    agg: _ScanAggregator,
    within: Sequence[str],
) -> DataFrame:
    """Aggregate the preceding slices into carry values for each slice.

    Only one group can span a boundary, so the result has at most one row per slice.
    """
    summaries = [
        agg.slice_summary(F.col(name), F.col(_KEY)).alias(name) for name in columns
    ]
    # This window runs only over the summaries: at most MAX_SLICES rows, even if unpartitioned.
    window = (
        Window.partitionBy(*within)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.groupBy(_SLICE, *within)
        .agg(*summaries)
        .withColumns(
            {name: agg.across_slices(F.col(name)).over(window) for name in columns}
        )
        .filter(F.greatest(F.lit(False), *[F.isnotnull(name) for name in columns]))
    )


def _with_slice_ids(keyed: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Add a slice id: the number of boundaries <= the key, by a codegen-friendly binary search."""
    keys = keyed.select(_KEY)
    sliced = keyed.withColumn(_SLICE, F.lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        stride = 2**level
        bounds_json = "[" + ",".join(bounds[stride - 1 :: 2 * stride]) + "]"
        bound = F.get(
            F.from_json(F.lit(bounds_json), ArrayType(keys.schema))[_KEY], F.col(_SLICE)
        )
        next_bit = F.when(F.col(_KEY) >= bound, 1).otherwise(0)
        sliced = sliced.withColumn(_SLICE, F.col(_SLICE) * 2 + next_bit)
    return sliced


def _sample_boundaries(keyed: DataFrame, resets_scan: Column) -> dict[str, bool]:
    """Sample fewer than ``MAX_SLICES`` boundary keys by hash.

    Returns a dict in sort order that maps each JSON-encoded key to whether the scan resets there.
    """
    num_partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_bounds = min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES) - 1
    key_hash = F.xxhash64(_KEY)
    sampled = keyed.groupBy(F.pmod(key_hash, F.lit(max_bounds))).agg(
        F.min_by(_KEY, key_hash).alias(_KEY),
        F.min_by(resets_scan, key_hash).alias("is_fresh"),
    )
    key_json = F.to_json(
        F.struct(_KEY), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return dict(
        sampled.orderBy(_KEY).select(key_json, "is_fresh").limit(max_bounds).collect()
    )
