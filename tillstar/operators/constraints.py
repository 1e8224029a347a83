"""Checks for table constraints, which Parquet does not enforce. Each returns its violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

FITS_COLUMN = "fits"


@dataclass(frozen=True)
class Bounds:
    """The inclusive range of a numeric column; ``None`` leaves that side unbounded."""

    column: str
    low: float | None = None
    high: float | None = None

    def is_broken(self) -> Column:
        """Return a predicate that is true for out-of-range values. Null and NaN are not violations.

        A lower bound alone is a simple comparison, so it can be pushed down to Parquet statistics.
        """
        value = F.col(self.column)
        below = F.lit(False) if self.low is None else value < self.low
        above = (
            F.lit(False) if self.high is None else (value > self.high) & ~F.isnan(value)
        )
        return value.isNotNull() & (below | above)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns in ``types`` and add a ``fits`` flag that is true if all casts succeeded.

    Numbers are rounded half away from zero. A value that is not finite or overflows its type
    becomes null and sets the row's ``fits`` to false. Columns missing from ``df`` are skipped.
    """
    cast_exprs = {}
    for field in df.schema:
        target_type = types.get(field.name)
        if target_type in (None, field.dataType.simpleString()):
            continue
        value = F.col(field.name)
        if target_type in ("int", "bigint") and isinstance(
            field.dataType, FractionalType
        ):
            value = value.try_cast("decimal(20,0)")
        cast_exprs[field.name] = value.try_cast(target_type)

    is_valid = F.lit(True)
    for name, value in cast_exprs.items():
        is_valid &= F.col(name).isNull() | value.isNotNull()
    return df.withColumns({**cast_exprs, FITS_COLUMN: is_valid})


def find_violations(
    df: DataFrame,
    id_cols: Sequence[str],
    predicates: Mapping[str, Column],
    value_type: str | None = None,
) -> DataFrame:
    """Return one row for each input row and column whose predicate is true, in a single pass.

    The result has ``id_cols``, ``column_name`` and, if ``value_type`` is set, the ``value``.
    """

    def build_violation(name: str) -> Column:
        value = [F.col(name).cast(value_type).alias("value")] if value_type else []
        return F.struct(F.lit(name).alias("column_name"), *value)

    checks = F.array(
        *[F.when(cond, build_violation(name)) for name, cond in predicates.items()]
    )
    exploded = df.select(*id_cols, F.inline(checks))
    return exploded.filter(F.col("column_name").isNotNull())


def find_null_violations(
    df: DataFrame, id_cols: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return nulls in required columns, in the format of ``find_violations``."""
    return find_violations(
        df, id_cols, {name: F.col(name).isNull() for name in required}
    )


def find_range_violations(
    df: DataFrame, id_cols: Sequence[str], bounds: Sequence[Bounds]
) -> DataFrame:
    """Return out-of-range values, in the format of ``find_violations``."""
    return find_violations(
        df, id_cols, {rule.column: rule.is_broken() for rule in bounds}, "double"
    )


def find_unique_violations(
    df: DataFrame, column: str, *, primary_key: bool = False
) -> DataFrame:
    """Return each duplicate ``value`` with its count in ``num_rows``.

    Nulls are allowed in a unique column, but even a single null violates a primary key.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("num_rows")
    )
    return counts.filter(
        F.when(F.col("value").isNull(), primary_key).otherwise(F.col("num_rows") > 1)
    )


def find_orphans(
    child_df: DataFrame, on: str | Sequence[str], parent_keys: DataFrame
) -> DataFrame:
    """Return rows whose foreign key (``on``) contains no nulls and matches no parent key.

    The ``on`` columns are matched to the columns of ``parent_keys`` by position.
    """
    fk_cols = [on] if isinstance(on, str) else list(on)
    non_null = child_df.filter(
        reduce(and_, [F.col(name).isNotNull() for name in fk_cols])
    )
    return non_null.join(parent_keys.toDF(*fk_cols), fk_cols, "left_anti").select(
        *child_df.columns
    )
