"""Monetary arithmetic that is deterministic regardless of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INTEGER_DIGITS = 18


def is_finite(amount: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(amount) < math.inf


def to_cents(amount: Column) -> Column:
    """Round a double's shortest decimal representation to cents (HALF_UP); null if not finite."""
    return F.when(is_finite(amount), F.round(amount, 2))


def exact_sum(amount: Column, decimals: int = 6) -> Column:
    """Sum the finite amounts and round once to ``decimals`` places; null if there are none.

    Floating-point sums depend on the order of addition, which would make rankings unstable, so each
    amount is first cast to a decimal with a scale of at least 6. Amounts that would overflow the
    decimal have no fractional part and are summed as doubles. The result is a double.
    """
    fits_decimal = F.abs(amount) < 10.0**_INTEGER_DIGITS
    scale = max(decimals, 6)
    decimal_amount = F.when(
        fits_decimal, amount.cast(DecimalType(_INTEGER_DIGITS + scale, scale))
    )
    decimal_sum = F.round(F.sum(decimal_amount), decimals).cast("double")
    overflow_sum = F.sum(
        F.when(~fits_decimal & is_finite(amount), amount.cast("double"))
    )
    return F.coalesce(decimal_sum + overflow_sum, decimal_sum, overflow_sum)
