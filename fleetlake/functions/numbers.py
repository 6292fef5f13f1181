"""Null-safe sums and exact integer arithmetic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there is nothing to sum."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return zero_if_null(F.sum(value))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def scale_count(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction`` rounded half to even. Dividing last keeps ties exact."""
    return F.rint(count * fraction.numerator / fraction.denominator).cast("bigint")


def exceeds_rate(
    numerator: Column | str, denominator: Column | str, threshold: Column | float
) -> Column:
    """Check whether the ratio strictly exceeds ``threshold``; false if the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator) > threshold, F.lit(False))
