"""Exactly rounded percentages and means, so that no result depends on row order or partitioning."""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nullifzero, rint, when

_UNITS_PER_DEGREE = 10**10


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded to two decimal places, or null if ``total`` is 0."""
    return _rounded_tens(part * lit(Decimal(100_000)), total) / 100


def percentage_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``, or null if ``previous`` is null or 0."""
    return percentage(current - previous, previous)


@cache
def exact_degrees(column: str) -> Column:
    """Convert a coordinate to fixed-point units of 1e-10 degrees, which can be summed without rounding error.

    Casting a double to a decimal goes through a string. That is only needed when floating-point scaling
    may be too imprecise to round correctly: near a tie, or far outside the valid coordinate range.
    """
    value = col(column)
    scaled = value * float(_UNITS_PER_DEGREE)
    is_safe_to_round = (F.abs(scaled - rint(scaled)) < 0.4) & (F.abs(value) < 1000)
    decimal_fallback = (value.cast("decimal(17,10)") * _UNITS_PER_DEGREE).cast("bigint")
    return (
        when(is_safe_to_round, rint(scaled).cast("bigint"))
        .otherwise(decimal_fallback)
        .cast("decimal(17,0)")
    )


def mean_degrees(total: Column, count: Column) -> Column:
    """Return the mean coordinate to four decimal places, given the sum and count of :func:`exact_degrees` values."""
    return _rounded_tens(total, count * (_UNITS_PER_DEGREE // 100_000)) / 10_000


def _rounded_tens(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator / 10``, rounded half away from zero.

    Decimal division already rounds, which risks double rounding near a tie. Integer division
    truncates, and one extra truncated digit is enough to round correctly.
    """
    return F.round(call_function("div", numerator, nullifzero(denominator)), -1) / 10
