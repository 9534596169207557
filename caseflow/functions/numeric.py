"""Exact numeric helpers: shares and means rounded half away from zero, time differences.

Rounding is done with integer arithmetic so it is exact for any count: for a >= 0 and b > 0,
round(100 * a / b, 2) half away from zero equals floor((20000 * a + b) / (2 * b)) / 100.
Rounding a double instead (``round(1.005, 2)``) depends on binary representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(x: Column, y: Column) -> Column:
    """Exact floor of x / y for long x >= 0 and y > 0 (the subtraction leaves a multiple of y)."""
    return ((x - F.pmod(x, y)) / y).cast("long")


def rounded_hundredths(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """round(scale * numerator / denominator, 2) * 100 as an exact long (half away from zero).

    NULL when the denominator is 0 or NULL. Both inputs are non-negative integers.
    """
    a = numerator.cast("long")
    b = denominator.cast("long")
    return F.when(b > 0, _floor_div(a * (200 * scale) + b, b * 2))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """round(scale * numerator / denominator, 2) half away from zero, as double."""
    return rounded_hundredths(numerator, denominator, scale) / F.lit(100.0)


def rounded_decimal(numerator: Column, denominator: Column, scale: int = 100, precision: int = 5) -> Column:
    """Same rounding as :func:`rounded_ratio`, as an exact decimal(precision, 2)."""
    hundredths = rounded_hundredths(numerator, denominator, scale).cast("decimal(20,0)")
    return (hundredths / F.lit(100)).cast(f"decimal({precision},2)")


def percentage(part: Column, total: Column) -> Column:
    """Share of ``part`` in ``total`` in percent, 2 decimals, half away from zero."""
    return rounded_ratio(part, total, 100)


def rounded_mean(total: Column, count: Column) -> Column:
    """Mean total / count rounded to 2 decimals half away from zero; NULL when count is 0."""
    return rounded_ratio(total, count, 1)


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds (NULL when either is NULL); negative when end < start."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(3.6e9)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(1e6)
