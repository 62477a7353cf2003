"""Percentage calculations that return null instead of raising on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, lit, sqrt, try_divide, try_subtract

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, without rounding."""
    return try_divide(numerator, denominator) * 100


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(try_subtract(current, previous), previous)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format the ratio of two counts as a percentage such as ``12.50%``, rounding half to even.

    Uses decimal division because binary floating point cannot reliably detect exact ties.
    """
    percentage = try_divide(
        (numerator * 100).cast("decimal(19, 0)"), denominator.cast("decimal(18, 0)")
    )
    return concat(bround(percentage, 2).cast("string"), lit("%"))


def wilson_interval(
    count: Column, total: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds as percentages. Valid for small counts too."""
    centre = count + z**2 / 2
    margin = z * sqrt(try_divide(count, total) * (total - count) + z**2 / 4)
    return percent(centre - margin, total + z**2), percent(
        centre + margin, total + z**2
    )
