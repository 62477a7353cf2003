"""Date bucketing helpers. Each bucket is identified by its start date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, datediff, next_day, trunc, year

from casewatch.functions.columns import integer_divide


def week_of(date: Column | str) -> Column:
    """Return the start date (Sunday) of the epidemiological week."""
    return next_day(date_sub(date, 7), "SUN")


def month_of(date: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date, "month")


def year_of(date: Column | str) -> Column:
    """Return the calendar year as a bigint, consistent with all other counts and codes."""
    return year(date).cast("bigint")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return datediff(end, start).cast("bigint")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks from ``start`` to ``end``."""
    return integer_divide(datediff(end, start), 7)
