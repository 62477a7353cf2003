"""Column helpers that complement Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    create_map,
    get,
    lit,
    transform,
    try_element_at,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``groupBy`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(when(condition, value)))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def lookup(key: Column, table: Mapping[str | int, str]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is not found."""
    entries = (lit(item) for entry in table.items() for item in entry)
    return try_element_at(create_map(*entries), key)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return get(transform(array(value), func), 0)
