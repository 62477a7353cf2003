"""Deduplication by key with an explicit ordering.

Both operators are aggregations, so each task reduces a key to one row before the shuffle and
heavily skewed keys cost no more than others. Ties are broken by the remaining columns, which keeps
the result deterministic across task retries. The key and order columns come first in the output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from casewatch.functions.columns import quoted


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values for each key."""
    return _select_per_key(F.min, df, keys, order)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the largest ``order`` values for each key."""
    return _select_per_key(F.max, df, keys, order)


def _select_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in keys and name not in order]
    row_struct = struct(*map(quoted, [*order, *other_cols]))
    return (
        df.groupBy(*keys)
        .agg(agg_func(row_struct).alias("_picked"))
        .select(*keys, "_picked.*")
    )
