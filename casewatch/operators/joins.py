"""Join helpers for large tables and skewed keys.

Spark chooses broadcast joins from a size estimate that can be far too low for highly compressed
files and checkpoints. These helpers scan the data to measure its size instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)

from casewatch.functions.columns import zero_if_null
from casewatch.operators.frames import evaluate_once

BROADCAST_BYTES = 64 * 1024 * 1024
NUM_SALTS = 256

_BYTES_PER_ENTRY = 64


def fits_broadcast(df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. It should be cheap to scan."""
    (size_bytes,) = df.select(_estimate_size_bytes()).first()
    return size_bytes <= broadcast_bytes


def with_join_hint(df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if ``df`` is small, else a merge hint. It should be cheap to scan."""
    (size_bytes,) = df.select(_estimate_size_bytes()).first()
    if size_bytes == 0:
        return df.limit(0)
    return broadcast(df) if size_bytes <= broadcast_bytes else df.hint("merge")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join a fact table to a much smaller lookup table, such as lines to files.

    The lookup is measured first, so it should be cheap to scan. If it fits in ``broadcast_bytes``,
    it is broadcast to avoid shuffling the facts. Otherwise the facts are shuffled and salted by row
    hash, spreading each join key over ``NUM_SALTS`` tasks.
    """
    if fits_broadcast(lookup, broadcast_bytes):
        return facts.join(broadcast(lookup), list(on), how)
    salted_facts = facts.withColumn("_salt", pmod(F.hash("*"), lit(NUM_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def prepare_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregation result for a sort-merge join on its possibly skewed grouping key.

    Spark splits skewed partitions only if both sides come directly from a shuffle. Passing the key
    through a generator hides this side's existing partitioning, which forces that shuffle.
    """
    return evaluate_once(aggregated_df, key, col(key)).hint("merge")


def prefilter_by_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Filter a large table to the rows whose key may appear in an incoming batch.

    The batch's key range is pushed down to the scan. For small batches, a broadcast semi-join on
    the keys filters the table further, so a daily load never shuffles years of existing rows.
    """
    keys = incoming_df.select(key).dropna()
    size_bytes, min_key, max_key = keys.select(
        _estimate_size_bytes(), F.min(key), F.max(key)
    ).first()
    if size_bytes == 0:
        return existing_df.limit(0)
    in_range_df = existing_df.filter(col(key).between(min_key, max_key))
    if size_bytes > broadcast_bytes:
        return in_range_df
    return in_range_df.join(broadcast(keys), key, "left_semi")


def _estimate_size_bytes() -> Column:
    """Return an aggregate expression estimating the rows' memory footprint in a hash table."""
    return zero_if_null(
        F.sum(octet_length(struct("*").cast("string")) + _BYTES_PER_ENTRY)
    )
