"""Change tracking over time: previous values and version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    hour,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    to_date,
    unix_date,
)


def with_previous(df: DataFrame, key: str, time_col: str, value_col: str) -> DataFrame:
    """Add each key's ``previous`` value to a log with one row per key and timestamp.

    A key's history may be too large for one task, so it is partitioned by hour. Each hour gets an
    extra row that carries forward the last preceding value. The DataFrame is read twice.
    """
    bucketed_df = df.withColumn(
        "_hour", unix_date(to_date(time_col)) * 24 + hour(time_col)
    )
    hourly_last_df = bucketed_df.groupBy(key, "_hour").agg(
        max_by(value_col, time_col).alias(value_col)
    )
    carryover_df = hourly_last_df.withColumn(
        value_col, lag(value_col).over(Window.partitionBy(key).orderBy("_hour"))
    )
    hour_window = Window.partitionBy(key, "_hour").orderBy(asc_nulls_first(time_col))
    return (
        bucketed_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn("previous", lag(value_col).over(hour_window))
        .filter(isnotnull(time_col))
        .drop("_hour")
    )


def build_version_history(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from snapshots with one row per key and snapshot time.

    Consecutive snapshots with equal values form one version. Adds a 1-based ``version``,
    ``valid_from`` and ``valid_to``, which is null for the current version. Each window partition
    holds at most one row per snapshot.
    """
    key_window = Window.partitionBy(key).orderBy(time_col)
    tracked_values = struct(*value_cols)
    flagged_df = df.withColumn(
        "_starts", ~tracked_values.eqNullSafe(lag(tracked_values).over(key_window))
    )
    return flagged_df.filter("_starts").select(
        key,
        row_number().over(key_window).cast("bigint").alias("version"),
        col(time_col).alias("valid_from"),
        lead(time_col).over(key_window).alias("valid_to"),
        *value_cols,
    )
