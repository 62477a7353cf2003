"""Generic time series operators for DataFrames with a date column.

Records are always aggregated first, so window functions process one row per time bucket. Window
size therefore depends on the time span rather than the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from casewatch.functions.columns import alias_columns, zero_if_null, sum_columns
from casewatch.functions.dates import month_of, week_of
from casewatch.functions.rates import growth_percent
from casewatch.operators.ranking import number_by_block

_BUCKETS = {"date": col, "week": week_of, "month": month_of}
_BUCKET_DAYS = {"date": 1, "week": 7}


def build_time_series(
    df: DataFrame, date: str, bucket: str, by: Sequence[str] = (), /, **measures: Column
) -> DataFrame:
    """Aggregate records by group and time bucket (``date``, ``week`` or ``month``).

    Records with a null date are dropped, and empty buckets produce no rows.
    """
    return (
        df.filter(col(date).isNotNull())
        .groupBy(*by, _BUCKETS[bucket](date).alias(bucket))
        .agg(*alias_columns(measures))
    )


def get_latest_buckets(series: DataFrame, bucket: str, count: int) -> DataFrame:
    """Return the latest ``count`` rows of a series with a 1-based ``position``, oldest first."""
    position = row_number().over(Window.orderBy(bucket)).cast("bigint")
    return series.orderBy(desc(bucket)).limit(count).withColumn("position", position)


def with_growth(
    series: DataFrame, bucket: str, measure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``growth_pct`` relative to the previous available bucket, regardless of gaps."""
    previous = lag(measure).over(Window.partitionBy(*by).orderBy(bucket))
    return series.withColumn("growth_pct", growth_percent(measure, previous))


def count_by_category_and_month(
    df: DataFrame, date: str, category: str, measure: str
) -> DataFrame:
    """Count all records by category and month, including nulls.

    ``position`` orders the result by month, then by count descending, then by category.
    """
    grouped = df.groupBy(category, month_of(date).alias("month"))
    # This no-op filter makes both downstream branches use the same aggregate, so it runs only once.
    counts = grouped.agg(F.count("*").alias(measure)).filter(col(measure) > 0)
    return number_by_block(counts, "month", [desc(measure), asc_nulls_last(category)])


def fill_gaps(
    series: DataFrame,
    bucket: str,
    measure: str,
    by: Sequence[str],
    until: str | None = None,
) -> DataFrame:
    """Zero-fill missing ``date`` or ``week`` buckets after each group's first row.

    Each group ends at its last row, or at the bucket in the ``until`` column if given. Other
    columns are forward-filled from the row before the gap.
    """
    bucket_days = _BUCKET_DAYS[bucket]
    next_bucket = lead(bucket).over(Window.partitionBy(*by).orderBy(bucket))
    gap_end = coalesce(date_sub(next_bucket, bucket_days), until or bucket)
    offset_days = col("_step")
    return (
        series.withColumn("_gap", datediff(gap_end, bucket))
        .withColumn("_step", explode(sequence(lit(0), "_gap", lit(bucket_days))))
        .withColumn(bucket, date_add(bucket, offset_days))
        .withColumn(measure, when(offset_days == 0, col(measure)).otherwise(0))
        .drop("_gap", "_step")
    )


def rolling_sum(
    measure: Column | str, bucket: str, by: Sequence[str], max_lag: int, min_lag: int
) -> Column:
    """Sum a measure from ``max_lag`` to ``min_lag`` days back; missing buckets count as zero."""
    window = (
        Window.partitionBy(*by)
        .orderBy(unix_date(bucket))
        .rangeBetween(-max_lag, -min_lag)
    )
    return zero_if_null(F.sum(measure).over(window))


def with_runs(
    series: DataFrame, bucket: str, by: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Add a per-group ``run`` ID that increments whenever a gap exceeds ``max_gap_days``."""
    window = Window.partitionBy(*by).orderBy(bucket)
    return (
        series.withColumn("_gap", datediff(bucket, lag(bucket).over(window)))
        .withColumn("run", count_if(col("_gap") > max_gap_days).over(window))
        .drop("_gap")
    )


def merge_counts(dfs: Sequence[DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Union DataFrames with the same columns and sum their counts by key, including null keys."""
    count_cols = [name for name in dfs[0].columns if name not in key_cols]
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy(*key_cols)
        .agg(*sum_columns(*count_cols))
    )
