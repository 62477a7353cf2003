"""Helpers for creating, validating and transforming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, explode, lit, posexplode
from pyspark.sql.types import StructType


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    available = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in available]:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimiser recognises as empty, so it can eliminate joins with it."""
    null_struct = lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def constant_rows(
    spark: SparkSession, index_col: str, **columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame from columns of strings, with a 0-based index in ``index_col``."""
    arrays = (
        lit(list(values)).cast("array<string>").alias(name)
        for name, values in columns.items()
    )
    rows = posexplode(arrays_zip(*arrays)).alias(index_col, "row")
    return spark.range(0, 1, 1, 1).select(rows).select(index_col, "row.*")


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    The optimiser inlines a plain projection into every filter and lambda that references it, but
    does not inline generator output.
    """
    return df.withColumn(name, explode(array(expr)))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows``.

    By default Spark sizes partitions by compressed bytes, up to a fixed number of partitions.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_rows // rows_per_task + 1, n_cores), *keys)


def with_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row as scalar subqueries.

    The subqueries rescan ``df``, so it should be materialised.
    """
    totals = {name: df.select(expr).scalar() for name, expr in aggregates.items()}
    return df.withColumns(totals)
