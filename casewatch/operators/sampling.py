"""Deterministic random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, struct, xxhash64

from casewatch.functions.columns import integer_divide
from casewatch.operators.ranking import top_per_group

_CELL_KEY = ["_stratum", "_cell"]


def stratified_sample(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    balance_on: str,
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, adding ``stratum_size`` and ``weight`` columns.

    Systematic sampling with a random start allocates the sample proportionally across the
    low-cardinality ``balance_on`` column. This preserves its distribution while giving every row
    in a stratum the same inclusion probability. Randomness comes from hashing the unique ``key``,
    so the result is independent of row order.
    """
    keyed_df = df.withColumns(
        {"_stratum": struct(*strata), "_cell": struct(balance_on)}
    )
    candidates = top_per_group(
        keyed_df, _CELL_KEY, [xxhash64(lit(seed), key), key], size
    )
    return (
        candidates.join(_allocate_quotas(keyed_df, size, seed), _CELL_KEY)
        .filter(col("position") <= col("_quota"))
        .drop(*_CELL_KEY, "position", "_quota")
    )


def _allocate_quotas(keyed_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Allocate cell quotas by systematic sampling over each stratum's cumulative row counts."""
    window = Window.partitionBy("_stratum")
    cell_size = col("count")
    cell_end = col("reach")
    stratum_size = col("stratum_size")
    sample_size = least(stratum_size, lit(size))
    random_start = pmod(xxhash64(lit(seed), "_stratum"), stratum_size)

    def count_draws_before(offset: Column) -> Column:
        return integer_divide(offset * sample_size + random_start, stratum_size)

    return (
        keyed_df.groupBy(*_CELL_KEY)
        .count()
        .withColumn("reach", F.sum(cell_size).over(window.orderBy("_cell")))
        .withColumn("stratum_size", F.sum(cell_size).over(window))
        .select(
            *_CELL_KEY,
            stratum_size,
            (stratum_size / sample_size).alias("weight"),
            (
                count_draws_before(cell_end) - count_draws_before(cell_end - cell_size)
            ).alias("_quota"),
        )
    )
