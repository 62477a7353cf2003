"""Row numbering and top-k selection without shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from casewatch.functions.columns import alias_columns
from casewatch.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` up to 1000, Spark applies the group limit within each task before the shuffle.
    """
    position = col("position")
    return (
        rows.withColumn(
            "position",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
        )
        .filter(position <= k)
        .withColumn("position", position.cast("bigint"))
    )


def number_by_block(
    rows: DataFrame,
    block: str,
    order: Order,
    group_cols: Sequence[str] = (),
    **totals: Column,
) -> DataFrame:
    """Add each row's ``position`` in its group, sorted by ``block`` (nulls last), then ``order``.

    Rows are numbered within each block in parallel, then offset by the sizes of preceding blocks,
    so only one row per block passes through a single task. Each ``totals`` entry adds a group-wide
    count or sum in the same pass. The DataFrame is read twice.
    """
    keys = [*group_cols, block]
    group_window = Window.partitionBy(*group_cols)
    # Unlike plain columns, a struct join key compares its fields null-safely.
    block_key = struct(*keys).alias("_block")
    block_offset = F.sum("_size").over(
        group_window.orderBy(asc_nulls_last(block))
    ) - col("_size")
    group_totals = {name: F.sum(name).over(group_window) for name in totals}
    block_stats = rows.groupBy(*keys).agg(
        count("*").alias("_size"), *alias_columns(totals)
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.select("*", block_key, rank.alias("_rank"))
        .join(
            block_stats.select(
                block_key, block_offset.alias("_shift"), *alias_columns(group_totals)
            ),
            "_block",
        )
        .select(
            *rows.columns, *totals, (col("_shift") + col("_rank")).alias("position")
        )
    )


def number_rows(
    rows: DataFrame, order: Order, group_cols: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Add each row's ``position`` in its group, and any ``totals``, for groups of any size."""
    sorted_df = rows.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialise the rows to keep both reads consistent.
    materialized_df = materialize(sorted_df.withColumns(position_cols))
    return number_by_block(
        materialized_df, "_range", ["_place"], group_cols, **totals
    ).drop(*position_cols)
