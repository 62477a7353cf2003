"""Approximate profiling of raw rows before deduplication, using sketches to avoid full shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    lower,
    trim,
    xxhash64,
)

from casewatch.cases import select_keyed_rows
from casewatch.functions.columns import zero_if_null, sum_columns
from casewatch.functions.dates import month_of
from casewatch.functions.parsing import is_missing
from casewatch.operators.sketches import (
    distinct_sketch,
    find_frequent_values,
    find_similar_sets,
)
from casewatch.quality.profiles import unpivot_fields, join_all_fields

_GROUPING_LEVELS = ["state_month", "state", "month", "all"]


def estimate_column_cardinality(raw_df: DataFrame) -> DataFrame:
    """Count non-missing values and estimate the cardinality of each raw field.

    Useful for distinguishing key, categorical and free-text fields.
    """
    field_stats = (
        unpivot_fields(raw_df)
        .filter(~is_missing("value"))
        .groupBy("position")
        .agg(
            count("*").alias("filled"),
            distinct_sketch(xxhash64("value")).alias("sketch"),
        )
    )
    return join_all_fields(raw_df, field_stats).select(
        "column_name",
        zero_if_null("filled").alias("non_null"),
        zero_if_null(hll_sketch_estimate("sketch")).alias("distinct_values"),
    )


def find_frequent_remarks(raw_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find trimmed, lowercased remarks that account for at least ``min_share`` of all remarks."""
    remarks = raw_df.filter(~is_missing("observa")).select(
        lower(trim("observa")).alias("remark")
    )
    return find_frequent_values(remarks, "remark", min_share)


def estimate_distinct_cases(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cases by state of residence and month, with all subtotals.

    Subtotals merge the per-group sketches, so a case that appears in several groups counts once.
    """
    return (
        select_keyed_rows(raw_df, ["state", "notified_on"])
        .filter(isnotnull("notified_on"))
        .groupBy("state", month_of("notified_on").alias("month"))
        .agg(count("*").alias("row_count"), distinct_sketch("case_id").alias("sketch"))
        .cube("state", "month")
        .agg(
            get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias("level"),
            *sum_columns("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("cases"),
        )
        .select("level", "state", "month", "row_count", "cases")
    )


def estimate_extract_overlap(raw_df: DataFrame, min_overlap: float = 0.1) -> DataFrame:
    """Find overlapping file pairs by Jaccard similarity of case IDs, regardless of file names."""
    pairs = find_similar_sets(
        select_keyed_rows(raw_df, ["source_file"]),
        "source_file",
        "case_id",
        min_overlap,
    )
    return pairs.toDF("file_a", "file_b", "overlap")
