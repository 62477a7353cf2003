"""Report time series and indicators, combined into one nested record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    flatten,
    isnotnull,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from casewatch.analysis.indicators import (
    INDICATOR_COLUMNS,
    COUNT_COLUMNS,
    aggregate_daily_counts,
    collect_daily_counts,
    build_rate_and_total_aggs,
    compute_recent_growth,
)
from casewatch.analysis.series import RECENT_DATES, RECENT_MONTHS, build_sex_conditions
from casewatch.functions.columns import sum_columns
from casewatch.functions.dates import month_of


def report_dataset(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one record, overall or per group, with four time series (oldest first) and metrics.

    A single scan produces daily counts, which are rolled up by month and then by group. Arrays
    hold one element per day or month with cases, so their size is bounded by the date range.
    """
    sex_aggs = {
        name: count_if(condition) for name, condition in build_sex_conditions().items()
    }
    month_struct = when(isnotnull("month"), struct("month", "cases", *sex_aggs))
    days, months = col("days"), col("months")
    return (
        aggregate_daily_counts(cases, by, **sex_aggs)
        .groupBy(*by, month_of("notified_on").alias("month"))
        .agg(
            collect_daily_counts().alias("days"),
            *sum_columns(*COUNT_COLUMNS, *sex_aggs),
        )
        .groupBy(*by)
        .agg(
            sort_array(flatten(collect_list(days))).alias("days"),
            sort_array(collect_list(month_struct)).alias("months"),
            *build_rate_and_total_aggs(),
        )
        .withColumn("growth_pct", compute_recent_growth(days))
        .select(
            *by,
            _take_last(days, RECENT_DATES).alias("daily_cases"),
            _select_struct_fields(
                _take_last(months, RECENT_MONTHS), "month", "cases"
            ).alias("monthly_cases"),
            _select_struct_fields(months, "month", "cases").alias("monthly_cases_all"),
            _select_struct_fields(months, "month", *sex_aggs).alias(
                "monthly_cases_by_sex"
            ),
            struct(*INDICATOR_COLUMNS).alias("metrics"),
        )
    )


def _take_last(entries: Column, count: int) -> Column:
    return reverse(F.slice(reverse(entries), 1, count))


def _select_struct_fields(entries: Column, *field_names: str) -> Column:
    return transform(
        entries,
        lambda entry: struct(*(entry[name].alias(name) for name in field_names)),
    )
