"""Headline indicators: recent growth and the mortality, ICU and vaccination rates.

Rates use all cases as the denominator, including those with a null date or unknown labels. Growth
compares the latest seven dates that have cases with the previous seven such dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    grouping_id,
    size,
    sort_array,
    struct,
    when,
)

from casewatch.analysis.series import count_cases_by_period
from casewatch.cases import (
    ICU_DATE_COLUMNS,
    get_first_rows,
    select_attributes,
    stay_days,
)
from casewatch.codebook import died, is_yes
from casewatch.functions.columns import array_sum, alias_columns, zero_if_null
from casewatch.functions.dates import year_of
from casewatch.functions.rates import growth_percent, percent, format_percent
from casewatch.operators.series import with_growth

GROWTH_WINDOW_DATES = 7

# The additive counts from which all indicators are derived, and the numerator of each rate.
COUNT_COLUMNS = ("cases", "deaths", "icu_cases", "vaccinated_cases")
RATE_NUMERATORS = {
    "mortality_pct": "deaths",
    "icu_pct": "icu_cases",
    "vaccination_pct": "vaccinated_cases",
}
INDICATOR_COLUMNS = ("growth_pct", *RATE_NUMERATORS, "deaths", "total")


def build_count_aggs() -> list[Column]:
    """Return aggregate expressions that compute ``COUNT_COLUMNS`` from case rows."""
    return [
        count("*").alias("cases"),
        count_if(died()).alias("deaths"),
        count_if(is_yes("icu")).alias("icu_cases"),
        count_if(is_yes("covid_vaccinated")).alias("vaccinated_cases"),
    ]


def build_rate_and_total_aggs() -> list[Column]:
    """Return aggregates that compute the rates, ``deaths`` and ``total`` from ``COUNT_COLUMNS``."""
    total = F.sum("cases")
    rates = [
        percent(F.sum(numerator), total).alias(rate)
        for rate, numerator in RATE_NUMERATORS.items()
    ]
    return [
        *rates,
        zero_if_null(F.sum("deaths")).alias("deaths"),
        zero_if_null(total).alias("total"),
    ]


def collect_daily_counts() -> Column:
    """Return an aggregate that collects daily counts into an unordered array.

    The array holds one small (date, cases) struct per non-null date.
    """
    date = col("notified_on")
    return collect_list(when(date.isNotNull(), struct(date.alias("date"), "cases")))


def compute_recent_growth(counts: Column) -> Column:
    """Compute growth from a ``collect_daily_counts`` array, or null without two full periods."""
    newest_first = sort_array(counts, asc=False)["cases"]
    recent = array_sum(F.slice(newest_first, 1, GROWTH_WINDOW_DATES))
    previous = array_sum(
        F.slice(newest_first, GROWTH_WINDOW_DATES + 1, GROWTH_WINDOW_DATES)
    )
    return when(
        size(counts) >= 2 * GROWTH_WINDOW_DATES, growth_percent(recent, previous)
    )


def aggregate_daily_counts(
    cases: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and ``extra_aggs`` per date and group, including null dates."""
    return cases.groupBy("notified_on", *by).agg(
        *build_count_aggs(), *alias_columns(extra_aggs)
    )


def compute_indicators_from_counts(
    daily_counts: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate daily counts to one row per group: ``extra_aggs``, then ``INDICATOR_COLUMNS``."""
    growth = compute_recent_growth(collect_daily_counts()).alias("growth_pct")
    return daily_counts.groupBy(*by).agg(
        *alias_columns(extra_aggs), growth, *build_rate_and_total_aggs()
    )


def headline_indicators(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the indicators for the whole table, or per group, in a single scan."""
    return compute_indicators_from_counts(aggregate_daily_counts(cases, by), by)


def compute_municipality_indicators(
    raw: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute the headline indicators per notifying municipality and look up its name."""
    join_key = "municipality_code"
    cases = get_first_rows(
        raw, "care_code", "notified_on", "outcome", "icu", "covid_vaccinated"
    )
    return (
        headline_indicators(cases.withColumnRenamed("care_code", join_key), [join_key])
        .join(municipalities, join_key, "left")
        .select(join_key, "municipality_name", *INDICATOR_COLUMNS)
    )


def indicator_cube(cases: DataFrame) -> DataFrame:
    """Build a cube of counts and rates over state, year, classification and sex.

    ``level`` is the grouping ID, with one bit per rolled-up dimension, and distinguishes subtotal
    nulls from nulls in the data. Cases are pre-aggregated at the finest grain, so only aggregated
    rows are expanded into the 16 grouping sets.
    """
    dimensions = ["state", "year", "classification", "sex"]
    return (
        cases.withColumn("year", year_of("notified_on"))
        .groupBy(*dimensions)
        .agg(*build_count_aggs())
        .cube(*dimensions)
        .agg(grouping_id().alias("level"), *build_rate_and_total_aggs())
        .select("level", *dimensions, "total", "deaths", *RATE_NUMERATORS)
    )


def compute_indicators_by_file(raw: DataFrame) -> DataFrame:
    """Compute summary indicators per raw file, including duplicates and rows with invalid keys.

    Unlike the headline rate, the ICU rate here uses hospitalised cases as the denominator.
    """
    coded_columns = ["outcome", "hospitalised", "icu", "covid_vaccinated"]
    notifications = select_attributes(
        raw, ["source_file", *coded_columns, *ICU_DATE_COLUMNS]
    )
    total = count("*")
    is_hospitalised = is_yes("hospitalised")
    rate_operands = {
        "mortality": (count_if(died()), total),
        "icu": (count_if(is_hospitalised & is_yes("icu")), count_if(is_hospitalised)),
        "vaccination": (count_if(is_yes("covid_vaccinated")), total),
    }
    return notifications.groupBy("source_file").agg(
        total.alias("total"),
        *(
            percent(*counts).alias(f"{name}_pct")
            for name, counts in rate_operands.items()
        ),
        avg(stay_days()).alias("mean_icu_days"),
        *(
            format_percent(*counts).alias(f"{name}_label")
            for name, counts in rate_operands.items()
        ),
    )


def compute_monthly_rates_by_file(raw: DataFrame) -> DataFrame:
    """Compute monthly growth and mortality per raw file, including duplicates and invalid keys."""
    by = ["source_file"]
    notifications = select_attributes(raw, [*by, "notified_on", "outcome"])
    return (
        with_growth(
            count_cases_by_period(notifications, "month", by, deaths=died()),
            "month",
            "cases",
            by,
        )
        .withColumn("mortality_pct", percent("deaths", "cases"))
        .drop("deaths")
    )
