"""Mortality by patient group, location, clinical signs and time since onset.

Cases are pre-aggregated by a few categorical columns, and all later steps operate on those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    lit,
    product,
    sequence,
    sort_array,
    try_divide,
)

from casewatch.analysis.series import STATE_KEYS, count_cases_by_period
from casewatch.cases import AGE_COLUMNS, age_band, get_first_rows
from casewatch.codebook import SIGNS, died, is_closed, is_yes
from casewatch.functions.columns import sum_columns
from casewatch.functions.dates import days_between, year_of
from casewatch.functions.rates import percent, wilson_interval


def age_sex_severity(raw: DataFrame) -> DataFrame:
    """Compute mortality, and the ICU rate among hospitalised cases, by year, age band and sex."""
    is_hospitalised = is_yes("hospitalised")
    return (
        get_first_rows(
            raw, "notified_on", "sex", *AGE_COLUMNS, "outcome", "hospitalised", "icu"
        )
        .groupBy(
            year_of("notified_on").alias("year"), age_band().alias("age_band"), "sex"
        )
        .agg(
            *_build_case_and_death_aggs(),
            count_if(is_hospitalised).alias("hospitalised"),
            count_if(is_hospitalised & is_yes("icu")).alias("hospitalised_icu"),
        )
        .withColumn("mortality_pct", percent("deaths", "cases"))
        .withColumn("icu_pct", percent("hospitalised_icu", "hospitalised"))
    )


def compute_closed_case_fatality(cases: DataFrame) -> DataFrame:
    """Compute the case fatality rate by state and month, with a 95% Wilson confidence interval.

    The denominator is cases with a known outcome. The crude mortality rate treats open cases as
    survivors, so it is biased low for recent months and for states that are slow to close cases.
    """
    deaths = col("deaths")
    closed_cases = col("closed_cases")
    lower, upper = wilson_interval(deaths, closed_cases)
    counts = count_cases_by_period(
        cases, "month", STATE_KEYS, closed_cases=is_closed(), deaths=died()
    )
    return counts.withColumns(
        {
            "fatality_pct": percent(deaths, closed_cases),
            "lower_pct": lower,
            "upper_pct": upper,
        }
    )


def compute_standardised_mortality(raw: DataFrame) -> DataFrame:
    """Compute the ratio of observed to expected deaths for each notifying municipality.

    Expected deaths adjust for case mix using national rates by age band, sex and classification.
    """
    strata = ["age_band", "sex", "classification"]
    stratum_window = Window.partitionBy(*strata)
    national_rate = F.sum("deaths").over(stratum_window) / F.sum("cases").over(
        stratum_window
    )
    return (
        get_first_rows(
            raw, "care_code", "sex", "classification", "outcome", *AGE_COLUMNS
        )
        .withColumn("age_band", age_band())
        .groupBy("care_code", *strata)
        .agg(*_build_case_and_death_aggs())
        .withColumn("expected_deaths", col("cases") * national_rate)
        .groupBy(col("care_code").alias("municipality_code"))
        .agg(*sum_columns("cases", "deaths", "expected_deaths"))
        .withColumn("mortality_ratio", try_divide("deaths", "expected_deaths"))
    )


def estimate_survival_curves(raw: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival by days since symptom onset for each classification.

    Recoveries and deaths from other causes are right-censored.
    """
    classification_window = Window.partitionBy("classification")
    days_to_outcome = days_between("onset_on", "closed_on")
    survival = product(1 - col("deaths") / col("at_risk")).over(
        classification_window.orderBy("day")
    )
    return (
        get_first_rows(raw, "classification", "outcome", "onset_on", "closed_on")
        .filter(is_closed() & (days_to_outcome >= 0))
        .groupBy("classification", days_to_outcome.alias("day"))
        .agg(*_build_case_and_death_aggs())
        .withColumn(
            "at_risk", F.sum("cases").over(classification_window.orderBy(desc("day")))
        )
        .filter(col("deaths") > 0)
        .select(
            "classification", "day", "at_risk", "deaths", survival.alias("survival")
        )
    )


def find_frequent_sign_sets(raw: DataFrame, min_support_pct: float = 1) -> DataFrame:
    """Return the sets of signs present in at least ``min_support_pct`` of cases, with mortality.

    Signs are encoded as a bitmask, so cases aggregate to at most 2,048 rows before each mask is
    exploded into its subsets. The empty set gives the total case count.
    """
    mask = col("sign_mask")
    subset = col("subset")
    cases = col("cases")
    sign_names = F.filter(lit(list(SIGNS)), lambda _, bit: getbit(subset, bit) == 1)
    return (
        get_first_rows(raw, "outcome", "sign_mask")
        .groupBy(mask)
        .agg(*_build_case_and_death_aggs())
        .withColumn("subset", explode(sequence(lit(0), mask)))
        .filter(subset.bitwiseAND(mask) == subset)
        .groupBy(subset)
        .agg(*sum_columns("cases", "deaths"))
        .withColumn("all_cases", F.max(cases).over(Window.partitionBy()))
        .filter((subset > 0) & (100 * cases >= min_support_pct * col("all_cases")))
        .select(
            array_join(sort_array(sign_names), "+").alias("signs"),
            bit_count(subset).cast("bigint").alias("sign_count"),
            cases,
            "deaths",
            percent("deaths", cases).alias("mortality_pct"),
        )
    )


def _build_case_and_death_aggs() -> list[Column]:
    return [count("*").alias("cases"), count_if(died()).alias("deaths")]
