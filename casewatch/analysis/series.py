"""Daily and monthly time series of case counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from casewatch.codebook import FEMALE, MALE, died, is_yes
from casewatch.functions.rates import percent
from casewatch.operators.series import (
    count_by_category_and_month,
    get_latest_buckets,
    build_time_series,
    with_growth,
)

RECENT_DATES = 30
RECENT_MONTHS = 12
STATE_KEYS = ("state",)

_VACCINATION_COLUMNS = ("covid_vaccinated", "flu_vaccinated")


def count_cases_by_period(
    cases: DataFrame, bucket: str, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Count cases per group and notification ``date``, ``week`` or ``month``, excluding null dates.

    Each keyword argument adds a column counting the cases that match its condition.
    """
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    return build_time_series(
        cases, "notified_on", bucket, by, cases=count("*"), **counts
    )


def count_cases_by_state(
    cases: DataFrame, bucket: str, **conditions: Column
) -> DataFrame:
    """Apply ``count_cases_by_period`` per state, excluding cases with a null state."""
    return count_cases_by_period(
        cases.filter(col("state").isNotNull()), bucket, STATE_KEYS, **conditions
    )


def build_sex_conditions() -> dict[str, Column]:
    """Return the conditions for male and female cases. Cases of unknown sex match neither."""
    return {"male_cases": col("sex") == MALE, "female_cases": col("sex") == FEMALE}


def monthly_cases(cases: DataFrame) -> DataFrame:
    """Count cases per month over the full history."""
    return count_cases_by_period(cases, "month")


def get_latest_daily_cases(
    cases: DataFrame, num_dates: int = RECENT_DATES
) -> DataFrame:
    """Return counts for the latest ``num_dates`` dates with cases, regardless of today's date."""
    return get_latest_buckets(count_cases_by_period(cases, "date"), "date", num_dates)


def get_latest_monthly_cases(
    cases: DataFrame, num_months: int = RECENT_MONTHS
) -> DataFrame:
    """Return counts for the latest ``num_months`` months with cases, including a partial month."""
    return get_latest_buckets(monthly_cases(cases), "month", num_months)


def compute_monthly_growth(cases: DataFrame) -> DataFrame:
    """Compute monthly case counts and growth relative to the previous month with cases."""
    return with_growth(monthly_cases(cases), "month", "cases")


def monthly_deaths(cases: DataFrame) -> DataFrame:
    """Count deaths per month and compute mortality over all cases, including unknown outcomes."""
    counts = count_cases_by_period(cases, "month", deaths=died())
    return counts.withColumn("mortality_pct", percent("deaths", "cases"))


def count_monthly_icu_cases(cases: DataFrame) -> DataFrame:
    """Count cases admitted to the ICU per month (not occupied beds or patient-days)."""
    return count_cases_by_period(cases, "month", icu_cases=is_yes("icu")).drop("cases")


def count_monthly_vaccinated(cases: DataFrame) -> DataFrame:
    """Count COVID-vaccinated and influenza-vaccinated cases per month."""
    return count_cases_by_period(
        cases, "month", **_build_yes_conditions(*_VACCINATION_COLUMNS)
    ).drop("cases")


def monthly_cases_by_sex(cases: DataFrame) -> DataFrame:
    """Count male and female cases per month."""
    return count_cases_by_period(cases, "month", **build_sex_conditions()).drop("cases")


def count_monthly_cases_by_category(cases: DataFrame, category: str) -> DataFrame:
    """Count cases by month and the ``category`` column. Cases without a date get a null month."""
    return count_by_category_and_month(cases, "notified_on", category, "cases")


def build_monthly_overview(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a wide table of all monthly counts in a single aggregation."""
    conditions = {
        "deaths": died(),
        **_build_yes_conditions("icu", *_VACCINATION_COLUMNS),
        **build_sex_conditions(),
    }
    return with_growth(
        count_cases_by_period(cases, "month", by, **conditions), "month", "cases", by
    )


def _build_yes_conditions(*column_names: str) -> dict[str, Column]:
    return {f"{name}_cases": is_yes(name) for name in column_names}
