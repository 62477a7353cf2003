"""Queries for daily and monthly time series of the stored cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.analysis import series
from casewatch.sources.datasets import read_dataset


def daily_cases_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case counts for the latest 30 dates that have cases."""
    return series.get_latest_daily_cases(read_dataset(spark, data_dir, "stored_cases"))


def monthly_cases_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly case counts for the latest 12 months that have cases."""
    return series.get_latest_monthly_cases(
        read_dataset(spark, data_dir, "stored_cases")
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly case counts and month-over-month growth for the full history."""
    return series.compute_monthly_growth(read_dataset(spark, data_dir, "stored_cases"))


def monthly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute death counts and mortality by notification month."""
    return series.monthly_deaths(read_dataset(spark, data_dir, "stored_cases"))


def monthly_icu_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ICU admissions by notification month."""
    return series.count_monthly_icu_cases(read_dataset(spark, data_dir, "stored_cases"))


def monthly_vaccinated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count COVID-vaccinated cases and influenza-vaccinated cases by notification month."""
    return series.count_monthly_vaccinated(
        read_dataset(spark, data_dir, "stored_cases")
    )


def monthly_cases_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count male and female cases by month."""
    return series.monthly_cases_by_sex(read_dataset(spark, data_dir, "stored_cases"))


def monthly_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by month and final classification."""
    cases = read_dataset(spark, data_dir, "stored_cases")
    return series.count_monthly_cases_by_category(cases, "classification")


def monthly_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by month and outcome."""
    return series.count_monthly_cases_by_category(
        read_dataset(spark, data_dir, "stored_cases"), "outcome"
    )


def monthly_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by month and state of residence."""
    return series.count_monthly_cases_by_category(
        read_dataset(spark, data_dir, "stored_cases"), "state"
    )


def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all monthly counts and their growth rates in a single scan."""
    return series.build_monthly_overview(read_dataset(spark, data_dir, "stored_cases"))
