"""Queries for intensive care, mortality, survival and vaccine effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.analysis import intensive_care, severity, vaccines
from casewatch.sources.datasets import read_dataset


def icu_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients in intensive care by day and notifying state."""
    return intensive_care.compute_icu_daily_census(
        read_dataset(spark, data_dir, "notifications")
    )


def icu_stay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median, p90 and maximum ICU length of stay by state and classification."""
    return intensive_care.compute_icu_stay_distribution(
        read_dataset(spark, data_dir, "notifications")
    )


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves from symptom onset, by classification."""
    return severity.estimate_survival_curves(
        read_dataset(spark, data_dir, "notifications")
    )


def age_sex_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mortality and ICU use by year, age band and sex."""
    return severity.age_sex_severity(read_dataset(spark, data_dir, "notifications"))


def standardised_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's observed deaths with those expected for its case mix."""
    return severity.compute_standardised_mortality(
        read_dataset(spark, data_dir, "notifications")
    )


def vaccination_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly crude and adjusted mortality risk ratios for vaccinated vs. unvaccinated."""
    return vaccines.estimate_vaccination_risk_ratio(
        read_dataset(spark, data_dir, "notifications")
    )


def vaccine_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly vaccine effectiveness against severe illness, using other-cause controls."""
    return vaccines.estimate_vaccine_effectiveness(
        read_dataset(spark, data_dir, "notifications")
    )


def frequent_sign_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of symptoms and risk factors, with the mortality of each."""
    return severity.find_frequent_sign_sets(
        read_dataset(spark, data_dir, "notifications")
    )


def closed_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fatality rate of closed cases by state and month, with a confidence interval."""
    return severity.compute_closed_case_fatality(
        read_dataset(spark, data_dir, "stored_cases")
    )
