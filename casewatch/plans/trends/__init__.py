"""Queries for trends, alerts and reporting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.analysis import alerts, delays, transmission, trends
from casewatch.sources.datasets import read_dataset


def weekly_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's weekly case counts week over week and year over year."""
    return trends.compute_weekly_state_trends(
        read_dataset(spark, data_dir, "stored_cases")
    )


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily cases per state with a 7-day moving average and running total."""
    return trends.compute_daily_moving_average(
        read_dataset(spark, data_dir, "stored_cases")
    )


def growth_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend to daily case counts for each state and month."""
    return trends.fit_growth_rate(read_dataset(spark, data_dir, "stored_cases"))


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the weeks when each state's case trend changes between rising, steady and falling."""
    return trends.detect_trend_change_points(
        read_dataset(spark, data_dir, "stored_cases")
    )


def outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks when a municipality's cases far exceed its trailing eight-week baseline."""
    return alerts.detect_outbreaks(read_dataset(spark, data_dir, "notifications"))


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each state's epidemic waves and return their start, end, peak and death count."""
    return alerts.detect_epidemic_waves(read_dataset(spark, data_dir, "stored_cases"))


def nowcast_recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each state's cases for the latest 12 weeks, adjusting for reporting delays."""
    return delays.nowcast_recent_weeks(read_dataset(spark, data_dir, "notifications"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the days from symptom onset to notification, by state and year."""
    return delays.compute_notification_delay_quantiles(
        read_dataset(spark, data_dir, "notifications")
    )


def endemic_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's weekly cases with historical quartiles for the same time of year."""
    return trends.compute_endemic_channel(read_dataset(spark, data_dir, "stored_cases"))


def reproduction_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's weekly reproduction number and its credible interval."""
    return transmission.estimate_reproduction_numbers(
        read_dataset(spark, data_dir, "notifications")
    )
