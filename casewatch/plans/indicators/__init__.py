"""Queries for growth, mortality, ICU and vaccination rates, from national to file level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.analysis import indicators
from casewatch.sources.datasets import read_dataset


def headline_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent growth, deaths, and mortality, ICU and vaccination rates across all cases."""
    return indicators.headline_indicators(read_dataset(spark, data_dir, "stored_cases"))


def municipality_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline indicators per notifying municipality from the raw rows."""
    return indicators.compute_municipality_indicators(
        read_dataset(spark, data_dir, "notifications"),
        read_dataset(spark, data_dir, "municipalities"),
    )


def indicator_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and rates by state, year, classification and sex, with all subtotals."""
    return indicators.indicator_cube(read_dataset(spark, data_dir, "stored_cases"))


def extract_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mortality, ICU use, mean ICU stay and vaccination per raw file, before cleaning."""
    return indicators.compute_indicators_by_file(
        read_dataset(spark, data_dir, "notifications")
    )


def extract_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth and mortality per raw file, before cleaning."""
    return indicators.compute_monthly_rates_by_file(
        read_dataset(spark, data_dir, "notifications")
    )
