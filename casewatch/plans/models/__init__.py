"""Model prediction queries. Holdout metrics are logged and written to a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.models import forecast, patients, seasons
from casewatch.plans.outputs import new_output_folder
from casewatch.sources.datasets import read_dataset


def death_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each case's risk of death with a model trained on cases with known outcomes."""
    result = patients.predict_death_risk(read_dataset(spark, data_dir, "notifications"))
    return result.reported(new_output_folder(spark, "death-risk"))


def icu_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the length of each ICU stay, including ongoing stays."""
    result = patients.predict_icu_stay(read_dataset(spark, data_dir, "notifications"))
    return result.reported(new_output_folder(spark, "icu-stay"))


def impute_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the likely cause of each case, including those with no specified cause."""
    result = patients.predict_cause(read_dataset(spark, data_dir, "notifications"))
    return result.reported(new_output_folder(spark, "likely-cause"))


def weekly_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of cases per state, backtesting on the last four complete weeks."""
    result = forecast.weekly_case_forecast(
        read_dataset(spark, data_dir, "stored_cases")
    )
    return result.reported(new_output_folder(spark, "weekly-case-forecast"))


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into four clusters by seasonal case profile."""
    return seasons.seasonal_profile_clusters(
        read_dataset(spark, data_dir, "notifications")
    )
