"""Queries for regions, municipalities and patient flows between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.analysis import episodes, places, scan
from casewatch.plans.outputs import new_output_folder
from casewatch.quality import homes
from casewatch.sources.datasets import read_dataset


def _read_notifications_and_municipalities(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        read_dataset(spark, data_dir, name)
        for name in ("notifications", "municipalities")
    ]


def regional_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cases and deaths per 100,000 residents by health region."""
    return places.compute_regional_incidence(
        *_read_notifications_and_municipalities(spark, data_dir)
    )


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five municipalities by resident case count for each state and month."""
    return places.get_top_municipalities(
        *_read_notifications_and_municipalities(spark, data_dir)
    )


def patient_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by municipality of residence and notifying municipality."""
    return places.compute_patient_flows(
        *_read_notifications_and_municipalities(spark, data_dir)
    )


def referral_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score municipalities by direct and indirect patient inflow."""
    return places.rank_referral_hubs(read_dataset(spark, data_dir, "notifications"))


def care_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each municipality to the care centre where its dominant patient flow ends."""
    return places.find_care_catchments(read_dataset(spark, data_dir, "notifications"))


def link_patient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link cases with different notification numbers that likely belong to the same patient."""
    return episodes.link_patient_episodes(
        read_dataset(spark, data_dir, "notifications")
    )


def repair_home_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve residences against the registry by code, name or state, and write the result."""
    return homes.write_residences(
        *_read_notifications_and_municipalities(spark, data_dir),
        new_output_folder(spark, "homes"),
    )


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's most anomalous window of weeks and its statistical significance."""
    return scan.run_space_time_scan(
        *_read_notifications_and_municipalities(spark, data_dir)
    )
