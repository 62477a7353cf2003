"""Data quality checks and profiles for source extracts and raw notification rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.plans.outputs import new_output_folder
from casewatch.quality import estimates, layouts, profiles, timelines, validation
from casewatch.scratch import write_and_read
from casewatch.sources.datasets import read_dataset
from casewatch.sources.extracts import Extracts


def _read_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts.from_lines(read_dataset(spark, data_dir, "extract_lines"))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all extracts have the same columns and list those missing from each."""
    return layouts.header_check(_read_extracts(spark, data_dir))


def inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each extract."""
    return layouts.inferred_types(_read_extracts(spark, data_dir))


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose inferred type differs from their type in the first extract."""
    return layouts.type_drift(_read_extracts(spark, data_dir))


def extract_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record and column counts per extract, plus the total record count."""
    return layouts.extract_sizes(_read_extracts(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines with more fields than their header to a quarantine folder."""
    rejected = _read_extracts(spark, data_dir).rejected_lines()
    return write_and_read(
        rejected.hint("rebalance"), new_output_folder(spark, "rejected-lines")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, non-missing count and inferred type of each raw field."""
    return profiles.column_profile(read_dataset(spark, data_dir, "notifications"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw value in the coded fields."""
    return profiles.value_counts(read_dataset(spark, data_dir, "notifications"))


def extract_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five rows of each raw file."""
    return profiles.extract_preview(read_dataset(spark, data_dir, "notifications"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of indicator input fields by notifying state and month."""
    return profiles.field_completeness(read_dataset(spark, data_dir, "notifications"))


def code_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label distribution drift in each raw file relative to the first file."""
    return profiles.code_distribution_drift(
        read_dataset(spark, data_dir, "notifications")
    )


def validate_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into valid and quarantined rows, and list each failed check."""
    raw_df = read_dataset(spark, data_dir, "notifications")
    return validation.quarantine_invalid_rows(
        raw_df, new_output_folder(spark, "validated")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 random cases per state and year for manual review, with sampling weights."""
    return validation.review_sample(read_dataset(spark, data_dir, "stored_cases"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw field."""
    return estimates.estimate_column_cardinality(
        read_dataset(spark, data_dir, "notifications")
    )


def approx_frequent_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find free-text remarks that each account for at least 1% of all remarks."""
    return estimates.find_frequent_remarks(
        read_dataset(spark, data_dir, "notifications")
    )


def approx_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases in the raw rows by state and month, with subtotals."""
    return estimates.estimate_distinct_cases(
        read_dataset(spark, data_dir, "notifications")
    )


def approx_extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw file pairs whose case IDs have an estimated Jaccard similarity of at least 0.1."""
    return estimates.estimate_extract_overlap(
        read_dataset(spark, data_dir, "notifications")
    )


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of each date field per raw file and count the parseable values."""
    return timelines.profile_date_formats(
        read_dataset(spark, data_dir, "notifications")
    )


def timeline_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case dates that are in an impossible order, such as onset before birth."""
    return timelines.find_timeline_conflicts(
        read_dataset(spark, data_dir, "notifications")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's reporting gaps that are longer than expected by chance."""
    return timelines.find_reporting_gaps(read_dataset(spark, data_dir, "notifications"))
