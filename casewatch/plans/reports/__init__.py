"""Queries for the surveillance report, its datasets and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.analysis import report_data
from casewatch.jobs import open_data, questions, report
from casewatch.plans.outputs import new_output_folder
from casewatch.sources.datasets import read_dataset

PREDEFINED_QUERIES = {
    "all_cases": "SELECT count(*) FROM cases",
    "women": "SELECT count(*) FROM cases WHERE sex = 'Feminino'",
    "women_deaths": "SELECT count(*) FROM cases WHERE sex = 'Feminino' AND outcome = 'Óbito'",
}


def report_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested record containing the report's four series and its indicators."""
    return report_data.report_dataset(read_dataset(spark, data_dir, "stored_cases"))


def state_report_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested report record per state and write the records as JSON Lines."""
    cases = read_dataset(spark, data_dir, "stored_cases")
    return report.publish_state_reports(
        cases, new_output_folder(spark, "state-reports")
    )


def surveillance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Markdown report from the stored cases and the latest news search."""
    return report.surveillance_report(
        read_dataset(spark, data_dir, "stored_cases"),
        read_dataset(spark, data_dir, "news_responses"),
        new_output_folder(spark, "reports"),
    )


def publish_anonymous_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish case-level open data, generalising residence to achieve k-anonymity (k=5)."""
    return open_data.publish_cases(
        read_dataset(spark, data_dir, "notifications"),
        read_dataset(spark, data_dir, "municipalities"),
        new_output_folder(spark, "open-data"),
    )


def adhoc_case_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three predefined SQL count queries against the case table."""
    cases = read_dataset(spark, data_dir, "stored_cases")
    return questions.run_count_queries(cases, PREDEFINED_QUERIES)
