"""Queries for data links, download plans and news sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.collection import news, portal
from casewatch.plans.outputs import new_output_folder
from casewatch.quality import sources
from casewatch.scratch import materialize
from casewatch.sources.datasets import read_dataset


def data_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract CSV links from the stored portal pages."""
    return portal.data_links(read_dataset(spark, data_dir, "portal_pages"))


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify linked files as new, changed or current, and write the pending download list."""
    plan = materialize(
        portal.plan_downloads(
            data_links(spark, data_dir),
            read_dataset(spark, data_dir, "remote_files"),
            read_dataset(spark, data_dir, "local_files"),
        )
    )
    portal.get_pending_downloads(plan).write.json(new_output_folder(spark, "downloads"))
    return plan


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the download folder with the portal listing by file name."""
    return portal.refresh_plan(
        read_dataset(spark, data_dir, "remote_files"),
        read_dataset(spark, data_dir, "local_files"),
    )


def source_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report portal pages and source files that would silently yield no data in an update."""
    pages, lines = (
        read_dataset(spark, data_dir, t) for t in ("portal_pages", "extract_lines")
    )
    return sources.collect_source_warnings(pages, lines)


def news_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed summary and source URLs of each stored news search."""
    return news.news_digest(read_dataset(spark, data_dir, "news_responses"))


def news_citation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each URL cited in a news summary appears in its search results."""
    return news.check_citations(read_dataset(spark, data_dir, "news_responses"))


def news_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hosts in each month's news search results."""
    return news.get_top_hosts(read_dataset(spark, data_dir, "news_responses"))
