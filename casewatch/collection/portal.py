"""Plan file downloads from stored data portal pages.

A file counts as unchanged if its local and remote sizes are equal. An unknown remote size is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    lit,
    posexplode,
    struct,
    substring_index,
    when,
)

from casewatch.functions.columns import zero_if_null
from casewatch.functions.web import extract_hrefs
from casewatch.operators.changes import with_previous
from casewatch.operators.ranking import top_per_group

PORTAL_URL = "https://dados.example"


def data_links(
    pages: DataFrame, base_url: str = PORTAL_URL, suffix: str = ".csv"
) -> DataFrame:
    """Extract data file links in page order, including duplicates.

    An href that does not start with ``http`` is appended to ``base_url`` unchanged.
    """
    targets = F.filter(extract_hrefs("html"), lambda href: href.endswith(suffix))
    target = col("target")
    url = when(target.startswith("http"), target).otherwise(
        concat(lit(base_url), target)
    )
    return pages.select("page_id", posexplode(targets).alias("index", "target")).select(
        "page_id",
        (col("index") + 1).cast("bigint").alias("position"),
        substring_index(url, "/", -1).alias("file_name"),
        url.alias("url"),
    )


def plan_downloads(
    links: DataFrame, checks: DataFrame, local_files: DataFrame
) -> DataFrame:
    """Classify each linked URL as ``new``, ``changed`` or ``current`` by its latest size check."""
    latest_size = F.max(struct("checked_at", zero_if_null("size_bytes").alias("size")))[
        "size"
    ]
    return (
        links.groupBy("url", "file_name")
        .agg(count("*").alias("links"))
        .join(
            checks.groupBy("url").agg(latest_size.alias("remote_size")), "url", "left"
        )
        .fillna({"remote_size": 0})
        .join(_select_local_sizes(local_files), "file_name", "left")
        .select(
            "url",
            "file_name",
            "links",
            "remote_size",
            "local_size",
            _classify_file_action(),
        )
    )


def get_pending_downloads(plan: DataFrame) -> DataFrame:
    """Filter a download plan to new and changed files."""
    return plan.filter(col("action").isin("new", "changed"))


def refresh_plan(checks: DataFrame, local_files: DataFrame) -> DataFrame:
    """Reconcile portal and local files by name, marking local-only files as ``orphan``."""
    remote_sizes = checks.withColumn("remote_size", zero_if_null("size_bytes"))
    newest_first = [desc("checked_at"), desc("remote_size"), "url"]
    return (
        top_per_group(remote_sizes, ["file_name"], newest_first, 1)
        .join(_select_local_sizes(local_files), "file_name", "full")
        .select(
            "file_name", "url", "remote_size", "local_size", _classify_file_action()
        )
    )


def deduplicate_checks(checks: DataFrame) -> DataFrame:
    """Deduplicate checks by URL and timestamp, keeping the largest reported size."""
    max_size = F.max(zero_if_null("size_bytes"))
    return checks.groupBy("url", "checked_at").agg(max_size.alias("size_bytes"))


def detect_size_changes(checks: DataFrame) -> DataFrame:
    """Emit a ``new`` event for each URL's first check and a ``changed`` event for each size change.

    ``checks`` must be deduplicated with ``deduplicate_checks``, and is read twice.
    """
    history = with_previous(checks, "url", "checked_at", "size_bytes")
    previous_size = col("previous")
    return history.filter(~previous_size.eqNullSafe(col("size_bytes"))).select(
        "url",
        "checked_at",
        when(previous_size.isNull(), "new").otherwise("changed").alias("event"),
        "size_bytes",
        previous_size.alias("previous_size"),
    )


def _select_local_sizes(local_files: DataFrame) -> DataFrame:
    return local_files.select("file_name", col("size_bytes").alias("local_size"))


def _classify_file_action() -> Column:
    local_size = col("local_size")
    remote_size = col("remote_size")
    return (
        when(local_size.isNull(), "new")
        .when(remote_size.isNull(), "orphan")
        .when(remote_size == local_size, "current")
        .otherwise("changed")
        .alias("action")
    )
