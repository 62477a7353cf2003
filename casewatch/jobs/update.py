"""End-to-end update: discover the portal's data files, download changes and load the folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from casewatch.collection.portal import (
    PORTAL_URL,
    data_links,
    get_pending_downloads,
    plan_downloads,
)
from casewatch.folders import Folder, ManagedFolder, list_folder_files
from casewatch.jobs.load import load_folder
from casewatch.jobs.tables import FETCH_LOG
from casewatch.scratch import materialize
from casewatch.sources import remote
from casewatch.sources.extracts import DIALECT, Dialect
from casewatch.sources.store import Store

log = logging.getLogger(__name__)

# Downloads each (file_name, url) to a folder and returns one (file_name, url, error) row per input.
Fetcher = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class UpdateReport:
    """The fetch log and load log rows written by one run."""

    fetches: DataFrame
    audit: DataFrame


def update_case_database(
    pages: DataFrame,
    size_checks: DataFrame,
    local_files: DataFrame,
    fetch: Fetcher,
    folder: str,
    store: Store,
    base_url: str = PORTAL_URL,
    dialect: Dialect = DIALECT,
) -> UpdateReport:
    """Download new and changed files linked from the pages, then load the folder's new cases.

    A failed download is logged and leaves any existing copy of the file in place. A warning is
    logged if the pages contain no data links, since the portal's layout may have changed.
    """
    plan = materialize(
        plan_downloads(data_links(pages, base_url), size_checks, local_files)
    )
    if plan.isEmpty():
        log.warning("the portal's pages link to no CSV file")
    downloads = (
        get_pending_downloads(plan).groupBy("file_name").agg(F.min("url").alias("url"))
    )
    fetch_results = _fetch_into(downloads, fetch, Folder(store.spark, folder))
    with store.commit() as txn:
        version = lit(txn.version + 1)
        fetches = txn.append(
            FETCH_LOG, fetch_results.withColumn("store_version", version)
        )
    if n_failed := fetches.filter(isnotnull("error")).count():
        log.warning(
            "%d files could not be fetched; see the table %s", n_failed, FETCH_LOG.name
        )
    return UpdateReport(fetches, load_folder(folder, store, dialect=dialect))


def update_from_portal(
    page_urls: Sequence[str],
    base_url: str,
    folder: str,
    store: Store,
    dialect: Dialect = DIALECT,
) -> UpdateReport:
    """Run the update against the live portal. Raise ``OSError`` if any page cannot be read."""
    spark = store.spark
    pages = remote.fetch_pages(
        spark.createDataFrame([(url,) for url in page_urls], "url string")
    )
    if failed_page := pages.filter(isnotnull("error")).select("url", "error").first():
        raise OSError(f"could not read {failed_page.url}: {failed_page.error}")
    size_checks = remote.check_sizes(data_links(pages, base_url))
    local_files = list_folder_files(spark, folder)
    return update_case_database(
        pages,
        size_checks,
        local_files,
        remote.download,
        folder,
        store,
        base_url,
        dialect,
    )


def _fetch_into(downloads: DataFrame, fetch: Fetcher, target: Folder) -> DataFrame:
    """Download to a staging folder that the loader ignores, then move the files into ``target``.

    Replaced files are archived under ``_superseded``.
    """
    target.create()
    with ManagedFolder(downloads.sparkSession, target.path, "_fetch-") as staging:
        fetch_results = fetch(downloads, staging.path)
        for file in staging.files():
            if target.has(file.name):
                target.move_in(
                    target.child(file.name), f"_superseded/{staging.name}/{file.name}"
                )
            target.move_in(file.path, file.name)
    return fetch_results
