"""Queries that build, merge and audit the case table.

Queries that modify the table run against a new store initialised from ``stored_cases``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch import cases
from casewatch.codebook import CASE_COLUMNS
from casewatch.jobs import backfill, load, merge, summary, withdrawals
from casewatch.jobs.tables import CASE_HISTORY, CASES, WITHDRAWN_CASES
from casewatch.plans.outputs import create_empty_store, create_working_copy
from casewatch.quality import revisions
from casewatch.sources.datasets import read_dataset
from casewatch.sources.extracts import Extracts


def prepare_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, decode and deduplicate the raw rows into one case per notification number."""
    return cases.prepare_cases(read_dataset(spark, data_dir, "notifications"))


def describe_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored cases to the case table and describe its columns."""
    return merge.describe_cases(create_working_copy(spark, data_dir))


def append_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new cases from the raw rows and return the full table."""
    store = create_working_copy(spark, data_dir)
    merge.append_new_cases(read_dataset(spark, data_dir, "notifications"), store)
    return store.read(CASES).selectExpr(
        *CASE_COLUMNS, "source_file IS NOT NULL AS inserted"
    )


def upsert_case_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per case and return the table with each case's merge action."""
    store = create_working_copy(spark, data_dir)
    actions = merge.upsert_corrections(
        read_dataset(spark, data_dir, "notifications"), store
    )
    merged_df = merge.read_cases(store).join(actions.hint("merge"), "case_id", "left")
    return merged_df.fillna({"action": "kept"})


def reload_case_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Overwrite one year of the table from the latest raw rows and return the full table."""
    store = create_working_copy(spark, data_dir)
    merge.reload_year(read_dataset(spark, data_dir, "notifications"), store, year)
    return store.read(CASES).selectExpr(
        *CASE_COLUMNS, "source_file IS NOT NULL AS reloaded"
    )


def remove_withdrawn_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive cases missing from reissued extracts and return both active and archived cases."""
    store = create_working_copy(spark, data_dir)
    withdrawals.remove_withdrawn_cases(
        read_dataset(spark, data_dir, "notifications"), store
    )
    archived_df = store.read(WITHDRAWN_CASES)
    combined_df = archived_df.unionByName(
        merge.read_cases(store), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        *CASE_COLUMNS, "last_file IS NOT NULL AS withdrawn", "last_file"
    )


def backfill_case_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill date, municipality and age columns from the raw rows and return the table."""
    store = create_working_copy(spark, data_dir)
    backfill.backfill_details(read_dataset(spark, data_dir, "notifications"), store)
    backfilled_df = store.read(CASES).select(
        *CASE_COLUMNS, *backfill.DETAIL_COLUMN_TYPES
    )
    return backfilled_df.withColumnRenamed("details_file", "source_file")


def update_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary by state, append new cases and refresh it incrementally."""
    store = create_working_copy(spark, data_dir)
    summary.refresh_daily_summary(store)
    merge.append_new_cases(read_dataset(spark, data_dir, "notifications"), store)
    return summary.refresh_daily_summary(store)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract lines into the table and return a per-file audit of line outcomes."""
    extracts = Extracts.from_lines(read_dataset(spark, data_dir, "extract_lines"))
    with create_working_copy(spark, data_dir).commit() as transaction:
        return load.load_extracts(extracts, transaction).drop("store_version")


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that differ between an insert-only table and the latest raw rows."""
    return revisions.ignored_corrections(
        read_dataset(spark, data_dir, "notifications"),
        read_dataset(spark, data_dir, "stored_cases"),
    )


def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every published version of each case with its validity period (SCD Type 2)."""
    history = revisions.build_case_history(
        read_dataset(spark, data_dir, "notifications")
    )
    with create_empty_store(spark).commit() as transaction:
        return transaction.replace(CASE_HISTORY, history)


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cases added, removed or changed in each new version of an extract."""
    return revisions.diff_extract_versions(
        read_dataset(spark, data_dir, "notifications")
    )


def indicators_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time totals and rates as of each publication of raw files."""
    return revisions.compute_point_in_time_indicators(
        read_dataset(spark, data_dir, "notifications")
    )
