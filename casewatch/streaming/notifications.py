"""Streaming aggregations over the raw feed, deduplicated to the first row of each case.

The set of seen keys is unbounded, so it is stored in a sorted Parquet table rather than in
Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from casewatch.analysis.alerts import detect_case_clusters
from casewatch.analysis.series import count_cases_by_period
from casewatch.cases import select_keyed_rows
from casewatch.codebook import FILE_ORDER, died, is_yes
from casewatch.jobs.merge import insert_new_rows
from casewatch.operators.series import merge_counts
from casewatch.sources.store import Changes, Store, Table
from casewatch.streaming.runner import create_store_writer

DAILY_CASES = Table(
    "daily_cases",
    "notified_on date, state string, cases bigint, deaths bigint, icu_cases bigint",
)
HOSPITAL_CLUSTERS = Table(
    "hospital_clusters",
    "municipality_code bigint, first_date date, last_date date, cases bigint",
)

_COUNTED_CASES = Table(
    "daily_cases_seen",
    "case_id bigint, notified_on date, state string, outcome string, icu string",
    sort_by=("case_id",),
)
_SCREENED_CASES = Table(
    "hospital_clusters_seen",
    "case_id bigint, notified_on date, care_code bigint, hospital_acquired string",
    sort_by=("case_id",),
)
_HOSPITAL_DAYS = Table(
    "hospital_clusters_days", "municipality_code bigint, date date, cases bigint"
)


def count_daily_cases(raw: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``DAILY_CASES``: cases, deaths and ICU admissions by date and state of residence."""

    def update_counts(batch_df: DataFrame, changes: Changes) -> None:
        new_cases = insert_new_rows(batch_df, changes, _COUNTED_CASES)
        counts = count_cases_by_period(
            new_cases, "date", ["state"], deaths=died(), icu_cases=is_yes("icu")
        )
        partial_counts = [
            changes.read(DAILY_CASES),
            counts.withColumnRenamed("date", "notified_on"),
        ]
        changes.replace(
            DAILY_CASES, merge_counts(partial_counts, ["notified_on", "state"])
        )

    keyed_rows = select_keyed_rows(
        raw, [*FILE_ORDER, "notified_on", "state", "outcome", "icu"]
    )
    return create_store_writer(keyed_rows, store, DAILY_CASES.name, update_counts)


def detect_hospital_clusters(raw: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``HOSPITAL_CLUSTERS``: hospital-acquired case clusters by notifying municipality.

    Clusters are recomputed from daily counts, so a late-arriving case can merge two clusters.
    """
    municipality_col = "municipality_code"

    def update_clusters(batch_df: DataFrame, changes: Changes) -> None:
        new_cases = insert_new_rows(
            batch_df, changes, _SCREENED_CASES
        ).withColumnRenamed("care_code", municipality_col)
        hospital_acquired = new_cases.filter(
            is_yes("hospital_acquired") & isnotnull(municipality_col)
        )
        partial_counts = [
            changes.read(_HOSPITAL_DAYS),
            count_cases_by_period(hospital_acquired, "date", [municipality_col]),
        ]
        daily_counts = changes.replace(
            _HOSPITAL_DAYS, merge_counts(partial_counts, [municipality_col, "date"])
        )
        changes.replace(HOSPITAL_CLUSTERS, detect_case_clusters(daily_counts))

    keyed_rows = select_keyed_rows(
        raw, [*FILE_ORDER, "notified_on", "care_code", "hospital_acquired"]
    )
    return create_store_writer(
        keyed_rows, store, HOSPITAL_CLUSTERS.name, update_clusters
    )
