"""Backfill the case table with detail columns that are only available in the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from casewatch.cases import AGE_COLUMNS, age, get_first_rows
from casewatch.functions.parsing import present
from casewatch.jobs.tables import CASES
from casewatch.scratch import staged
from casewatch.sources.store import Store

DETAIL_COLUMN_TYPES = {
    "onset_on": "date",
    "outcome_on": "date",
    "last_dose_on": "date",
    "municipality": "string",
    "age": "bigint",
    "details_file": "string",
}


def backfill_details(raw: DataFrame, store: Store) -> None:
    """Backfill the case table's ``DETAIL_COLUMN_TYPES`` columns from each case's first raw row.

    Other columns are never modified. Cases without a raw row keep their current values (initially
    null), and raw cases that are not in the table are ignored. Only files containing a changed case
    are rewritten, in a single commit. Cases loaded or corrected later are backfilled on the next run.
    """
    extra_columns = {"municipality": present("id_municip"), "file": col("source_file")}
    first_rows = get_first_rows(
        raw, "onset_on", "closed_on", "last_dose_on", *AGE_COLUMNS, **extra_columns
    )
    source_columns = (
        "onset_on",
        "closed_on",
        "last_dose_on",
        "municipality",
        age(),
        "file",
    )
    details = first_rows.select("case_id", *source_columns).toDF(
        "case_id", *DETAIL_COLUMN_TYPES
    )
    incoming = details.select("case_id", struct(*DETAIL_COLUMN_TYPES).alias("fresh"))
    with store.commit() as changes:
        changes.widen(CASES, DETAIL_COLUMN_TYPES)
        joined = changes.read(CASES).hint("merge").join(incoming, "case_id")
        changed = joined.filter(struct(*DETAIL_COLUMN_TYPES) != col("fresh")).drop(
            *DETAIL_COLUMN_TYPES
        )
        with staged(changed.select("*", "fresh.*").drop("fresh")) as updated:
            changes.replace_keys(CASES, updated.select("case_id"), updated)
