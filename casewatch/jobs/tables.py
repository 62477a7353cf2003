"""Definitions of the store tables maintained by the batch jobs."""

from __future__ import annotations

from casewatch.codebook import CASE_SCHEMA, ORIGIN_SCHEMA, VALUES_SCHEMA
from casewatch.folders import FILE_SCHEMA
from casewatch.sources.store import Table

# The nine case columns, plus lineage columns that identify the raw source row. Lineage is null
# for rows copied from another case table.
CASES = Table(
    "cases",
    f"{CASE_SCHEMA}, {ORIGIN_SCHEMA}, year int",
    sort_by=("case_id",),
    partition_by={"year": "year(notified_on)"},
)

# Source files already loaded into the case table.
LOADED_FILES = Table("loaded_files", FILE_SCHEMA)

WITHDRAWN_CASES = Table(
    "withdrawn_cases", f"{CASE_SCHEMA}, last_file string", sort_by=("case_id",)
)

CASE_HISTORY = Table(
    "case_history",
    "case_id bigint, version bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    + VALUES_SCHEMA,
    sort_by=("case_id", "version"),
)

DAILY_SUMMARY = Table(
    "daily_summary",
    "notified_on date, state string, cases bigint, deaths bigint, icu_cases bigint, "
    "vaccinated_cases bigint, added bigint",
)

LOAD_LOG = Table(
    "load_log",
    "source_file string, status string, data_lines bigint, rejected bigint, bad_key bigint, "
    "duplicate bigint, already_present bigint, inserted bigint, store_version bigint",
)

REJECTED_LINES = Table(
    "rejected_lines",
    "source_file string, line_no bigint, expected_fields bigint, seen_fields bigint, "
    "line_text string",
    sort_by=("source_file", "line_no"),
)

FETCH_LOG = Table(
    "fetch_log", "file_name string, url string, error string, store_version bigint"
)
