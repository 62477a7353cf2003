"""Write operations for the case table: overwrite, insert if absent, upsert and reload a year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from casewatch.cases import decode, select_keyed_rows, get_latest_versions
from casewatch.codebook import (
    CASE_COLUMNS,
    CASE_VALUE_COLUMNS,
    FILE_ORDER,
    ORIGIN_COLUMNS,
)
from casewatch.jobs.tables import CASES, LOADED_FILES
from casewatch.operators.dedupe import first_per_key
from casewatch.operators.frames import require_columns
from casewatch.scratch import materialize, staged
from casewatch.sources.store import Changes, Store, Table


def read_cases(store: Store) -> DataFrame:
    """Read the case table, excluding internal storage columns."""
    return store.read(CASES).select(*CASE_COLUMNS)


def replace_cases(cases: DataFrame, store: Store) -> None:
    """Overwrite the case table with decoded cases, which must have unique keys."""
    require_columns(cases, CASE_COLUMNS)
    with store.commit() as changes:
        changes.replace(CASES, _add_missing_origin_columns(cases))
        changes.drop(LOADED_FILES.name)


def drop_table(name: str, store: Store) -> None:
    """Drop a table if it exists. Dropping the case table also resets the list of loaded files."""
    with store.commit() as changes:
        changes.drop(name)
        if name == CASES.name:
            changes.drop(LOADED_FILES.name)


def compact_cases(store: Store) -> None:
    """Compact the case table into large files of one key range each. Run after small loads."""
    with store.commit() as changes:
        changes.compact(CASES, changes.read(CASES))


def describe_cases(store: Store) -> DataFrame:
    """Return the position, data type, row count and non-null count of each case table column."""
    cases = read_cases(store)
    row_count = count("*")
    column_stats = (
        struct(
            lit(name),
            lit(position).cast("bigint"),
            lit(data_type),
            row_count,
            count(name),
        )
        for position, (name, data_type) in enumerate(cases.dtypes)
    )
    summary = cases.select(array(*column_stats).alias("entries")).select(
        inline("entries")
    )
    return summary.toDF("column_name", "position", "data_type", "row_count", "non_null")


def insert_new_rows(df: DataFrame, changes: Changes, table: Table = CASES) -> DataFrame:
    """Append the first row for each key that is not yet in the table, and return those rows.

    Keys are checked against all years, since a duplicate notification may have a different date.
    """
    existing_keys = changes.read_matching(table, df, "case_id").select("case_id")
    deduplicated = first_per_key(
        df.filter(isnotnull("case_id")), ["case_id"], FILE_ORDER
    )
    return changes.append(
        table,
        _add_missing_origin_columns(
            deduplicated.join(existing_keys, "case_id", "left_anti")
        ),
    )


def append_new_cases(raw: DataFrame, store: Store) -> DataFrame:
    """Insert new cases from raw rows and return them. Existing rows are never modified."""
    with store.commit() as changes:
        return insert_new_rows(decode(raw), changes)


def upsert_corrections(raw: DataFrame, store: Store) -> DataFrame:
    """Upsert the latest row for each case, replacing any existing row in full.

    Returns ``case_id`` and ``action`` (inserted, updated or unchanged) for each incoming case.
    Only files containing an updated case are rewritten.
    """
    values = struct(*CASE_VALUE_COLUMNS)
    existing_values = col("held")
    action = col("action")
    action_expr = when(existing_values.isNull(), "inserted").when(
        existing_values == values, "unchanged"
    )
    with store.commit() as changes:
        existing = changes.read_matching(CASES, select_keyed_rows(raw, []), "case_id")
        classified = materialize(
            get_latest_versions(raw)
            .join(existing.select("case_id", values.alias("held")), "case_id", "left")
            .withColumn("action", action_expr.otherwise("updated"))
            .drop("held")
        )
        stale_keys = classified.filter(action == "updated").select("case_id")
        changes.replace_keys(
            CASES, stale_keys, classified.filter(action != "unchanged")
        )
    return classified.select("case_id", "action")


def reload_year(raw: DataFrame, store: Store, year: int) -> None:
    """Overwrite one year of the case table with the latest case versions dated in that year.

    A case whose date changed to that year is removed from the year it was previously stored under.
    No other files are rewritten.
    """
    latest_rows = get_latest_versions(raw).filter(F.year("notified_on") == year)
    with staged(latest_rows) as incoming, store.commit() as changes:
        stale_keys = changes.read(CASES).filter(col("year") == year).select("case_id")
        changes.replace_keys(
            CASES, stale_keys.union(incoming.select("case_id")), incoming
        )


def _add_missing_origin_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in ORIGIN_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, lit(None)))
