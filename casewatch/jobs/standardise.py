"""Standardise extracts with differing schemas into one typed table and record rejected values."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, posexplode

from casewatch.functions.columns import zero_if_null, quoted, integer_divide
from casewatch.functions.parsing import PARSED_TYPES, parse_as_type, parse_items_as_type
from casewatch.operators.frames import constant_rows, evaluate_once
from casewatch.scratch import staged
from casewatch.sources.extracts import (
    DIALECT,
    Dialect,
    column_names,
    read_extract_batches,
    collect_header_names,
)
from casewatch.sources.store import Store, Table

log = logging.getLogger(__name__)

TYPED_RECORDS = "typed_records"
TYPED_COLUMNS = Table(
    "typed_columns",
    "column_name string, position bigint, data_type string, non_null bigint, rejected bigint, "
    "min_number double, max_number double, min_date date, max_date date",
)
REJECTED_VALUES = Table(
    "rejected_values",
    "source_file string, line_no bigint, column_name string, value string",
    sort_by=("source_file", "line_no"),
)

_ORIGIN_COLUMNS = ("source_file", "line_no")


def standardise_folder(
    folder: str, store: Store, min_fit_pct: int = 90, dialect: Dialect = DIALECT
) -> DataFrame:
    """Overwrite the store's typed table with all records in a folder; return ``TYPED_COLUMNS``.

    Each column's type is inferred as the first of ``bigint``, ``double`` and ``date`` that parses
    at least ``min_fit_pct`` percent of its non-null values across all files, falling back to
    ``string``. All-null columns are reported as ``empty``. Values that fail to parse become null
    and are written to ``REJECTED_VALUES``. Repeated header rows are dropped; other duplicate rows
    are kept.
    """
    batches = read_extract_batches(store.spark, folder, dialect)
    names = collect_header_names(batches)
    with ExitStack() as stack, store.commit() as txn:
        batch_dfs = (
            b.data_lines(names).filter("NOT over_long AND NOT repeats_header")
            for b in batches
        )
        staged_dfs = [
            stack.enter_context(staged(df.select(*_ORIGIN_COLUMNS, "values")))
            for df in batch_dfs
        ]
        records = reduce(DataFrame.union, staged_dfs)
        types = _infer_column_types(records, len(names), min_fit_pct)
        typed_df = txn.replace(
            _define_typed_table(names, types), _cast_columns(records, names, types)
        )
        rejected_df = txn.replace(
            REJECTED_VALUES, _find_rejected_values(records, names, types)
        )
        log.info(
            "typed %d columns; misfits are in the table %s",
            len(names),
            REJECTED_VALUES.name,
        )
        return txn.replace(
            TYPED_COLUMNS, _profile_columns(typed_df, rejected_df, names, types)
        )


def read_typed_records(store: Store) -> DataFrame:
    """Read the typed table using the schema recorded in ``TYPED_COLUMNS``."""
    snapshot = store.snapshot()
    schema_rows = snapshot.read(TYPED_COLUMNS).orderBy("position").collect()
    names = [row.column_name for row in schema_rows]
    types = [row.data_type for row in schema_rows]
    return snapshot.read(_define_typed_table(names, types))


def describe_column_block(store: Store, block: int, block_size: int = 10) -> DataFrame:
    """Return the types and statistics for one zero-indexed block of the typed table's columns."""
    profile_df = store.read(TYPED_COLUMNS)
    return profile_df.filter(integer_divide("position", block_size) == block).orderBy(
        "position"
    )


def _define_typed_table(names: Sequence[str], types: Sequence[str]) -> Table:
    storage_types = (dtype if dtype in PARSED_TYPES else "string" for dtype in types)
    columns = (
        f"{quoted(name)} {dtype}"
        for name, dtype in zip(column_names(names), storage_types)
    )
    return Table(
        TYPED_RECORDS, ", ".join(["source_file string", "line_no bigint", *columns])
    )


def _explode_values(records: DataFrame) -> DataFrame:
    exploded_df = records.select(
        *_ORIGIN_COLUMNS, posexplode("values").alias("position", "value")
    )
    return exploded_df.filter(isnotnull("value"))


def _get_type_positions(types: Sequence[str], *target_types: str) -> list[int]:
    return [position for position, dtype in enumerate(types) if dtype in target_types]


def _infer_column_types(
    records: DataFrame, n_columns: int, min_fit_pct: int
) -> list[str]:
    count_exprs = (count(parse_as_type("value", dtype)) for dtype in PARSED_TYPES)
    counts_df = (
        _explode_values(records).groupBy("position").agg(count("*"), *count_exprs)
    )
    types = ["empty"] * n_columns
    for position, n_non_null, *parsed_counts in counts_df.collect():
        candidates = (
            dtype
            for dtype, n in zip(PARSED_TYPES, parsed_counts)
            if 100 * n >= min_fit_pct * n_non_null
        )
        types[position] = next(candidates, "string")
    return types


def _cast_columns(
    records: DataFrame, names: Sequence[str], types: Sequence[str]
) -> DataFrame:
    """Cast columns to their inferred types, using one loop per type to keep generated code small."""
    column_exprs = [f"values[{position}]" for position in range(len(names))]
    for dtype in PARSED_TYPES:
        positions, array_col = _get_type_positions(types, dtype), f"{dtype}s"
        array_expr = f"CAST(array({', '.join(column_exprs[pos] for pos in positions)}) AS array<string>)"
        records = records.withColumn(array_col, expr(array_expr))
        records = evaluate_once(
            records, array_col, parse_items_as_type(array_col, dtype)
        )
        for index, pos in enumerate(positions):
            column_exprs[pos] = f"{array_col}[{index}]"
    return records.selectExpr(*_ORIGIN_COLUMNS, *column_exprs).toDF(
        *_ORIGIN_COLUMNS, *column_names(names)
    )


def _find_rejected_values(
    records: DataFrame, names: Sequence[str], types: Sequence[str]
) -> DataFrame:
    position = col("position")
    failure_conditions = (
        position.isin(_get_type_positions(types, dtype))
        & parse_as_type("value", dtype).isNull()
        for dtype in PARSED_TYPES
    )
    rejected_df = _explode_values(records).filter(
        reduce(lambda acc, cond: acc | cond, failure_conditions)
    )
    return rejected_df.withColumn(
        "column_name", lit(list(names)).cast("array<string>")[position]
    )


def _profile_columns(
    typed_df: DataFrame,
    rejected_df: DataFrame,
    names: Sequence[str],
    types: Sequence[str],
) -> DataFrame:
    """Compute counts and min/max values for every column in one scan of the written table."""

    def build_struct_expr(column: str, dtype: str) -> str:
        number_expr = column if dtype in ("bigint", "double") else "NULL"
        date_expr = column if dtype == "date" else "NULL"
        return f"({column} IS NOT NULL AS filled, double({number_expr}) AS number, date({date_expr}) AS day)"

    structs = ", ".join(
        map(build_struct_expr, map(quoted, column_names(names)), types)
    ) or build_struct_expr("NULL", "empty")
    stats_df = (
        typed_df.selectExpr(f"posexplode(array({structs})) AS (position, cell)")
        .filter("cell.filled")
        .groupBy("position")
        .agg(
            count("*").alias("non_null"),
            F.min("cell.number").alias("min_number"),
            F.max("cell.number").alias("max_number"),
            F.min("cell.day").alias("min_date"),
            F.max("cell.day").alias("max_date"),
        )
    )
    schema_df = constant_rows(
        typed_df.sparkSession, "position", column_name=names, data_type=types
    )
    rejected_counts = rejected_df.groupBy("column_name").agg(
        count("*").alias("rejected")
    )
    profile_df = schema_df.join(stats_df, "position", "left").join(
        rejected_counts, "column_name", "left"
    )
    return profile_df.withColumns(
        {name: zero_if_null(name) for name in ("non_null", "rejected")}
    )
