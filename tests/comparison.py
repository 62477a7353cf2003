"""Run DuckDB queries over a data directory and compare the results with Spark's."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _normalize_type(actual.schema) == _normalize_type(expected.schema)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sorted_rows = (
        sorted(table.to_pylist(), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _normalize_type(dtype):
    if isinstance(dtype, pa.Schema | pa.StructType):
        return [(field.name, _normalize_type(field.type)) for field in dtype]
    return (
        [_normalize_type(dtype.value_type)] if pa.types.is_list(dtype) else str(dtype)
    )


def _row_sort_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, float | dict)]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual == expected or all(
            _values_match(actual[name], expected[name]) for name in actual
        )
    return actual == expected
