"""Builders for small test inputs. All patients, places and files are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from casewatch.codebook import (
    CASE_SCHEMA,
    ORIGIN_SCHEMA,
    REQUIRED_FIELDS,
    REQUIRED_HEADER,
    SIGNS,
)

RAW_FIELDS = (
    *REQUIRED_FIELDS,
    *"sg_uf_not co_mun_not co_mun_res id_mn_resi dt_nasc dt_sin_pri dt_digita dt_evoluca".split(),
    *"dt_entuti dt_saiduti nu_idade_n tp_idade hospital nosocomial observa".split(),
    *"id_municip dt_ut_dose cs_raca".split(),
    *SIGNS,
)
RAW_SCHEMA = ", ".join([ORIGIN_SCHEMA, *(f"{name} string" for name in RAW_FIELDS)])
HEADER = ";".join(REQUIRED_HEADER)
SUNDAY = date(2024, 1, 7)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def date_at_offset(offset: int) -> date:
    return SUNDAY + timedelta(days=offset)


def table(schema: str, records: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(types, r, strict=False))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(types))


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(table(schema, records), schema)


def make_raw_records(
    records: Iterable[Mapping], source_file: str = "a.csv"
) -> list[dict]:
    """Build raw rows in file order, casting fields to strings. Keys default to the row number."""
    raw_records = []
    for row_number, record in enumerate(records, 1):
        origin = {"source_file": source_file, "source_row": row_number}
        row = {
            **origin,
            "published_at": datetime(2025, 1, 1),
            "nu_notific": row_number,
            **record,
        }
        string_fields = {
            name: str(row[name]) for name in RAW_FIELDS if row.get(name) is not None
        }
        raw_records.append(row | string_fields)
    return raw_records


def make_raw_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, RAW_SCHEMA, make_raw_records(records))


def make_cases_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return make_df(
        spark, CASE_SCHEMA, ({"case_id": n, **r} for n, r in enumerate(records, 1))
    )


def write_csv(directory: Path, name: str, *lines: str, end: str = "\n") -> Path:
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode("latin-1"))
    return path


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def evaluate(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression over a ``text`` column and return the results in input order."""
    input_df = make_df(
        spark, "place bigint, text string", enumerate(texts)
    ).repartition(2)
    results = dict(input_df.select("place", expression).collect())
    return [results[index] for index in range(len(texts))]
