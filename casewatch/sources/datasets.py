"""Schemas and reader for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.codebook import CASE_SCHEMA

# Explicit schemas avoid a schema inference job. The raw notification schema evolves with the
# notification form, so it is inferred from the files instead.
SCHEMAS = {
    "notifications": None,
    "extract_lines": "source_file string, line_no bigint, line_text string",
    "stored_cases": CASE_SCHEMA,
    "municipalities": (
        "municipality_code bigint, municipality_name string, region_code bigint, state string, "
        "population bigint"
    ),
    "portal_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "remote_files": "url string, file_name string, size_bytes bigint, checked_at timestamp_ntz",
    "local_files": "file_name string, size_bytes bigint, modified_at timestamp_ntz",
    "news_responses": (
        "response_id bigint, asked_at timestamp_ntz, topic string, content string, "
        "executed_tools string"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables listed in ``SCHEMAS``."""
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
