"""Flag values that cleaning would silently drop or nullify, and sample cases for manual review."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from casewatch.codebook import CODED_FIELDS, FILE_ORDER
from casewatch.functions.dates import year_of
from casewatch.functions.parsing import iso_date, whole_number
from casewatch.operators.sampling import stratified_sample
from casewatch.scratch import write_and_read


def with_problems(raw_df: DataFrame) -> DataFrame:
    """Add a ``problems`` array with the field, problem and raw value of each failed check."""
    failures = (
        when(is_invalid, _build_problem_struct(field, problem))
        for field, problem, is_invalid in _build_checks()
    )
    return raw_df.withColumn("problems", array_compact(array(*failures)))


def quarantine_invalid_rows(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Split raw rows into passed and quarantined tables and return one row per failed check.

    A single write creates the ``verdict=passed`` and ``verdict=quarantined`` partitions under
    ``output_dir``, so every row lands in exactly one. The directory must not already exist.
    """
    verdict = when(F.size("problems") == 0, "passed").otherwise("quarantined")
    validated = with_problems(raw_df).withColumn("verdict", verdict)
    return (
        write_and_read(validated, output_dir, partition_by=["verdict"])
        .filter(col("verdict") == "quarantined")
        .select(*FILE_ORDER, inline("problems"))
    )


def review_sample(cases: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a weighted random sample, stratified by state and year and balanced on outcome."""
    rows = cases.select(
        "case_id", "state", year_of("notified_on").alias("year"), "outcome"
    )
    sample = stratified_sample(
        rows, "case_id", ["state", "year"], "outcome", size, seed
    )
    return sample.withColumnRenamed("stratum_size", "stratum_cases")


def _build_checks() -> Iterator[tuple[str, str, Column]]:
    """Yield the field, problem name and failure condition of each validation check."""
    yield "nu_notific", "bad_key", whole_number("nu_notific").isNull()
    yield "dt_notific", "bad_date", iso_date("dt_notific").isNull()
    for field in CODED_FIELDS.values():
        yield field.raw_name, "unknown_code", ~field.code().isin(*field.labels)
    yield "dt_saiduti", "negative_stay", iso_date("dt_saiduti") < iso_date("dt_entuti")


def _build_problem_struct(field: str, problem: str) -> Column:
    return struct(
        lit(field).alias("field"),
        lit(problem).alias("problem"),
        col(field).alias("raw_value"),
    )
