"""Schema and size checks for delivered extracts, including schema drift between files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from casewatch.codebook import REQUIRED_HEADER
from casewatch.functions.columns import zero_if_null
from casewatch.functions.parsing import type_name, type_rank
from casewatch.operators.frames import with_totals
from casewatch.scratch import materialize
from casewatch.sources.extracts import Extracts, has_columns


def header_check(extracts: Extracts) -> DataFrame:
    """Compare each header's distinct columns with the union of all headers and the required set."""
    column_names = extracts.headers.select(explode("names").alias("name"))
    all_names = column_names.select(sort_array(collect_set("name"))).scalar()
    column_count = size(array_distinct("names"))
    union_count = size("all_names")
    return extracts.headers.withColumn("all_names", all_names).select(
        "source_file",
        column_count.cast("bigint").alias("column_count"),
        union_count.cast("bigint").alias("union_count"),
        array_except("all_names", "names").alias("absent_columns"),
        (column_count == union_count).alias("matches_union"),
        has_columns(REQUIRED_HEADER).alias("complete"),
    )


def inferred_types(extracts: Extracts) -> DataFrame:
    """Return the inferred type and non-missing count per extract and column, using all records."""
    column_stats = (
        extracts.fields()
        .withColumn("rank", type_rank("value"))
        .groupBy("source_file", "position")
        .agg(count("rank").alias("filled"), F.max("rank").alias("widest"))
    )
    return (
        extracts.headers.select(
            "*", posexplode("names").alias("position", "column_name")
        )
        .filter(array_position("names", col("column_name")) == col("position") + 1)
        .join(column_stats, ["source_file", "position"], "left")
        .select(
            "source_file",
            "column_name",
            col("position").cast("bigint"),
            zero_if_null("filled").alias("non_null"),
            type_name("widest").alias("data_type"),
        )
    )


def type_drift(extracts: Extracts) -> DataFrame:
    """Return columns whose type differs from the baseline (the first extract by file name)."""
    types = materialize(
        inferred_types(extracts).select("source_file", "column_name", "data_type")
    )
    baseline = (
        with_totals(types, first_file=F.min("source_file"))
        .filter(col("source_file") == col("first_file"))
        .select("column_name", col("data_type").alias("base_type"))
    )
    return (
        types.join(baseline, "column_name")
        .filter(col("data_type") != col("base_type"))
        .select("source_file", "column_name", "base_type", "data_type")
    )


def extract_sizes(extracts: Extracts) -> DataFrame:
    """Return row and column counts per extract, plus a total row with a null ``source_file``."""
    row_counts = extracts.records([]).groupBy("source_file").count()
    sizes = materialize(
        extracts.headers.join(row_counts, "source_file", "left").select(
            "source_file",
            zero_if_null("count").alias("row_count"),
            size("names").cast("bigint").alias("column_count"),
        )
    )
    total = sizes.select(zero_if_null(F.sum("row_count")).alias("row_count"))
    return sizes.unionByName(total, allowMissingColumns=True)
