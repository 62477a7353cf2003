"""Convert extracts to Parquet tables of raw strings, so that they are parsed only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, try_to_date

from casewatch.cases import normalise_day_first_dates, get_raw_fields
from casewatch.codebook import ORIGIN_COLUMNS, REQUIRED_HEADER
from casewatch.folders import list_folder_files, escape_glob_path
from casewatch.functions.columns import quoted
from casewatch.sources.extracts import (
    DIALECT,
    Dialect,
    Extracts,
    read_extract_batches,
    collect_header_names,
)

_DATE_IN_NAME = r"(\d\d-\d\d-\d{4})\.csv$"


def write_raw_table(
    batches: Sequence[Extracts], path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Write all fields of all records to a new Parquet table, aligned by name, and return it.

    The header names in ``extra_columns`` are included even if no extract contains them.
    """
    return _write_sequentially(_align_records(batches, extra_columns), path)


def write_notifications(
    spark: SparkSession, folder: str, path: str, dialect: Dialect = DIALECT
) -> DataFrame:
    """Write a folder's records to a new ``notifications`` table, the input to most analyses.

    ``published_at`` comes from the date suffix of the file name, as in ``cases-21-04-2025.csv``,
    falling back to the file's modification time.
    """
    file_name_date = try_to_date(
        regexp_extract("file_name", _DATE_IN_NAME, 1), "dd-MM-yyyy"
    )
    files = list_folder_files(spark, folder).select(
        col("file_name").alias("source_file"),
        coalesce(file_name_date.cast("timestamp_ntz"), "modified_at").alias(
            "published_at"
        ),
    )

    def build_notifications(batch: Extracts, records: DataFrame) -> DataFrame:
        files_in_batch = files.join(batch.headers, "source_file", "left_semi")
        raw = batch.lookup(records, files_in_batch, ["source_file"], "inner")
        raw = raw.withColumnRenamed("line_no", "source_row")
        if dialect.day_first_dates:
            raw = normalise_day_first_dates(raw)
        return raw.select(*ORIGIN_COLUMNS, *map(quoted, get_raw_fields(raw)))

    batches = read_extract_batches(spark, folder, dialect)
    records = _align_records(batches, REQUIRED_HEADER)
    return _write_sequentially(list(map(build_notifications, batches, records)), path)


def _align_records(
    batches: Sequence[Extracts], extra_columns: Sequence[str]
) -> list[DataFrame]:
    column_names = list(dict.fromkeys([*collect_header_names(batches), *extra_columns]))
    return [batch.records(column_names) for batch in batches]


def _write_sequentially(dfs: Sequence[DataFrame], path: str) -> DataFrame:
    first_df, *remaining_dfs = dfs
    first_df.write.parquet(path)
    for df in remaining_dfs:
        df.write.mode("append").parquet(path)
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        escape_glob_path(path)
    )
