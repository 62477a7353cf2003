"""Read text files of any name and size in parallel splits and assign line numbers.

A first pass counts the lines in each split and records its first line, without parsing. The
resulting index provides every file's header and every line's number without shuffling the lines.
"""

from __future__ import annotations

import uuid
from codecs import BOM_UTF8
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    decode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    raise_error,
    replace,
    rtrim,
    split,
    struct,
    substring_index,
    unhex,
    url_decode,
    when,
)

from casewatch.folders import NO_CHECKSUM_OPTIONS, FileInfo, escape_glob_path
from casewatch.functions.columns import sum_if
from casewatch.functions.delimited import is_blank

# Spark's batch and streaming file sources skip names with these prefixes.
HIDDEN_FILE_PREFIXES = ("_", ".")

SPLIT_KEY = ("file", "split_start")

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_ALIAS_SUFFIX = ".alias"


def scan_lines(
    spark: SparkSession, files: Sequence[FileInfo], encoding: str
) -> DataFrame:
    """Read each ``line_text`` with its split, byte count and an ``id`` increasing in that split.

    By default, Spark sizes splits from the cores available when it plans a scan. That number is
    pinned here so that splits stay stable as executors are added or removed.
    """
    if spark.conf.get(_MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(_MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    paths, mount_options = _resolve_readable_paths(files)
    # A fixed line separator keeps byte counts exact. Split on carriage returns in a second step.
    raw_lines = spark.read.options(**NO_CHECKSUM_OPTIONS, **mount_options).text(
        paths, lineSep="\n"
    )
    text = col("text")
    lines = when(text.contains("\r"), split(rtrim(text, lit("\r")), "\r"))
    return (
        raw_lines.select(
            col("_metadata.file_name").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            "_metadata.file_size",
            (octet_length("value") + 1).alias("bytes"),
            decode(col("value").cast("binary"), encoding).alias("text"),
        )
        .select(
            "*",
            posexplode_outer(lines.otherwise(array(text))).alias("part", "line_text"),
        )
        .withColumn("id", monotonically_increasing_id())
        .drop("text")
    )


def index_splits(raw_lines: DataFrame, encoding: str) -> DataFrame:
    """Return each split's id range, id-to-line-number offset (``shift``) and header, if any.

    A file's header is its first non-blank line. The text reader strips any byte order mark, so
    the BOM is detected from bytes that no line accounts for and restored to the header.
    """
    line = struct("id", "line_text")
    splits = raw_lines.groupBy(*SPLIT_KEY, "file_size").agg(
        F.min(line).alias("first"),
        F.max("id").alias("last_id"),
        F.min(when(~is_blank("line_text"), line)).alias("opening"),
        sum_if(col("part") == 0, col("bytes")).alias("bytes"),
    )
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("split_start")
    bom_stripped = (col("split_start") == 0) & (
        F.sum("bytes").over(file_window) < col("file_size")
    )
    line_with_bom = col("first").withField(
        "line_text", concat(decode_bom(encoding), "first.line_text")
    )
    line_count = col("last_id") - col("first.id") + 1
    splits_with_bom = splits.withColumn(
        "opening", when(bom_stripped, line_with_bom).otherwise(col("opening"))
    )
    header = when(count("opening").over(running_window) == 1, col("opening"))
    return splits_with_bom.select(
        *SPLIT_KEY,
        _decode_file_name(col("file")).alias("source_file"),
        col("first.id").alias("first_id"),
        "last_id",
        (F.sum(line_count).over(running_window) - col("last_id")).alias("shift"),
        header["id"].alias("header_id"),
        header["line_text"].alias("header_text"),
    )


def assign_line_numbers(indexed_lines: DataFrame) -> DataFrame:
    """Return ``source_file``, ``line_no`` and ``line_text`` for lines joined to the split index."""
    error_message = concat(
        "file", lit(" changed or was split differently while being read")
    )
    id_in_range = col("id").between(col("first_id"), col("last_id"))
    line_no = when(id_in_range, col("id") + col("shift")).otherwise(
        raise_error(error_message)
    )
    return indexed_lines.select("source_file", line_no.alias("line_no"), "line_text")


def get_header_lines(splits: DataFrame) -> DataFrame:
    """Return each file's header and its line number from the split index."""
    headers = splits.withColumnsRenamed({"header_id": "id", "header_text": "line_text"})
    return assign_line_numbers(headers.filter(isnotnull("id")))


def decode_bom(encoding: str) -> Column:
    """Decode the UTF-8 byte order mark using the given encoding."""
    return decode(lit(BOM_UTF8), encoding)


def _resolve_readable_paths(
    files: Sequence[FileInfo],
) -> tuple[list[str], dict[str, str]]:
    """Return a path Spark will read literally for each file, plus the required reader options.

    A file that Spark would skip, or whose path looks like a glob pattern, is mounted under a
    hex-encoded alias in Hadoop ViewFs. No data is copied.
    """
    mount_table = f"files{uuid.uuid4().hex}"
    paths = []
    mount_options = {}
    for file in files:
        path = file.path
        if file.name.startswith(HIDDEN_FILE_PREFIXES) or escape_glob_path(path) != path:
            alias = f"/{file.name.encode().hex()}{_ALIAS_SUFFIX}"
            mount_options[f"fs.viewfs.mounttable.{mount_table}.link.{alias}"] = quote(
                path, safe=":/@"
            )
            path = f"viewfs://{mount_table}{alias}"
        paths.append(path)
    return paths, mount_options


def _decode_file_name(encoded_name: Column) -> Column:
    """Decode a hex alias or percent-encoded file name. Scans report "+" as a literal plus."""
    unaliased_name = unhex(substring_index(encoded_name, ".", 1)).cast("string")
    decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    return when(encoded_name.endswith(_ALIAS_SUFFIX), unaliased_name).otherwise(
        decoded_name
    )
