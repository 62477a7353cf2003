"""Read wide, messy CSV extracts whose columns differ from file to file.

Lines are read in parallel splits and joined to a table with one header per file, so a single scan
handles any number of files and layouts, and one large file is distributed across the cluster.
Jobs read a folder in batches, which keeps that table small enough to broadcast and avoids
shuffling the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    broadcast,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    xxhash64,
)

from casewatch.codebook import ORIGIN_COLUMNS
from casewatch.folders import FileInfo, Folder
from casewatch.functions.columns import bind
from casewatch.functions.delimited import is_blank, split_fields, unquote
from casewatch.functions.parsing import nullify_missing_items
from casewatch.operators.dedupe import first_per_key
from casewatch.operators.frames import empty_frame, evaluate_once
from casewatch.operators.joins import lookup_join
from casewatch.scratch import materialize
from casewatch.sources.datasets import SCHEMAS
from casewatch.sources.lines import (
    SPLIT_KEY,
    get_header_lines,
    index_splits,
    decode_bom,
    assign_line_numbers,
    scan_lines,
)
from casewatch.sources.multiline import join_quoted_lines

ENCODING = "ISO-8859-1"
SUFFIX = ".csv"

# Batches are sized to saturate a large cluster while losing only minutes of work if interrupted.
# With 128 MB splits, a batch's split index has fewer than 30,000 rows, plus one per split by which
# its last file exceeds the size limit.
MAX_BATCH_BYTES = 2 * 1024**4
PIECE_FILES = 10_000

Lookup = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options for extracts. The ``encoding`` must be a superset of ASCII.

    With ``multiline``, quoted fields in data lines may contain line breaks, which are normalized
    to line feeds. This requires shuffling the text, and an unclosed quote consumes the following
    lines. With ``day_first_dates``, the loader also accepts ``dd/MM/yyyy`` dates. With
    ``byte_order_mark``, a BOM before the header is stripped; otherwise it is treated as text.
    """

    encoding: str = ENCODING
    multiline: bool = False
    day_first_dates: bool = False
    byte_order_mark: bool = False


DIALECT = Dialect()


@dataclass(frozen=True)
class Extracts:
    """The lines and headers of a set of CSV extracts.

    ``lines`` has the ``source_file``, ``line_no`` and ``line_text`` of every non-blank line.
    ``headers`` has one row per extract: ``source_file``, the ``header_line`` number and the
    ordered column ``names``. ``lookup`` joins lines to a table with one row per file.
    """

    lines: DataFrame
    headers: DataFrame
    dialect: Dialect = DIALECT
    lookup: Lookup = lookup_join

    @classmethod
    def from_lines(cls, lines: DataFrame, dialect: Dialect = DIALECT) -> Extracts:
        """Build extracts from a DataFrame of raw lines, keeping only top-level ``.csv`` files."""
        path = col("source_file")
        lines = lines.filter(
            path.endswith(SUFFIX) & ~path.contains("/") & ~is_blank("line_text")
        )
        first_lines = first_per_key(lines, ["source_file"], ["line_no"])
        return cls(lines, materialize(_parse_headers(first_lines, dialect)), dialect)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, dialect: Dialect = DIALECT
    ) -> Extracts:
        """Read all top-level extracts in a folder at once so that they can be compared."""
        return cls._read(
            spark, list_extracts(spark, folder), dialect, materialize, lookup_join
        )

    @classmethod
    def from_piece(
        cls, spark: SparkSession, files: Sequence[FileInfo], dialect: Dialect = DIALECT
    ) -> Extracts:
        """Read one batch of files, keeping its bounded split index in memory instead of on disk."""

        def materialize_in_memory(index: DataFrame) -> DataFrame:
            return spark.createDataFrame(index.toArrow())

        def broadcast_join(
            lines: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
        ) -> DataFrame:
            return lines.join(broadcast(lookup_df), list(on), how)

        return cls._read(spark, files, dialect, materialize_in_memory, broadcast_join)

    @classmethod
    def _read(
        cls,
        spark: SparkSession,
        files: Sequence[FileInfo],
        dialect: Dialect,
        materialize_fn: Callable[[DataFrame], DataFrame],
        lookup: Lookup,
    ) -> Extracts:
        if not files:
            lines = empty_frame(spark, SCHEMAS["extract_lines"])
            return cls(lines, _parse_headers(lines, dialect), dialect, lookup)
        raw_lines = scan_lines(spark, files, dialect.encoding)
        splits = materialize_fn(index_splits(raw_lines, dialect.encoding))
        indexed_lines = lookup(
            raw_lines, splits.drop("header_id", "header_text"), SPLIT_KEY, "left"
        )
        if dialect.multiline:
            lines = join_quoted_lines(assign_line_numbers(indexed_lines)).filter(
                ~is_blank("line_text")
            )
        else:
            lines = assign_line_numbers(indexed_lines.filter(~is_blank("line_text")))
        return cls(
            lines, _parse_headers(get_header_lines(splits), dialect), dialect, lookup
        )

    def data_lines(self, names: Sequence[str] = ()) -> DataFrame:
        """Parse the data lines and validate each against its file's header.

        A line is ``over_long`` if its ``seen_fields`` exceed the header's ``expected_fields``, and
        ``repeats_header`` if its fields match the header. ``values`` holds the string value for
        each of ``names``, or null if the value is missing or the column is absent. ``complete``
        indicates whether the header contains all of ``names``.
        """

        def extract_values(fields: Column) -> Column:
            values = transform(
                "places", lambda position: unquote(get(fields, position))
            )
            field_count = size(fields).cast("bigint")
            return struct(field_count.alias("seen_fields"), values.alias("values"))

        line = col("line_text")
        repeats_header = (
            xxhash64(_parse_column_names(line)) == col("header_hash")
        ).alias("repeats_header")
        return (
            evaluate_once(
                self._with_layouts(names),
                "content",
                bind(split_fields(line), extract_values),
            )
            .select(
                *self.lines.columns,
                "expected_fields",
                "complete",
                repeats_header,
                "content.*",
            )
            .withColumn("over_long", col("seen_fields") > col("expected_fields"))
            .withColumn("values", nullify_missing_items("values"))
        )

    def fields(self) -> DataFrame:
        """Return ``source_file``, ``position`` and ``value`` for each non-empty record field."""
        return (
            evaluate_once(
                self._with_layouts(), "fields", split_fields(col("line_text"))
            )
            .filter(size("fields") <= col("expected_fields"))
            .select("source_file", posexplode("fields").alias("position", "value"))
            .filter(col("value") != "")
            .withColumn("value", unquote(col("value")))
        )

    def records(self, names: Sequence[str]) -> DataFrame:
        """Return ``source_file``, ``line_no`` and a string column per name for accepted lines."""
        lineage_columns = ["source_file", "line_no"]
        return (
            self.data_lines(names)
            .filter("NOT over_long")
            .selectExpr(
                *lineage_columns, *(f"values[{index}]" for index in range(len(names)))
            )
            .toDF(*lineage_columns, *column_names(names))
        )

    def rejected_lines(self) -> DataFrame:
        """Return the data lines that have too many fields to be mapped to their header."""
        columns = (
            "source_file",
            "line_no",
            "expected_fields",
            "seen_fields",
            "line_text",
        )
        return self.data_lines().filter("over_long").select(*columns)

    def _with_layouts(self, names: Sequence[str] = ()) -> DataFrame:
        """Join data lines to their header layout, with the positions of ``names`` in ``places``."""
        positions = transform(
            _string_array_literal(names), lambda name: array_position("names", name) - 1
        )
        layouts = self.headers.select(
            "source_file",
            "header_line",
            xxhash64("names").alias("header_hash"),
            size("names").cast("bigint").alias("expected_fields"),
            positions.cast("array<int>").alias("places"),
            (~array_contains(positions, -1)).alias("complete"),
        )
        lines = self.lookup(self.lines, layouts, ["source_file"], "inner")
        return lines.filter(col("line_no") > col("header_line"))


def list_extracts(spark: SparkSession, folder: str, prefix: str = "") -> list[FileInfo]:
    """List a folder's top-level ``.csv`` files that start with ``prefix``, sorted by name."""
    root = Folder(spark, folder)
    if not root.has():
        raise FileNotFoundError(f"no extract folder at {root.path}")
    return [file for file in root.files(f"{prefix}*") if file.name.endswith(SUFFIX)]


def batch_files(
    files: Iterable[FileInfo], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[list[FileInfo]]:
    """Batch files in order, ending a batch once it reaches ``PIECE_FILES`` or ``max_bytes``."""
    batch, batch_bytes = [], 0
    for file in files:
        batch.append(file)
        batch_bytes += file.size_bytes
        if batch_bytes >= max_bytes or len(batch) == PIECE_FILES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def read_extract_batches(
    spark: SparkSession, folder: str, dialect: Dialect = DIALECT
) -> list[Extracts]:
    """Read a folder's extracts in batches. An empty folder produces one empty batch."""
    batches = list(batch_files(list_extracts(spark, folder))) or [[]]
    return [Extracts.from_piece(spark, files, dialect) for files in batches]


def collect_header_names(batches: Iterable[Extracts]) -> list[str]:
    """Collect the distinct header names, ordered by file and position of first occurrence."""
    first_occurrence = F.min(struct("source_file", "place"))
    position_dfs = (
        batch.headers.select("*", posexplode("names").alias("place", "name"))
        for batch in batches
    )
    occurrences = [
        row
        for df in position_dfs
        for row in df.groupBy("name").agg(first_occurrence).collect()
    ]
    return list(
        dict.fromkeys(name for name, _ in sorted(occurrences, key=lambda row: row[1]))
    )


def has_columns(names: Iterable[str]) -> Column:
    """Return whether a row of ``Extracts.headers`` contains all of ``names``."""
    return size(array_except(_string_array_literal(names), "names")) == 0


def column_names(names: Sequence[str]) -> list[str]:
    """Map header names to column names that are unique under Spark's case-insensitive resolution.

    Uppercase names, as spelled on the form, are lowercased. Other spellings, and names that would
    collide, also get trailing underscores.
    """
    used_names = {"", "line_no", "write", *ORIGIN_COLUMNS}
    column_by_name = {}
    for name in sorted(names, key=lambda name: name != name.upper()):
        column = name.lower() if name == name.upper() else f"{name.lower()}_"
        while column in used_names:
            column += "_"
        used_names.add(column)
        column_by_name[name] = column
    return [column_by_name[name] for name in names]


def _string_array_literal(values: Iterable[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def _parse_column_names(line: Column) -> Column:
    return transform(split_fields(line), unquote)


def _parse_headers(first_lines: DataFrame, dialect: Dialect) -> DataFrame:
    line = col("line_text")
    if dialect.byte_order_mark:
        line = regexp_replace(line, concat(lit("^"), decode_bom(dialect.encoding)), "")
    return first_lines.select(
        "source_file",
        col("line_no").alias("header_line"),
        _parse_column_names(line).alias("names"),
    )
