"""Reassemble records whose quoted fields span multiple lines.

Spark's ``multiLine`` option reads each file in one task. Here files stay splittable, because the
only state a block of lines needs from earlier blocks is whether they left a quote open. A first
pass computes that flag, and a second splits each block into records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from casewatch.functions.columns import zero_if_null, integer_divide
from casewatch.functions.delimited import QUOTED_PART_PATTERN, ends_in_open_quote
from casewatch.operators.joins import lookup_join
from casewatch.scratch import materialize

BLOCK_LINES = 2000

_BLOCK_KEY = ["source_file", "block"]
# In a block's concatenated text, each line is prefixed with LF, its line number and CR.
_LINE_MARK = r"\n\d++\r"
_FIELD = rf"{QUOTED_PART_PATTERN}?+[^;\n]*+"
_RECORD = rf'{_LINE_MARK}(?:[^"\n]*+(?!")|{_FIELD}(?:;{_FIELD})*+)'


def join_quoted_lines(
    lines: DataFrame, lines_per_block: int = BLOCK_LINES
) -> DataFrame:
    """Concatenate each record's lines with line feeds, keeping the first line's ``line_no``.

    ``lines`` must contain whole files, including blank lines, and is read twice. Each group
    collects ``lines_per_block`` lines plus the remainder of its last record.
    """
    lines_with_block = lines.withColumn(
        "block", integer_divide("line_no", lines_per_block)
    )
    is_continuation = col("line_no") <= col("last_continued")
    prefixed_line = concat(
        lit("\n"), col("line_no").cast("string"), lit("\r"), "line_text"
    )
    sorted_lines = sort_array(
        collect_list(struct("line_no", prefixed_line.alias("marked")))
    )

    record = col("record")
    prefix = substring_index(record, "\r", 1)
    text = substr(record, length(prefix) + 2)
    record_text = when(
        text.contains("\n"), regexp_replace(text, _LINE_MARK, "\n")
    ).otherwise(text)
    return (
        lookup_join(
            lines_with_block,
            materialize(_find_continuation_blocks(lines_with_block)),
            _BLOCK_KEY,
            "left",
        )
        .withColumn(
            "block", when(is_continuation, col("owner")).otherwise(col("block"))
        )
        .groupBy(*_BLOCK_KEY)
        .agg(array_join(sorted_lines["marked"], "").alias("text"))
        .withColumn("record", explode(regexp_extract_all("text", lit(_RECORD), 0)))
        .select(
            "source_file",
            prefix.cast("bigint").alias("line_no"),
            record_text.alias("line_text"),
        )
    )


def _find_continuation_blocks(lines_with_block: DataFrame) -> DataFrame:
    """Find the blocks that start inside a quoted field.

    Their lines up to ``last_continued`` belong to a record that began in block ``owner``. Each
    line either resets the quote state regardless of earlier lines, toggles it, or preserves it.
    """
    text = col("line_text")
    line_no = col("line_no")
    last_reset_line = col("settled")
    # Whether the line ends inside quotes, for each starting state: outside or inside quotes.
    opens_quote = text.contains('"') & ends_in_open_quote(text)
    stays_in_quote = ~text.contains('"') | ends_in_open_quote(concat(lit('"'), text))
    blocks = (
        lines_with_block.withColumns({"opens": opens_quote, "stays": stays_in_quote})
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.max(line_no).alias("last"),
            F.min(when(~col("stays"), line_no)).alias("first_closing"),
            F.max(when(col("opens") == col("stays"), line_no)).alias("settled"),
            collect_list(when(col("opens"), line_no)).alias("openers"),
        )
    )

    preceding_window = Window.partitionBy("source_file").orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = size(
        F.filter(
            "openers", lambda line: last_reset_line.isNull() | (line >= last_reset_line)
        )
    )
    prior_toggles = col("flips_before")
    toggles_before_reset = zero_if_null(
        F.max(when(last_reset_line.isNotNull(), prior_toggles)).over(preceding_window)
    )
    starts_record = ~col("inside") | (col("first_closing") < col("last"))
    return (
        blocks.withColumn(
            "flips_before", zero_if_null(F.sum(toggle_count).over(preceding_window))
        )
        .withColumn("inside", (prior_toggles - toggles_before_reset) % 2 == 1)
        .withColumn(
            "owner", F.max(when(starts_record, col("block"))).over(preceding_window)
        )
        .filter("inside")
        .select(
            *_BLOCK_KEY,
            "owner",
            coalesce("first_closing", "last").alias("last_continued"),
        )
    )
