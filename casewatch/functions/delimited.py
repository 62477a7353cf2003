"""Column expressions for parsing semicolon-delimited lines.

Spark's CSV reader applies one column order to all files in a scan and cannot distinguish lines
with too few fields from lines with too many, so lines are split with expressions instead.
Splitting and unquoting are separate steps so that callers only pay to unquote the fields they use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
)

# Matches the start of a quoted field, through its closing quote if there is one.
QUOTED_PART_PATTERN = r'(?:"(?:[^"]++|"")*+"?)'

_QUOTED_SEPARATOR_PATTERN = r'"(?<![^;]")(?:[^";]++|"")*+;'
_SEPARATOR_AND_FIELD_PATTERN = f";({QUOTED_PART_PATTERN}?[^;]*+)"
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^;]*+;)*+"(?:[^"]++|"")*+\z'
_UP_TO_NEXT_QUOTE_PATTERN = r'(?s)\G([^"]*+)"(?:(")|(.*+))'


def is_blank(line: Column | str) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return ltrim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote runs to the end of the line."""
    has_quoted_separator = line.contains('"') & line.rlike(_QUOTED_SEPARATOR_PATTERN)
    quote_aware_split = regexp_extract_all(
        concat(lit(";"), line), lit(_SEPARATOR_AND_FIELD_PATTERN)
    )
    return when(has_quoted_separator, quote_aware_split).otherwise(split(line, ";"))


def ends_in_open_quote(line: Column) -> Column:
    """Return true if the line's last field starts with a quote that is never closed."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes between them."""
    unquoted = regexp_replace(
        substr(field, lit(2)), _UP_TO_NEXT_QUOTE_PATTERN, "$1$2$3"
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
