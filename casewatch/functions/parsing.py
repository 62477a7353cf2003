"""Parse missing values, numbers, codes and dates from raw strings.

Each function takes the name of a string column. Malformed input never raises. Every cast is
guarded by a regex, because Spark's casts are more permissive than these rules and a failing
``try_cast`` costs an exception per row. The rules are written in SQL so that building them takes
only one JVM call per field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, regexp_replace

from casewatch.functions.columns import zero_if_null, quoted

# Tokens that spreadsheet and DataFrame exports use for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Inferred column types, from narrowest to widest. A column has the widest type of its values.
DATA_TYPES = ("empty", "bigint", "double", "string")
PARSED_TYPES = ("bigint", "double", "date")

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

_SIGN = r"^\s*+[+-]?"
_DIGITS = r"(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)?\s*+\z"
_NUMBER = _SIGN + _DIGITS + _EXPONENT
_ZERO = _SIGN + r"(?:0++\.?0*+|\.0++)" + _EXPONENT
# Allow only one significant digit, so that casting to double cannot round a nearby value to a code.
_ONE_DIGIT_NUMBER = _SIGN + r"(?:0*+[1-9]0*+\.?0*+|0*+\.0*+[1-9]0*+)" + _EXPONENT
# A 64-bit integer has at most 19 significant digits, which DECIMAL(38, 19) represents exactly.
_SHORT_NUMBER = _SIGN + r"(?![0.]*+[1-9](?:\.?\d){18}[0.]*+[1-9])" + _DIGITS + _EXPONENT

_YEAR_1678_TO_2261 = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATE = rf"^\s*+{_YEAR_1678_TO_2261}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY})?\s*+\z"
_DAY_FIRST = r"^\s*+(\d\d)/(\d\d)/(\d{4})"


def is_missing(name: str) -> Column:
    """Return true for null or a missing-value token. A single space is not treated as missing."""
    return F.expr(f"coalesce({quoted(name)} IN ({_MISSING_TOKENS_SQL}), true)")


def present(name: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return F.expr(_nullify_missing_sql(quoted(name)))


def nullify_missing_items(name: str) -> Column:
    """Replace missing-value tokens in a string array with null."""
    return F.expr(f"transform({quoted(name)}, item -> {_nullify_missing_sql('item')})")


def whole_number(name: str) -> Column:
    """Parse a string such as ``2``, `` 02 ``, ``2.0`` or ``2E0`` as an exact 64-bit integer.

    Any other input returns null. The first branch is a fast path for common formats. The last
    skips the decimal cast for tiny numbers, as it would expand ``1e-999999999`` digit by digit.
    """
    return F.expr(_whole_number_sql(quoted(name)))


def parse_as_type(name: str, data_type: str) -> Column:
    """Parse a string as one of the ``PARSED_TYPES``, returning null if it is invalid."""
    return F.expr(_PARSERS[data_type](quoted(name)))


def parse_items_as_type(name: str, data_type: str) -> Column:
    """Parse each element of a string array using the same rules as ``parse_as_type``."""
    return F.expr(f"transform({quoted(name)}, item -> {_PARSERS[data_type]('item')})")


def digit_code(name: str) -> Column:
    """Parse a numeric code from 1 to 9, returning null if it is missing and 0 if it is invalid.

    This generates far less code than ``whole_number``. That matters when parsing many fields at
    once, since the JVM does not JIT-compile methods over 8 KB and runs them five times slower.
    """
    return F.expr(_digit_code_sql(quoted(name)))


def code_mask(names: Sequence[str], code: int) -> Column:
    """Build a bitmask whose nth bit is set if the nth column's ``digit_code`` equals ``code``.

    The expression is a loop, so the generated code does not grow with the number of columns.
    """
    columns_sql = ", ".join(map(quoted, reversed(names)))
    bit_sql = f"int({_digit_code_sql('item')} <=> {code:d})"
    return F.expr(
        f"aggregate(array({columns_sql}), 0, (mask, item) -> 2 * mask + {bit_sql})"
    )


def iso_date(name: str) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time as a date. Years outside 1678-2261 return null."""
    return F.expr(_iso_date_sql(quoted(name)))


def convert_day_first_to_iso(name: str) -> Column:
    """Rewrite a leading ``dd/MM/yyyy`` date as ``yyyy-MM-dd``."""
    return regexp_replace(quoted(name), _DAY_FIRST, "$3-$2-$1")


def type_rank(name: str) -> Column:
    """Return the ``DATA_TYPES`` index of the narrowest type for a value, or null if missing."""
    expr = quoted(name)
    return F.expr(rf"""CASE
        WHEN octet_length({expr}) = 1 THEN IF({expr} >= '0' AND {expr} <= '9', 1, 3)
        WHEN {expr} IS NULL OR {expr} IN ({_MISSING_TOKENS_SQL}) THEN NULL
        WHEN {expr} >= 'A' THEN 3
        WHEN {expr} RLIKE r'^\d{{1,18}}+\z' THEN 1
        WHEN NOT {expr} RLIKE r'{_NUMBER}' THEN 3
        WHEN {expr} RLIKE '[.eE]' OR try_cast({expr} AS BIGINT) IS NULL THEN 2
        ELSE 1
    END""")


def type_name(rank: Column | str) -> Column:
    """Map a column's maximum ``type_rank`` to a type name. A null rank maps to ``empty``."""
    return get(lit(list(DATA_TYPES)), zero_if_null(rank))


def _nullify_missing_sql(text: str) -> str:
    return f"IF({text} IN ({_MISSING_TOKENS_SQL}), NULL, {text})"


def _digit_code_sql(text: str) -> str:
    return f"""CASE
        WHEN octet_length({text}) = 1 THEN instr('123456789', {text})
        WHEN {text} RLIKE r'{_ONE_DIGIT_NUMBER}'
            THEN array_position(array(1D, 2D, 3D, 4D, 5D, 6D, 7D, 8D, 9D), double({text}))
        WHEN {text} NOT IN ({_MISSING_TOKENS_SQL}) THEN 0
    END"""


def _whole_number_sql(text: str) -> str:
    decimal_sql = f"string(try_cast({text} AS DECIMAL(38, 19)))"
    return rf"""CASE
        WHEN {text} RLIKE r'^\d{{1,18}}+(?:\.0*+)?\z' THEN bigint(substring_index({text}, '.', 1))
        WHEN {text} RLIKE r'{_ZERO}' THEN 0L
        WHEN {text} RLIKE r'{_SHORT_NUMBER}' AND abs(double({text})) >= 1
            THEN try_cast(regexp_extract({decimal_sql}, r'^(-?[1-9]\d*)\.0+$') AS BIGINT)
    END"""


def _number_sql(text: str) -> str:
    return f"IF({text} RLIKE r'{_NUMBER}', double({text}), NULL)"


def _iso_date_sql(text: str) -> str:
    return f"IF({text} RLIKE r'{_DATE}', try_cast({text} AS DATE), NULL)"


_PARSERS = dict(
    zip(PARSED_TYPES, (_whole_number_sql, _number_sql, _iso_date_sql), strict=True)
)
