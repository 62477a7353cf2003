"""Parse raw notification rows into typed cases, deduplicated by notification number."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from casewatch.codebook import (
    CASE_COLUMNS,
    CASE_VALUE_COLUMNS,
    CODED_FIELDS,
    FILE_ORDER,
    ORIGIN_COLUMNS,
    OTHER_CODED_FIELDS,
    PUBLICATION_ORDER,
    REQUIRED_FIELDS,
    SIGNS,
)
from casewatch.functions.columns import alias_columns, integer_divide
from casewatch.functions.dates import days_between
from casewatch.functions.parsing import (
    code_mask,
    convert_day_first_to_iso,
    digit_code,
    iso_date,
    present,
    whole_number,
)
from casewatch.operators.dedupe import first_per_key, last_per_key
from casewatch.operators.frames import evaluate_once, require_columns

_ALL_CODED_FIELDS = CODED_FIELDS | OTHER_CODED_FIELDS

# Parsers for every attribute of a raw row, keyed by canonical column name.
ATTRIBUTES: dict[str, Callable[[], Column]] = {
    "case_id": partial(whole_number, "nu_notific"),
    "notified_on": partial(iso_date, "dt_notific"),
    "born_on": partial(iso_date, "dt_nasc"),
    "onset_on": partial(iso_date, "dt_sin_pri"),
    "entered_on": partial(iso_date, "dt_digita"),
    "closed_on": partial(iso_date, "dt_evoluca"),
    "last_dose_on": partial(iso_date, "dt_ut_dose"),
    "icu_from": partial(iso_date, "dt_entuti"),
    "icu_until": partial(iso_date, "dt_saiduti"),
    "state": partial(present, "sg_uf"),
    "care_state": partial(present, "sg_uf_not"),
    "home_code": partial(whole_number, "co_mun_res"),
    "care_code": partial(whole_number, "co_mun_not"),
    "age_amount": partial(whole_number, "nu_idade_n"),
    "age_unit": partial(digit_code, "tp_idade"),
    "cause_code": partial(digit_code, "classi_fin"),
    "sign_mask": partial(code_mask, SIGNS, 1),
    **{name: field.code for name, field in _ALL_CODED_FIELDS.items()},
}
AGE_COLUMNS = ("age_amount", "age_unit")
ICU_DATE_COLUMNS = ("icu_from", "icu_until")


def age() -> Column:
    """Return age in whole years from ``AGE_COLUMNS`` (unit 1 = days, 2 = months, 3 = years)."""
    amount, unit = map(col, AGE_COLUMNS)
    years = (
        when(unit == 1, 0)
        .when(unit == 2, integer_divide(amount, 12))
        .when(unit == 3, amount)
    )
    return when(amount.between(0, 120), years)


def age_band() -> Column:
    """Return the lower bound of the ten-year age band; the last band is 90 and over."""
    years = age()
    return when(years >= 90, 90).otherwise(years - years % 10)


def stay_days() -> Column:
    """Return the ICU length of stay in days; null for an open stay or a non-positive length."""
    days = days_between(*ICU_DATE_COLUMNS)
    return when(days > 0, days)


def get_raw_fields(raw: DataFrame) -> list[str]:
    """Return the names of the form's fields, excluding lineage columns."""
    return [name for name in raw.columns if name not in ORIGIN_COLUMNS]


def get_date_fields(raw: DataFrame) -> list[str]:
    """Return the names of the form's date fields."""
    return [name for name in raw.columns if name.startswith("dt_")]


def normalise_day_first_dates(raw: DataFrame) -> DataFrame:
    """Convert all date fields to ISO format, for sources known to use ``dd/MM/yyyy``."""
    return raw.withColumns(
        {name: convert_day_first_to_iso(name) for name in get_date_fields(raw)}
    )


def select_attributes(
    raw: DataFrame, names: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Select parsed and decoded ``ATTRIBUTES``, pass-through columns and ``extra_cols``."""
    return _decode_labels(_parse_attributes(raw, names, extra_cols))


def select_keyed_rows(
    raw: DataFrame, names: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Like ``select_attributes``, but add ``case_id`` and drop rows where it is null."""
    return _decode_labels(_parse_keyed_rows(raw, names, extra_cols))


def get_first_rows(raw: DataFrame, *names: str, **extra_cols: Column) -> DataFrame:
    """Return ``case_id`` and the requested attributes from each case's first row in file order.

    Only the requested attributes are read and parsed. Labels are decoded after the shuffle.
    """
    deduped = first_per_key(
        _parse_keyed_rows(raw, [*FILE_ORDER, *names], extra_cols),
        ["case_id"],
        FILE_ORDER,
    )
    return _decode_labels(deduped.drop(*FILE_ORDER))


def get_latest_rows(raw: DataFrame, *names: str) -> DataFrame:
    """Like ``get_first_rows``, but use each case's most recently published row."""
    keyed = _parse_keyed_rows(raw, [*PUBLICATION_ORDER, *names], {})
    return _decode_labels(
        last_per_key(keyed, ["case_id"], PUBLICATION_ORDER).drop(*PUBLICATION_ORDER)
    )


def decode(raw: DataFrame) -> DataFrame:
    """Decode every row with a ``case_id`` into the nine case columns plus its lineage columns."""
    return _decode_labels(_parse_coded_versions(raw))


def get_first_versions(raw: DataFrame) -> DataFrame:
    """Return the first version of each case in file order, with its lineage columns."""
    return _decode_labels(
        first_per_key(_parse_coded_versions(raw), ["case_id"], FILE_ORDER)
    )


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return the most recently published version of each case, with its lineage columns."""
    require_columns(raw, PUBLICATION_ORDER)
    return _decode_labels(
        last_per_key(_parse_coded_versions(raw), ["case_id"], PUBLICATION_ORDER)
    )


def prepare_cases(raw: DataFrame) -> DataFrame:
    """Return typed, decoded cases from each key's first row, even if another is more complete."""
    return get_first_versions(raw).select(*CASE_COLUMNS)


def _build_projection(
    names: Sequence[str], extra_cols: Mapping[str, Column]
) -> list[Column | str]:
    columns = [
        ATTRIBUTES[name]().alias(name) if name in ATTRIBUTES else name for name in names
    ]
    return [*columns, *alias_columns(extra_cols)]


def _parse_attributes(
    raw: DataFrame, names: Sequence[str], extra_cols: Mapping[str, Column]
) -> DataFrame:
    return raw.select(*_build_projection(names, extra_cols))


def _parse_keyed_rows(
    raw: DataFrame, names: Sequence[str], extra_cols: Mapping[str, Column]
) -> DataFrame:
    keyed = evaluate_once(raw, "case_id", ATTRIBUTES["case_id"]()).filter(
        isnotnull("case_id")
    )
    return keyed.select("case_id", *_build_projection(names, extra_cols))


def _parse_coded_versions(raw: DataFrame) -> DataFrame:
    require_columns(raw, [*REQUIRED_FIELDS, *FILE_ORDER])
    lineage_columns = [name for name in ORIGIN_COLUMNS if name in raw.columns]
    return _parse_keyed_rows(raw, [*CASE_VALUE_COLUMNS, *lineage_columns], {})


def _decode_labels(df: DataFrame) -> DataFrame:
    coded_columns = [name for name in df.columns if name in _ALL_CODED_FIELDS]
    return df.withColumns(
        {name: _ALL_CODED_FIELDS[name].label(col(name)) for name in coded_columns}
    )
