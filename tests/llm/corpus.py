"""Builders for small test corpora. All texts are synthetic, generated from random syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row id key lot count group block seed words bucket rank length offset start position score "
    "kept class_id n_links passages removed_words cut n_words n_tokens measured failure_bits role "
    "sequence_id piece weight epoch _salt a.b"
).split()


def generate_words(
    seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words that, in practice, share no phrases with those of other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    words: Sequence[str], indices: Iterable[int], mark: str = "x"
) -> list[str]:
    """Return a copy of ``words`` with the words at ``indices`` prefixed by ``mark``."""
    indices = set(indices)
    return [
        f"{mark}{word}" if index in indices else word
        for index, word in enumerate(words)
    ]


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def make_documents_df(
    spark: SparkSession, records: Mapping[int, str | None] | Iterable[Sequence]
) -> DataFrame:
    """Build a three-partition DataFrame from an ID-to-text map or (id, text, lang, source) rows."""
    rows = records.items() if isinstance(records, Mapping) else records
    row_dicts = [
        dict(zip(("doc_id", "text", "lang", "source"), row, strict=False))
        for row in rows
    ]
    rows_with_length = (
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in row_dicts
    )
    return make_df(spark, DOCUMENT_SCHEMA, rows_with_length).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
