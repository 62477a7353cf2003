"""Rule-based quality filtering using per-document metrics and a failure bitmask.

``compute_quality_metrics`` scans the texts once and records every metric and one bit per rule,
without filtering. Policies are masks over those bits, so applying another policy, comparing
policies or measuring each rule's impact needs only the metrics table.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    col,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from casewatch.functions.columns import sum_if
from casewatch.llm.arrays import (
    mix64,
    get_bytes_and_offsets,
    run_start_mask,
    sum_segments,
)
from casewatch.llm.tables import sanitise_text
from casewatch.llm.tasks import Columns, make_text_udf
from casewatch.llm.words import Words, find_ngram_positions, hash_windows
from casewatch.operators.frames import evaluate_once

SYMBOLS = b"#*$%&|<>"

# Common English insults. Several also have harmless uses, so the rule requires at least two hits.
INSULTS = frozenset(
    "asshole bastard bitch clown cretin dickhead disgusting dumb dumbass freak idiot idiots "
    "imbecile jerk loser losers moron morons pathetic scum scumbag slut stupid trash vermin "
    "whore worthless".split()
)

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words with capitals and no small letter",
    "n_blocked_words": "words on the block list, whatever their case and outer punctuation",
}


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate over the metrics that is true when a document fails."""

    name: str
    fails_if: str


# A rule's index is its bit position. Stored metrics depend on this order, so append new rules.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("short_words", "word_chars < 3 * n_words"),
    Rule("long_words", "word_chars > 10 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("few_letters", "100 * n_letter_words < 80 * n_words"),
    Rule("shouting", "100 * n_upper_words > 50 * n_words"),
    Rule("abusive", "n_blocked_words >= 2 AND 200 * n_blocked_words >= n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules, any of which can reject a document."""

    version: int
    rejects: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        """Return the bitmask of this policy's rules."""
        bits = {rule.name: 1 << index for index, rule in enumerate(rules)}
        if unknown := sorted(set(self.rejects) - set(bits)):
            raise ValueError(f"unknown rules: {', '.join(unknown)}")
        return sum(bits[name] for name in set(self.rejects))

    def keeps(self, rules: Sequence[Rule] = RULES) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failure_bits").bitwiseAND(self.mask(rules)) == 0


MINIMAL = Policy(1, ("too_short", "repeated_phrases"))
PROSE = Policy(
    2,
    (
        *MINIMAL.rejects,
        "short_words",
        "long_words",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
    ),
)
CIVIL_PROSE = Policy(3, (*PROSE.rejects, "abusive"))


def compute_quality_metrics(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    blocked_words: Collection[str] = INSULTS,
) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` columns and ``failure_bits`` for each input row.

    Texts are never truncated. A null or empty text scores 0 on every metric and fails only
    ``too_short``. Duplicate rows are preserved, other columns are ignored, and empty input returns
    no rows. No shuffle is needed.
    """
    return _compute_keyed_metrics(
        documents, col("doc_id").cast("bigint"), rules, blocked_words
    )


def filter_by_quality(
    documents: DataFrame,
    policy: Policy = CIVIL_PROSE,
    rules: Sequence[Rule] = RULES,
    blocked_words: Collection[str] = INSULTS,
) -> DataFrame:
    """Return the rows whose quality metrics pass ``policy``, preserving all input columns.

    Metrics are computed alongside each row, so no join or shuffle is needed.
    """
    metrics = _compute_keyed_metrics(
        documents, struct("*").alias("row"), rules, blocked_words
    )
    return metrics.filter(policy.keeps(rules)).select("row.*")


def with_failure_bits(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate each rule once and store the results in ``failure_bits``.

    Use this on stored metrics to try new thresholds without rereading the texts.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds 63 rules at most")
    bits = (
        shiftleft(expr(r.fails_if).cast("bigint"), index)
        for index, r in enumerate(rules)
    )
    return metrics.withColumn(
        "failure_bits", reduce(operator.add, bits, lit(0).cast("bigint"))
    )


def apply_policy(
    metrics: DataFrame, policy: Policy = CIVIL_PROSE, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``rejected_by`` (the names of failed policy rules)."""
    reasons = [
        when(bit_get("failure_bits", lit(index)) == 1, rule.name)
        for index, rule in enumerate(rules)
        if rule.name in policy.rejects
    ]
    return metrics.withColumns(
        {
            "kept": policy.keeps(rules),
            "policy_version": lit(policy.version),
            "rejected_by": array_compact(array(*reasons).cast("array<string>")),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = CIVIL_PROSE, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count the documents that fail each rule and measure the effect of toggling only that rule.

    ``decisive_docs`` and ``decisive_words`` cover documents that fail this rule and no other policy
    rule. Removing the rule from the policy would restore them, and adding it would reject them.
    """
    mask = policy.mask(rules)
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    rule_structs = array(
        *(
            struct(
                lit(rule.name).alias("rule"),
                lit(1 << index).cast("bigint").alias("bit"),
            )
            for index, rule in enumerate(rules)
        )
    )
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_decisive = failure_bits.bitwiseAND(rule_bit.bitwiseOR(mask)) == rule_bit
    return (
        metrics.groupBy(failure_bits)
        .agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", inline(rule_structs))
        .groupBy("rule", (rule_bit.bitwiseAND(mask) != 0).alias("in_policy"))
        .agg(
            sum_if(fails_rule, col("docs")).alias("failed_docs"),
            sum_if(is_decisive, col("docs")).alias("decisive_docs"),
            sum_if(is_decisive, col("words")).alias("decisive_words"),
        )
    )


def compare_policies(
    metrics: DataFrame, before: Policy, after: Policy, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count documents and words, grouped by whether they pass each of two policies."""
    return metrics.groupBy(
        before.keeps(rules).alias("kept_before"), after.keeps(rules).alias("kept_after")
    ).agg(count("*").alias("docs"), F.sum("n_words").alias("words"))


def _compute_keyed_metrics(
    documents: DataFrame,
    key: Column,
    rules: Sequence[Rule],
    blocked_words: Collection[str],
) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    measure_batch = partial(
        _measure_texts, blocked_words=sorted(word.lower() for word in blocked_words)
    )
    metrics_udf = make_text_udf(documents.sparkSession, measure_batch, schema)
    keyed = documents.select(key, sanitise_text())
    metrics = evaluate_once(keyed, "measured", metrics_udf(col("text")))
    return with_failure_bits(metrics.select(keyed.columns[0], "measured.*"), rules)


def _measure_texts(texts: pa.Array, blocked_words: list[str]) -> Columns:
    words = Words.of(texts)
    encoded = words.strings().dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        return sum_segments(
            vocabulary_values.to_numpy(zero_copy_only=False)[word_ids], words.offsets
        )

    data, byte_offsets = get_bytes_and_offsets(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    normalised = pc.utf8_lower(pc.utf8_trim(vocabulary, ".,;:!?\"'()[]*"))
    n_lines, n_distinct_lines = _count_lines(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_segments(is_symbol[data], byte_offsets),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_segments(
            _repeated_window_mask(word_ids, words.offsets), words.offsets
        ),
        "n_lines": n_lines,
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_blocked_words": sum_per_text(
            pc.is_in(normalised, pa.array(blocked_words, normalised.type))
        ),
    }
    return [metrics[name] for name in MEASUREMENTS]


def _count_lines(texts: pa.Array) -> np.ndarray:
    """Return a two-row array of each text's total and distinct non-blank line counts."""
    counts = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts.append((len(lines), len(set(lines))))
    return np.array(counts).T


def _repeated_window_mask(
    word_ids: np.ndarray, offsets: np.ndarray, size: int = 3
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    positions, text_indices = find_ngram_positions(offsets, size)
    keys = hash_windows(mix64(word_ids.astype(np.uint64)), size)[
        positions
    ] + text_indices.astype(np.uint64)
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    repeated_starts = positions[order[~(is_run_start & np.roll(is_run_start, -1))]]
    is_covered = np.zeros(len(word_ids), bool)
    for shift in range(size):
        is_covered[repeated_starts + shift] = True
    return is_covered
