from __future__ import annotations

import random
from collections import Counter

import pytest

from casewatch.llm import quality
from casewatch.llm.quality import CIVIL_PROSE, MINIMAL, PROSE, RULES, Policy, Rule
from casewatch.llm.tables import saved
from tests.builders import rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_words,
    split_words,
    text,
    with_conflicting_columns,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic texts keyed by rule name; each is built to fail only that rule.
LOW_QUALITY_TEXTS = {
    "too_short": text(generate_words(1, 49)),
    "repeated_phrases": text(generate_words(2, 30), generate_words(2, 30)),
    "short_words": text(word[:2] for word in generate_words(3, 60)),
    "long_words": text(word * 3 for word in generate_words(4, 60)),
    "many_symbols": text(f"{word}#" for word in generate_words(5, 60)),
    "repeated_lines": text(generate_words(6, 60)) + "\nhome\nhome\nhome\nhome",
    "few_letters": text(generate_words(7, 40), map(str, range(1000, 1020))),
    "shouting": text(generate_words(8, 60)).upper(),
    "abusive": text(generate_words(9, 60), ["Stupid,", "idiot!"]),
}
TEXTS = [
    *LOW_QUALITY_TEXTS.values(),
    text(generate_words(0, 50)),
    text(generate_words(10, 60), ["trash"]),
    "SHORT AND LOUD",
]


def compute_reference_metrics(content: str | None) -> tuple[int, ...]:
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in content or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return saved(
        quality.compute_quality_metrics(make_documents_df(spark, enumerate(TEXTS)))
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "é😀",
        "#",
        "<>",
        "\xa0",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t\v\f",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    records = [
        (None, "no id"),
        *enumerate([None, "", " \n ", text(generate_words(0, 200_000)), *texts]),
    ]
    records.append(records[-1])
    metrics_df = quality.compute_quality_metrics(
        with_conflicting_columns(make_documents_df(spark, records))
    )
    assert rows(metrics_df, "doc_id", *BASE_METRICS) == [
        (n, *compute_reference_metrics(t)) for n, t in records
    ]


def test_each_rule_sets_a_distinct_failure_bit(ledger):
    verdicts = rows(
        quality.apply_policy(ledger), "doc_id", "failure_bits", "rejected_by", "kept"
    )
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    assert verdicts == [
        *((bit, 1 << bit, [name], False) for bit, name in enumerate(LOW_QUALITY_TEXTS)),
        (9, 0, [], True),
        (10, 0, [], True),
        (11, 0b10000001, ["too_short", "shouting"], False),
    ]


def test_policies_are_evaluated_from_stored_failure_bits(ledger):
    pass_counts = [
        quality.apply_policy(ledger, p).filter("kept").count() for p in (MINIMAL, PROSE)
    ]
    assert pass_counts == [9, 3]
    comparison_df = quality.compare_policies(ledger, PROSE, CIVIL_PROSE)
    assert rows(comparison_df.drop("words")) == [
        (False, False, 9),
        (True, False, 1),
        (True, True, 2),
    ]
    with pytest.raises(ValueError, match="unknown rules: typo"):
        Policy(4, ("typo",)).mask()


def test_ablations_match_toggling_each_rule(ledger):
    metric_rows = ledger.collect()
    ablations = collect_by_id(quality.compute_rule_ablations(ledger, PROSE), "rule")

    def get_passing_rows(mask: int) -> set:
        return {row for row in metric_rows if not row.failure_bits & mask}

    for bit, rule in enumerate(RULES):
        affected_rows = get_passing_rows(PROSE.mask()) ^ get_passing_rows(
            PROSE.mask() ^ 1 << bit
        )
        assert ablations[rule.name][1:] == (
            rule.name in PROSE.rejects,
            len(metric_rows) - len(get_passing_rows(1 << bit)),
            len(affected_rows),
            sum(row.n_words for row in affected_rows),
        )


def test_new_thresholds_reuse_stored_metrics(ledger):
    reevaluated_df = quality.with_failure_bits(ledger, [Rule("tiny", "n_words < 10")])
    assert rows(reevaluated_df.filter("failure_bits = 1"), "doc_id") == [(11,)]


def test_filter_preserves_columns_and_evaluates_udf_once_without_shuffle(spark, capsys):
    records = [
        (None, TEXTS[9]),
        (1, TEXTS[9]),
        (1, TEXTS[9]),
        (2, TEXTS[0]),
        (3, None),
        (4, ""),
    ]
    documents_df = saved(with_conflicting_columns(make_documents_df(spark, records)))
    filtered_df = quality.filter_by_quality(documents_df)
    assert rows(filtered_df) == rows(documents_df)[:3]
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_verdicts_or_ablations(spark):
    metrics_df = quality.compute_quality_metrics(make_documents_df(spark, {}))
    assert (
        rows(quality.apply_policy(metrics_df))
        == rows(quality.compute_rule_ablations(metrics_df))
        == []
    )
