"""Tests comparing approximate and sampled results with exact counts on synthetic data."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from casewatch.analysis.delays import compute_notification_delay_quantiles
from casewatch.quality.estimates import (
    estimate_column_cardinality,
    estimate_distinct_cases,
    estimate_extract_overlap,
)
from casewatch.quality.validation import review_sample
from tests.builders import RAW_FIELDS, make_cases_df, date_at_offset, make_raw_df, rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinality(spark):
    icu_values = ["1", "1.0", " ", "NA", None]
    raw_df = make_raw_df(
        spark, [{"uti": icu_values[n % 5], "observa": n % 3000} for n in range(10_000)]
    )
    result = {
        name: counts for name, *counts in rows(estimate_column_cardinality(raw_df))
    }
    expected_populated = {
        "nu_notific": [10_000, approx_count(10_000)],
        "observa": [10_000, approx_count(3000)],
        "uti": [6000, 3],
    }
    assert result == dict.fromkeys(RAW_FIELDS, [0, 0]) | expected_populated


def test_estimates_distinct_cases_at_every_grouping_level(spark):
    rng = Random(0)
    notifications = [
        (
            rng.randrange(3000),
            rng.choice(["AA", "AA", "BB", None]),
            date_at_offset(rng.randrange(80)),
        )
        for _ in range(8000)
    ]
    records = [
        {
            "nu_notific": f"{key}{rng.choice(['', '.0'])}",
            "sg_uf": state,
            "dt_notific": date,
        }
        for key, state, date in notifications
    ]
    invalid_records = [
        {"nu_notific": "x", "dt_notific": date_at_offset(0)},
        {"nu_notific": 1, "dt_notific": "never"},
    ]

    groups = defaultdict(list)
    for key, state, date in notifications:
        month = date.replace(day=1)
        groups["state_month", state, month].append(key)
        groups["state", state, None].append(key)
        groups["month", None, month].append(key)
        groups["all", None, None].append(key)
    result = rows(
        estimate_distinct_cases(make_raw_df(spark, records + invalid_records))
    )
    assert {row[:3]: row[3:] for row in result} == {
        group: (len(keys), approx_count(len(set(keys))))
        for group, keys in groups.items()
    }


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = Random(0)
    delays = {"AA": [int(rng.expovariate(0.02)) for _ in range(5000)], None: [3]}
    records = [
        {
            "sg_uf_not": state,
            "dt_notific": date_at_offset(0),
            "dt_sin_pri": date_at_offset(-delay),
        }
        for state, values in delays.items()
        for delay in [*values, -1]
    ]
    result = rows(
        compute_notification_delay_quantiles(make_raw_df(spark, [*records, {}]))
    )
    assert [row[:3] for row in result] == [(None, 2024, 1), ("AA", 2024, 5000)]
    for state, _, count, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in delays[state]
            assert (
                sum(delay < value for delay in delays[state]) / count
                <= probability + 0.01
            )
            assert (
                sum(delay <= value for delay in delays[state]) / count
                >= probability - 0.01
            )


def test_overlap_of_small_extracts_is_exact(spark):
    files = {
        "b.csv": [1, 2, 3, 3],
        "Z.csv": ["1.0", " 2", 4, "x"],
        "c.csv": [9],
        "d.csv": [None],
    }
    records = [
        {"source_file": name, "nu_notific": key}
        for name in files
        for key in files[name]
    ]
    assert rows(estimate_extract_overlap(make_raw_df(spark, records))) == [
        ("Z.csv", "b.csv", 0.5)
    ]


def test_stratified_sample_is_deterministic_and_weights_sum_to_row_count(spark):
    stratum_sizes = {
        ("AA", date_at_offset(0)): 3000,
        ("AA", date_at_offset(400)): 21,
        (None, date_at_offset(0)): 20,
        ("aa", None): 3,
    }
    records = [
        {
            "state": state,
            "notified_on": date,
            "outcome": ["Óbito", "Cura", "Cura", None][n % 4],
        }
        for (state, date), size in stratum_sizes.items()
        for n in range(size)
    ]
    cases_df = make_cases_df(spark, records)
    sample = review_sample(cases_df).collect()

    assert rows(review_sample(cases_df.repartition(7))) == sorted(map(tuple, sample))
    assert Counter((row.state, row.year, row.stratum_cases) for row in sample) == {
        (state, date and date.year, size): min(size, 20)
        for (state, date), size in stratum_sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(records))
    estimated_deaths = sum(row.weight for row in sample if row.outcome == "Óbito")
    assert estimated_deaths / len(records) == pytest.approx(0.25, abs=0.01)
