"""Test the space-time scan against brute force and explicit permutations of synthetic cases."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from casewatch.analysis.scan import MarginalTotals, run_space_time_scan
from casewatch.sources.datasets import SCHEMAS
from tests.builders import date_at_offset, make_df, make_raw_df, rows

REGIONS = {code: code // 3 for code in range(1, 10)}
WEEKS = [0, 1, 2, 3, 5, 6, 7, 12, 13, 900]


def brute_force_best_windows(cases: list[tuple[int, int]]) -> list[tuple]:
    total = len(cases)
    national_counts = Counter(week for _, week in cases)
    best_windows = []
    for level, get_zone in (("municipality", int), ("region", REGIONS.get)):
        for zone in sorted({get_zone(code) for code, _ in cases}):
            zone_counts, candidates = (
                Counter(week for code, week in cases if get_zone(code) == zone),
                [],
            )
            for span in (
                range(a, b + 1)
                for a in zone_counts
                for b in zone_counts
                if 0 <= b - a < 4
            ):
                c = sum(zone_counts[week] for week in span)
                e = (
                    zone_counts.total()
                    * sum(national_counts[week] for week in span)
                    / total
                )
                if c > e:
                    score = c * math.log(c / e) + (total - c) * math.log(
                        (total - c) / (total - e)
                    )
                    candidates.append(
                        (
                            -score,
                            date_at_offset(7 * span[0]),
                            date_at_offset(7 * span[-1]),
                            c,
                            e,
                            score,
                        )
                    )
            best_windows += [
                (level, zone, *window[1:]) for window in sorted(candidates)[:1]
            ]
    return best_windows


@pytest.fixture(scope="module")
def cases():
    rng = Random(0)
    background = [(rng.randint(1, 8), rng.choice(WEEKS)) for _ in range(120)]
    return background + [(2, 6), (2, 7)] * 5 + [(7, 1)] * 4


@pytest.fixture(scope="module")
def scan(spark, cases):
    records = [
        {"co_mun_res": code, "dt_notific": date_at_offset(7 * week + code % 7)}
        for code, week in cases
    ]
    raw_df = make_raw_df(
        spark,
        [
            *records,
            {"co_mun_res": 99, "dt_notific": date_at_offset(0)},
            {"co_mun_res": 1},
        ],
    )
    municipalities = [(code, "VILA", region, "AA") for code, region in REGIONS.items()]
    municipalities_df = make_df(spark, SCHEMAS["municipalities"], municipalities)
    return lambda n_partitions: rows(
        run_space_time_scan(raw_df.repartition(n_partitions), municipalities_df)
    )


def test_windows_and_p_values_match_brute_force_permutation_test(scan, cases):
    result = scan(1)
    for actual, expected in zip(result, brute_force_best_windows(cases), strict=True):
        assert actual[:5] == expected[:5] and actual[5:7] == pytest.approx(expected[5:])

    rng, (codes, weeks) = Random(1), zip(*cases)
    permutations = (
        list(zip(codes, rng.sample(weeks, len(weeks)))) for _ in range(1000)
    )
    max_scores = np.array(
        [
            max(row[-1] for row in brute_force_best_windows(permuted))
            for permuted in permutations
        ]
    )
    p_values = [np.mean(max_scores >= row[6] - 1e-9) for row in result]
    assert [row[7] for row in result] == pytest.approx(p_values, abs=0.07)
    assert min(p_values) < 0.5 < max(p_values)
    assert scan(5) == result


def test_permutation_scores_stay_consistent_above_one_billion_cases():
    def compute_median_score(cases_per_cell: int) -> float:
        place_totals = np.full(20, 100 * cases_per_cell)
        week_totals = np.full(100, 20 * cases_per_cell)
        marginals = MarginalTotals(
            np.arange(20) // 4, place_totals, np.arange(100), week_totals
        )
        return np.median(marginals.highest_scores(100, 4, np.random.default_rng(0)))

    assert compute_median_score(10**8) == pytest.approx(
        compute_median_score(10**4), rel=0.1
    )
