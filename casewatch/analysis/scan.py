"""The space-time permutation scan statistic of Kulldorff et al. (2005).

No population data is required: expected counts are derived from each zone's total and the
national weekly totals. Cases are pre-aggregated by municipality and week, so later stages scale
with the number of municipalities and weeks rather than the number of cases.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    desc,
    explode,
    lit,
    ln,
    log1p,
    size,
    struct,
    unix_date,
)

from casewatch.analysis.series import count_cases_by_period
from casewatch.cases import get_first_rows
from casewatch.functions.columns import sum_columns
from casewatch.operators.joins import lookup_join
from casewatch.operators.ranking import top_per_group
from casewatch.scratch import materialize
from casewatch.shipping import ship_package

_ZONE_KEYS = ("level", "zone_code")
_MUNICIPALITY_KEY = "municipality_code"
# Permutations are simulated in vectorised batches of this size, each with its own seed.
_PERMUTATIONS_PER_BATCH = 25
# NumPy cannot sample without replacement from a population of this size or larger.
_HYPERGEOMETRIC_LIMIT = 10**9


@dataclass(frozen=True)
class MarginalTotals:
    """Case totals per municipality (sorted by region) and per week, preserved by permutation."""

    regions: np.ndarray
    place_cases: np.ndarray
    week_numbers: np.ndarray
    week_cases: np.ndarray

    def highest_scores(
        self, num_permutations: int, max_weeks: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the maximum window score for each random permutation of weeks among cases.

        Each week samples from the cases not assigned to earlier weeks, so only counts are needed.
        """
        region_offsets = np.unique(self.regions, return_index=True)[1]

        def append_region_totals(cases: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [cases, np.add.reduceat(cases, region_offsets, axis=-1)], axis=-1
            )

        total, remaining = self.place_cases.sum(), np.tile(
            self.place_cases, (num_permutations, 1)
        )
        zone_shares = append_region_totals(self.place_cases) / total
        max_scores = np.zeros(num_permutations)
        recent_weeks = deque(maxlen=max_weeks)
        for week_number, week_cases in zip(self.week_numbers, self.week_cases):
            sampled = np.array(
                [
                    _sample_case_counts(available, week_cases, rng)
                    for available in remaining
                ]
            )
            remaining -= sampled
            recent_weeks.appendleft(
                (week_number, week_cases, append_region_totals(sampled).ravel())
            )
            nonzero_idx = np.flatnonzero(recent_weeks[0][2])
            permutation_idx, zone_idx = np.divmod(nonzero_idx, len(zone_shares))
            observed, national_cases = 0, 0
            for start_week, cases, counts in recent_weeks:
                if week_number - start_week < max_weeks:
                    observed = observed + counts[nonzero_idx]
                    national_cases = national_cases + cases
                    expected = zone_shares[zone_idx] * national_cases
                    excess_idx = np.flatnonzero(
                        (observed > expected) & (counts[nonzero_idx] > 0)
                    )
                    c, e = observed[excess_idx], expected[excess_idx]
                    scores = c * np.log(c / e) + (total - c) * np.log1p(
                        (e - c) / (total - e)
                    )
                    np.maximum.at(max_scores, permutation_idx[excess_idx], scores)
        return max_scores


def run_space_time_scan(
    raw: DataFrame,
    municipalities: DataFrame,
    max_weeks: int = 4,
    num_permutations: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Find the top-scoring window of up to ``max_weeks`` weeks per municipality and health region.

    Only cases with a date and a registered home municipality are included. Windows start and end
    in weeks with cases. ``score`` is the log-likelihood ratio for ``cases`` exceeding ``expected``,
    with ties broken by the earliest window.

    ``p_value`` is based on the fraction of permutations whose maximum score over all zones and
    windows is at least as high, which corrects for multiple testing. It is deterministic for a
    given ``seed``, regardless of the Spark cluster.
    """
    cases = get_first_rows(raw, "home_code", "notified_on").withColumnRenamed(
        "home_code", _MUNICIPALITY_KEY
    )
    region_lookup = municipalities.select(_MUNICIPALITY_KEY, "region_code")
    weekly_counts = materialize(
        lookup_join(
            count_cases_by_period(cases, "week", [_MUNICIPALITY_KEY]),
            region_lookup,
            [_MUNICIPALITY_KEY],
        )
    )
    null_scores = _simulate_null_scores(
        weekly_counts, max_weeks, num_permutations, seed
    )
    threshold = col("score") * (1 - 1e-9)
    num_exceedances = size(
        F.filter(lit(null_scores).cast("array<double>"), lambda s: s >= threshold)
    )
    p_value = (num_exceedances + 1) / (len(null_scores) + 1)
    return _find_best_windows(weekly_counts, max_weeks).withColumn("p_value", p_value)


def _find_best_windows(weekly_counts: DataFrame, max_weeks: int) -> DataFrame:
    cumulative_cases = F.sum("cases").over(Window.orderBy("week"))
    national_weekly = weekly_counts.groupBy("week").agg(*sum_columns("cases"))
    national_totals = national_weekly.select(
        "week",
        (cumulative_cases - col("cases")).alias("before"),
        cumulative_cases.alias("through"),
        F.sum("cases").over(Window.partitionBy()).alias("total"),
    )
    zone_codes = create_map(
        lit("municipality"), _MUNICIPALITY_KEY, lit("region"), "region_code"
    )
    zone_counts = weekly_counts.select(
        explode(zone_codes).alias(*_ZONE_KEYS), "week", "cases"
    )

    zone_window = Window.partitionBy(*_ZONE_KEYS)
    ordered_window = zone_window.orderBy(unix_date("week"))
    start_struct = struct(
        "week", "before", (col("own_through") - col("cases")).alias("own_before")
    )
    candidate_starts = collect_list(start_struct).over(
        ordered_window.rangeBetween(7 - 7 * max_weeks, 0)
    )
    c = col("cases")
    e = col("expected")
    total = col("total")
    national_cases = col("through") - col("start.before")
    scored_windows = (
        lookup_join(
            zone_counts.groupBy(*_ZONE_KEYS, "week").agg(*sum_columns("cases")),
            national_totals,
            ["week"],
        )
        .withColumn("own_total", F.sum("cases").over(zone_window).cast("double"))
        .withColumn("own_through", F.sum("cases").over(ordered_window))
        .withColumn("starts", candidate_starts)
        .withColumn("start", explode("starts"))
        .select(
            *_ZONE_KEYS,
            col("start.week").alias("start_week"),
            col("week").alias("end_week"),
            (col("own_through") - col("start.own_before")).alias("cases"),
            (col("own_total") * national_cases / total).alias("expected"),
            total,
        )
        .filter(c > e)
        .withColumn("score", c * ln(c / e) + (total - c) * log1p((e - c) / (total - e)))
    )
    best_windows = top_per_group(
        scored_windows, _ZONE_KEYS, [desc("score"), "start_week", "end_week"], 1
    )
    return best_windows.drop("total", "position")


def _simulate_null_scores(
    weekly_counts: DataFrame, max_weeks: int, num_permutations: int, seed: int
) -> list[float]:
    """Simulate the distribution of the maximum score under the null hypothesis.

    Only the marginal totals, one per registered municipality and per week, are sent to executors.
    """
    spark = weekly_counts.sparkSession
    municipality_totals = sorted(
        weekly_counts.groupBy("region_code", _MUNICIPALITY_KEY)
        .agg(F.sum("cases"))
        .collect()
    )
    if not municipality_totals:
        return []
    weekly_totals = sorted(
        weekly_counts.groupBy(unix_date("week")).agg(F.sum("cases")).collect()
    )
    (regions, _, place_cases), (epoch_days, week_cases) = (
        np.array(municipality_totals).T,
        np.array(weekly_totals).T,
    )
    marginals = MarginalTotals(regions, place_cases, epoch_days // 7, week_cases)

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offset in (
            offset for batch in batches for offset in batch["id"].to_pylist()
        ):
            batch_size = min(_PERMUTATIONS_PER_BATCH, num_permutations - offset)
            rng = np.random.default_rng([seed, offset])
            yield pa.record_batch(
                {"score": marginals.highest_scores(batch_size, max_weeks, rng)}
            )

    ship_package(spark)
    batch_offsets = spark.range(
        0,
        num_permutations,
        _PERMUTATIONS_PER_BATCH,
        numPartitions=-(-num_permutations // _PERMUTATIONS_PER_BATCH),
    )
    return [
        row.score
        for row in batch_offsets.mapInArrow(simulate, "score double").collect()
    ]


def _sample_case_counts(
    available: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` cases from the ``available`` counts and return counts per municipality.

    Falls back to sampling with replacement at a billion cases or more, where one week is such a
    small fraction of the total that the difference is negligible.
    """
    total = available.sum()
    if total < _HYPERGEOMETRIC_LIMIT:
        return rng.multivariate_hypergeometric(available, min(sample_size, total))
    return np.minimum(rng.multinomial(sample_size, available / total), available)
