"""Publish case-level open data with k-anonymity on location, month, sex and age band."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from casewatch.cases import AGE_COLUMNS, age_band, get_latest_rows
from casewatch.functions.dates import month_of
from casewatch.operators.joins import with_join_hint, lookup_join
from casewatch.scratch import staged, write_and_read

log = logging.getLogger(__name__)

QUASI_IDENTIFIERS = ("month", "sex", "age_band")
ALWAYS_PUBLISHED_COLUMNS = (
    "outcome",
    "classification",
    "icu",
    "covid_vaccinated",
    "flu_vaccinated",
)
SUPPRESSED = "suppressed"

# Maps each level, from finest to coarsest, to its identifying column in the municipalities table.
_GEOGRAPHIC_LEVELS = {
    "municipality": "municipality_code",
    "region": "region_code",
    "state": "state",
    "country": None,
}


def publish_cases(
    raw: DataFrame, municipalities: DataFrame, folder: str, min_group: int = 5
) -> DataFrame:
    """Write each case's latest row, without its case ID, to a new folder and return the result.

    Residence is generalised to the finest ``level`` at which at least ``min_group`` cases not yet
    assigned a level share the same ``place`` and ``QUASI_IDENTIFIERS``. If no level qualifies, both
    are suppressed. Group sizes are validated on the final rows before any output is written, and
    files are sorted by their content so that row order leaks no information.
    """
    with staged(_assign_cases_to_cells(raw, municipalities)) as cases:
        with staged(
            _generalise_cells(cases.groupBy("cell").count(), min_group)
        ) as cells:
            generalised = cases.join(with_join_hint(cells), "cell")
            release = generalised.select(
                "level", "place", *QUASI_IDENTIFIERS, *ALWAYS_PUBLISHED_COLUMNS
            )
            log.info(
                "publishing cases by level: %s",
                validate_group_sizes(release, min_group),
            )
            rebalanced = release.hint("rebalance", *release.columns)
            return write_and_read(
                rebalanced.sortWithinPartitions(*release.columns), folder
            )


def validate_group_sizes(release: DataFrame, min_group: int) -> dict[str, int]:
    """Return case counts by level, raising ``ValueError`` if an unsuppressed group is too small."""
    group_sizes = release.groupBy("level", "place", *QUASI_IDENTIFIERS).count()
    level_stats = (
        group_sizes.groupBy("level").agg(F.sum("count"), F.min("count")).collect()
    )
    if invalid_levels := [
        level
        for level, _, min_size in level_stats
        if min_size < min_group and level != SUPPRESSED
    ]:
        raise ValueError(
            f"groups of fewer than {min_group} cases at level {invalid_levels[0]}"
        )
    return {level: n_cases for level, n_cases, _ in level_stats}


def _assign_cases_to_cells(raw: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Assign each case a ``cell``: a struct of its quasi-identifiers and looked-up residence.

    Unlike separate columns, a struct join key matches on null fields.
    """
    place_columns = [name for name in _GEOGRAPHIC_LEVELS.values() if name]
    residence_lookup = municipalities.select(
        col("municipality_code").alias("home_code"), *place_columns
    )
    cases = get_latest_rows(
        raw, "notified_on", "sex", *AGE_COLUMNS, "home_code", *ALWAYS_PUBLISHED_COLUMNS
    )
    binned = cases.withColumns(
        {"month": month_of("notified_on"), "age_band": age_band()}
    )
    with_residence = lookup_join(binned, residence_lookup, ["home_code"], "left")
    return with_residence.select(
        struct(*QUASI_IDENTIFIERS, *place_columns).alias("cell"),
        *ALWAYS_PUBLISHED_COLUMNS,
    )


def _generalise_cells(cells: DataFrame, min_group: int) -> DataFrame:
    """Generalise or suppress each cell. A window partition has at most one row per municipality."""
    cells = cells.withColumn(
        "shown", lit(None).cast("struct<level: string, place: string>")
    )
    for level, column in _GEOGRAPHIC_LEVELS.items():
        place = (
            col(f"cell.{column}").cast("string") if column else lit(None).cast("string")
        )
        is_candidate = isnull("shown") & (place.isNotNull() | lit(column is None))
        group_window = Window.partitionBy(
            *(f"cell.{name}" for name in QUASI_IDENTIFIERS), place
        )
        meets_threshold = is_candidate & (
            F.sum(when(is_candidate, col("count"))).over(group_window) >= min_group
        )
        location = struct(lit(level).alias("level"), place.alias("place"))
        cells = cells.withColumn(
            "shown", when(meets_threshold, location).otherwise(col("shown"))
        )
    quasi_identifier_columns = (
        when(isnotnull("shown"), col(f"cell.{name}")).alias(name)
        for name in QUASI_IDENTIFIERS
    )
    level = coalesce("shown.level", lit(SUPPRESSED)).alias("level")
    return cells.select("cell", level, "shown.place", *quasi_identifier_columns)
