"""Match each case's residence to the municipality lookup, despite invalid codes or states."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    trim,
    upper,
    when,
)

from casewatch.cases import get_first_rows
from casewatch.functions.parsing import present
from casewatch.operators.joins import lookup_join
from casewatch.scratch import write_and_read

log = logging.getLogger(__name__)


def resolve_residences(raw_df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Resolve the municipality, region and state of residence from each case's first row.

    ``matched_by`` is the first strategy that succeeds: ``code``; ``name``, if it is unique within
    the case's state (or nationwide when the state is unknown); ``state`` only; otherwise ``none``.
    Names and states are trimmed and upper-cased before comparison. ``state_changed`` flags cases
    whose resolved state differs from the reported one.
    """
    location = struct("municipality_code", "region_code", "state")
    code_lookup = municipalities.select(
        col("municipality_code").alias("home_code"), location
    )
    state_lookup = municipalities.groupBy(
        _normalise_name("state").alias("state_key")
    ).agg(F.min("state"))
    scopes = explode(array(_normalise_name("state"), lit(None)))
    name_lookup = (
        municipalities.withColumn("scope", scopes)
        .groupBy(_name_join_key("municipality_name", col("scope")))
        .agg(when(count("*") == 1, F.min(location)))
    )

    cases = get_first_rows(raw_df, "home_code", "state", name=present("id_mn_resi"))
    cases = cases.withColumn("state_key", _normalise_name("state"))
    cases = lookup_join(
        cases, code_lookup.toDF("home_code", "coded"), ["home_code"], "left"
    )
    cases = lookup_join(
        cases, state_lookup.toDF("state_key", "known_state"), ["state_key"], "left"
    )
    scope = when(isnotnull("known_state"), col("state_key"))
    cases = cases.withColumn("name_key", _name_join_key("name", scope))
    cases = lookup_join(
        cases, name_lookup.toDF("name_key", "named"), ["name_key"], "left"
    )

    residence = coalesce("coded", "named")
    state = coalesce(residence["state"], "known_state")
    strategies = {"code": "coded", "name": "named", "state": "known_state"}
    match_labels = (
        when(isnotnull(column), label) for label, column in strategies.items()
    )
    return cases.select(
        "case_id",
        coalesce(*match_labels, lit("none")).alias("matched_by"),
        residence["municipality_code"].alias("municipality_code"),
        residence["region_code"].alias("region_code"),
        state.alias("state"),
        (state.isNotNull() & ~state.eqNullSafe(col("state"))).alias("state_changed"),
    )


def write_residences(
    raw_df: DataFrame, municipalities: DataFrame, path: str
) -> DataFrame:
    """Write ``resolve_residences`` output to a new table, log match counts and return the table."""
    residences = write_and_read(resolve_residences(raw_df, municipalities), path)
    log.info(
        "homes matched by: %s", dict(residences.groupBy("matched_by").count().collect())
    )
    return residences


def _normalise_name(column: str) -> Column:
    return upper(trim(column))


def _name_join_key(name_col: str, scope: Column) -> Column:
    """Build a join key from the normalised name and its state. A null ``scope`` is nationwide."""
    return struct(_normalise_name(name_col).alias("name"), scope.alias("scope"))
