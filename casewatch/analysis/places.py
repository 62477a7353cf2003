"""Geographic analysis of where patients live and where they are treated.

Cases are pre-aggregated per municipality or municipality pair, so large cities do not skew the
joins and windows in this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    stack,
    struct,
    when,
)

from casewatch.analysis.series import count_cases_by_period
from casewatch.cases import get_first_rows
from casewatch.codebook import died, is_yes
from casewatch.functions.columns import alias_columns, sum_columns
from casewatch.functions.rates import percent
from casewatch.operators.graph import find_forest_roots
from casewatch.operators.pagerank import page_rank
from casewatch.operators.ranking import top_per_group
from casewatch.scratch import materialize

MUNICIPALITY_KEY = "municipality_code"


def compute_regional_incidence(raw: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute monthly cases and deaths per 100,000 residents for each health region.

    Cases whose home code has no match in ``municipalities`` get a null region and population.
    """
    population = col("population")
    region_population = F.sum(population).over(Window.partitionBy("region_code"))
    rates = {
        f"{metric}_per_100k": when(population > 0, col(metric) / population * 100_000)
        for metric in ("cases", "deaths")
    }
    return (
        _count_monthly_resident_cases(raw, "outcome", deaths=died())
        .join(
            municipalities.withColumn("population", region_population),
            MUNICIPALITY_KEY,
            "left",
        )
        .groupBy("region_code", "month")
        .agg(*sum_columns("cases", "deaths"), F.max(population).alias("population"))
        .withColumns(rates)
    )


def get_top_municipalities(
    raw: DataFrame, municipalities: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` registered municipalities by resident cases per state and month."""
    by = ["state", "month"]
    share = percent("cases", F.sum("cases").over(Window.partitionBy(*by)))
    shares = (
        _count_monthly_resident_cases(raw)
        .join(municipalities, MUNICIPALITY_KEY)
        .withColumn("share_pct", share)
    )
    return top_per_group(shares, by, [desc("cases"), MUNICIPALITY_KEY], top_n).select(
        *by, "position", MUNICIPALITY_KEY, "municipality_name", "cases", "share_pct"
    )


def compute_patient_flows(raw: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count cases by home and notifying municipality, and flag flows between states."""
    flows = _aggregate_flows(raw, "icu", icu_cases=count_if(is_yes("icu")))
    resident_total = F.sum("cases").over(Window.partitionBy("home_code"))
    enriched_flows = flows.withColumn(
        "home_share_pct", percent("cases", resident_total)
    )
    for prefix in ("home", "care"):
        states = municipalities.select(MUNICIPALITY_KEY, "state").toDF(
            f"{prefix}_code", f"{prefix}_state"
        )
        enriched_flows = enriched_flows.join(states, f"{prefix}_code", "left")
    crosses_state = col("home_state") != col("care_state")
    return enriched_flows.select(
        *flows.columns, "home_share_pct", crosses_state.alias("crosses_state")
    )


def rank_referral_hubs(raw: DataFrame) -> DataFrame:
    """Compute PageRank over the flows of patients treated outside their home municipality."""
    referrals = _aggregate_flows(raw).filter(col("home_code") != col("care_code"))
    edges = materialize(referrals.toDF("src", "dst", "weight"))
    inbound = ("dst", "weight", lit(None))
    outbound = ("src", lit(None), "weight")
    return (
        edges.select(
            stack(lit(2), *inbound, *outbound).alias("node", "cases_in", "cases_out")
        )
        .groupBy("node")
        .agg(*sum_columns("cases_in", "cases_out"))
        .fillna(0, ["cases_in", "cases_out"])
        .join(page_rank(edges), "node")
        .withColumnRenamed("node", MUNICIPALITY_KEY)
    )


def find_care_catchments(raw: DataFrame) -> DataFrame:
    """Find each municipality's care centre by following the largest patient flows to a root.

    A municipality's parent is the most common care destination of its residents, provided that
    destination treats more patients overall. Patient counts strictly increase along each path,
    so the graph is acyclic.
    """
    # Each flow emits a candidate parent for its origin and a patient count for its destination.
    candidate = struct(-col("cases"), col("care_code") != col("home_code"), "care_code")
    origin_row = ("home_code", candidate, lit(None))
    destination_row = ("care_code", lit(None), "cases")
    nodes = materialize(
        _aggregate_flows(raw)
        .select(
            stack(lit(2), *origin_row, *destination_row).alias("node", "option", "size")
        )
        .groupBy("node")
        .agg(F.min("option")["care_code"].alias("parent"), *sum_columns("size"))
        .fillna({"size": 0})
    )
    parents = (
        nodes.join(nodes.select("node", "size").toDF("parent", "parent_size"), "parent")
        .filter(col("parent_size") > col("size"))
        .select("node", "parent")
    )
    return (
        nodes.select("node")
        .join(parents.join(find_forest_roots(parents), "node"), "node", "left")
        .select("node", "parent", coalesce("root", "node"), "hops")
        .toDF(MUNICIPALITY_KEY, "parent_code", "centre_code", "hops")
        .fillna({"hops": 0})
    )


def _count_monthly_resident_cases(
    raw: DataFrame, *attributes: str, **conditions: Column
) -> DataFrame:
    cases = get_first_rows(raw, "home_code", "notified_on", *attributes)
    return count_cases_by_period(
        cases.withColumnRenamed("home_code", MUNICIPALITY_KEY),
        "month",
        [MUNICIPALITY_KEY],
        **conditions,
    )


def _aggregate_flows(
    raw: DataFrame, *attributes: str, **extra_aggs: Column
) -> DataFrame:
    flow_keys = ["home_code", "care_code"]
    cases = get_first_rows(raw, *flow_keys, *attributes).dropna(subset=flow_keys)
    return cases.groupBy(*flow_keys).agg(
        count("*").alias("cases"), *alias_columns(extra_aggs)
    )
