"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from casewatch.analysis.places import rank_referral_hubs
from casewatch.operators.changes import with_previous
from casewatch.operators.graph import label_components, find_forest_roots
from casewatch.operators.joins import with_join_hint, lookup_join, prefilter_by_keys
from casewatch.operators.ranking import number_rows
from casewatch.operators.sampling import stratified_sample
from casewatch.operators.sketches import (
    find_candidate_pairs,
    find_frequent_values,
    group_shared_members,
    find_similar_sets,
)
from tests.brute_force import connected_components
from tests.builders import make_df, make_raw_df, rows


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_lookup_join_preserves_rows_with_and_without_broadcast(
    spark, capsys, broadcast_bytes
):
    keys = ["hot"] * 200 + ["cold", "other", None]
    facts_df = make_df(spark, "id bigint, key string", enumerate(keys))
    lookup_df = make_df(spark, "key string, value bigint", [("hot", 1), ("cold", 2)])
    joined_df = lookup_join(facts_df, lookup_df, ["key"], "left", broadcast_bytes)
    assert Counter(rows(joined_df, "value")) == {(1,): 200, (2,): 1, (None,): 2}
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == bool(broadcast_bytes)


@pytest.mark.parametrize(
    ("size", "strategy"), [(3, "BroadcastHashJoin"), (300, "SortMergeJoin")]
)
def test_join_hint_broadcasts_only_below_size_threshold(spark, capsys, size, strategy):
    joined_df = spark.range(999).join(
        with_join_hint(spark.range(size), broadcast_bytes=1000), "id"
    )
    assert joined_df.count() == size
    joined_df.explain()
    assert strategy in capsys.readouterr().out


@pytest.mark.parametrize(
    ("broadcast_bytes", "expected"), [(999, [3, 6]), (1, [3, 4, 5, 6])]
)
def test_prefilter_keeps_all_matching_keys(spark, broadcast_bytes, expected):
    incoming_df = make_df(spark, "id bigint", [(3,), (6,), (6,), (None,)])
    filtered_df = prefilter_by_keys(spark.range(10), incoming_df, "id", broadcast_bytes)
    assert rows(filtered_df) == [(key,) for key in expected]


def test_rows_are_numbered_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [(Random(n).choice(["a", "a", "a", "b", None]), n) for n in range(500)]
    numbered_df = number_rows(
        make_df(spark, "kind string, n bigint", records), [desc("n")], ["kind"]
    )
    expected = [
        (n, sum(k == kind and m >= n for k, m in records)) for kind, n in records
    ]
    assert rows(numbered_df, "n", "position") == expected


def test_previous_values_are_carried_across_days(spark):
    start = datetime(2025, 1, 1)
    events = [
        (key, start + timedelta(hours=n * n), n) for key in "ab" for n in range(30)
    ]
    result_df = with_previous(
        make_df(spark, "k string, t timestamp_ntz, v bigint", events), "k", "t", "v"
    )
    assert rows(result_df, "k", "v", "previous") == [
        (k, n, n - 1 if n else None) for k, _, n in events
    ]


def test_finds_root_of_long_chain(spark, capsys):
    roots_df = find_forest_roots(
        spark.range(1, 5000).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert rows(roots_df) == [(node, 0, node) for node in range(1, 5000)]
    # Unless it is reset, the planner's size estimate grows to thousands of digits by this point.
    roots_df.explain("cost")
    assert not re.search(r"sizeInBytes=\S+E\+\d{3}", capsys.readouterr().out)


def test_labels_components_of_shuffled_path_star_and_isolated_nodes(spark):
    path = Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(70, 100)),
        (71, 99),
    ]
    labels = connected_components(range(100), edges)
    sizes = Counter(labels.values())
    nodes_df = spark.range(100).toDF("node")
    result_df = label_components(
        nodes_df, make_df(spark, "src bigint, dst bigint", edges)
    )
    assert rows(result_df) == [
        (node, label, sizes[label]) for node, label in labels.items()
    ]


def test_hub_scores_solve_pagerank_equations(spark):
    rng = Random(0)
    referrals = [
        (rng.randrange(5, 50), int(rng.paretovariate(0.6)) % 50) for _ in range(300)
    ]
    referrals += [(n, 50 + (n + 1) % 25) for n in range(49, 75)] + [(1, 2), (2, 1)]
    invalid_referrals = [(None, 1), (1, "x"), (200, 200)]
    raw_df = make_raw_df(
        spark,
        [{"co_mun_res": a, "co_mun_not": b} for a, b in referrals + invalid_referrals],
    )

    edges = [(src, dst) for src, dst in referrals if src != dst]
    codes = sorted({code for edge in edges for code in edge})
    n_nodes = len(codes)
    flow = np.zeros((n_nodes, n_nodes))
    for src, dst in edges:
        flow[codes.index(dst), codes.index(src)] += 1
    transition_matrix = np.where(
        flow.sum(0) > 0, flow / np.maximum(flow.sum(0), 1), 1 / n_nodes
    )
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix, np.full(n_nodes, 0.15 / n_nodes)
    )

    result = rows(rank_referral_hubs(raw_df))
    assert [row[:3] for row in result] == list(
        zip(codes, flow.sum(1), flow.sum(0), strict=True)
    )
    assert [row[3] for row in result] == pytest.approx(scores, rel=1e-4)


def test_hub_scores_are_empty_without_edges(spark):
    assert rank_referral_hubs(
        make_raw_df(spark, [{"co_mun_res": 1, "co_mun_not": 1}])
    ).isEmpty()


def test_finds_frequent_values_in_long_tailed_data(spark):
    values_df = spark.range(100_000, numPartitions=5).selectExpr(
        "CASE WHEN id < 1000 THEN 'just' WHEN id < 1999 THEN 'not quite'"
        " WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS value"
    )
    assert rows(find_frequent_values(values_df, "value", 0.01)) == [
        ("hot", 32_667, 100_000),
        ("just", 1000, 100_000),
    ]


def test_similar_sets_approximate_exact_jaccard_similarity(spark):
    spans = [
        (0, 40_000),
        (0, 7000),
        (20_000, 70_000),
        (68_000, 99_000),
        (-6, -3),
        (-4, 0),
    ]
    sets = {f"s{n}": set(range(*span)) for n, span in enumerate(spans)}
    # Sharing a single member is not enough to make these small sets similar.
    sets |= {f"t{n}": {5, *range(10**6 * n, 10**6 * n + 300)} for n in range(1, 30)}
    members = [(name, member) for name, values in sets.items() for member in values] + [
        ("s0", 1)
    ] * 999
    members_df = make_df(spark, "name string, member bigint", members)
    result_df = find_similar_sets(members_df, "name", "member", 0.1)

    pairs = combinations(sets, 2)
    exact_jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }
    expected = {
        pair: overlap for pair, overlap in exact_jaccard.items() if overlap >= 0.1
    }
    assert {row[:2]: row[2] for row in rows(result_df)} == pytest.approx(
        expected, abs=0.03
    )


@pytest.mark.parametrize(
    ("sets", "size", "common"), [(300, 100, 1), (200, 4000, 40), (200, 100, 15)]
)
def test_members_common_to_all_sets_generate_no_candidate_pairs(
    spark, sets, size, common
):
    member_expr = (
        f"IF(id % {size} < {common}, -(id % {size}), id % {size * (sets - 1)})"
    )
    members_df = spark.range(sets * size).selectExpr(
        f"id DIV {size} AS name", f"{member_expr} AS member"
    )
    candidates_df = find_candidate_pairs(
        group_shared_members(members_df, "name", "member", 0.1), 0.1
    )
    assert rows(candidates_df, "first", "second") == [(0, sets - 1)]


def test_stratified_sample_has_equal_inclusion_probabilities(spark):
    population_df = spark.range(20_000).selectExpr(
        "id",
        "nullif(id DIV 10, 0) AS stratum",
        "IF(id % 10 = 0, NULL, id % 10 < 4) AS kind",
    )
    sample = rows(
        stratified_sample(population_df, "id", ["stratum"], "kind", 3), "id", "weight"
    )
    assert set(Counter(key // 10 for key, _ in sample).values()) == {3}
    assert sum(weight for _, weight in sample) == pytest.approx(20_000)
    draws_by_position = Counter(key % 10 for key, _ in sample)
    assert draws_by_position == pytest.approx(dict.fromkeys(range(10), 600), abs=80)
