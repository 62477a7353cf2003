"""Compare the named queries with their DuckDB equivalents and check their physical plans."""

from __future__ import annotations

import re

import pytest

from casewatch.plans.catalog import QUERIES, load_equivalent_sql
from tests.builders import RAW_FIELDS
from tests.comparison import assert_matches_sql, get_data_dir

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        QUERIES[name](spark, get_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, capsys, name):
    query = QUERIES[name]
    data_dir = get_data_dir("sf0.001")
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_equivalent_sql(query))
    result_df.explain()
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_dirty_tables(spark, dirty_folder, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, dirty_folder), dirty_folder, load_equivalent_sql(query)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_folder, name):
    result_df = QUERIES[name](spark, empty_folder)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, empty_folder, load_equivalent_sql(QUERIES[name]))
    else:
        expected_counts = {
            "surveillance_report": 1,
            "approx_column_cardinality": len(RAW_FIELDS),
        }
        assert len(result_df.collect()) == expected_counts.get(name, 0)


@pytest.mark.parametrize(
    "name",
    ["prepare_cases", "ignored_corrections", "age_sex_severity", "column_profile"],
)
def test_codegen_method_size_is_below_jit_limit(spark, configure, capsys, name):
    configure("spark.sql.adaptive.enabled", "false")
    QUERIES[name](spark, get_data_dir("sf0.001")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    "name",
    ["headline_indicators", "report_dataset", "indicator_cube", "column_profile"],
)
def test_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("ReadSchema") == 1


def test_breakdown_reuses_single_aggregation(configure, plan_of):
    configure("spark.sql.adaptive.enabled", "false")
    assert plan_of("monthly_by_state").count("ReadSchema") == 1


def test_series_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("monthly_deaths")
    assert "ReadSchema: struct<notified_on:date,outcome:string>" in plan
    assert "PushedFilters: [IsNotNull(notified_on)]" in plan


def test_cases_are_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of("prepare_cases")
    assert plan.count("hashpartitioning") == 1
    assert "partial_min" in plan
    assert "observa" not in plan


@pytest.mark.parametrize("name", ["extract_preview", "review_sample", "refresh_plan"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["data_links", "news_digest"])
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)
