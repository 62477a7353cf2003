"""Run ad hoc Spark SQL queries against the case table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

VIEW_NAME = "cases"


def query_cases(
    cases: DataFrame, sql: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query against the ``cases`` view, binding ``args`` to its ``:name`` parameters.

    The SQL is first validated with ``DESCRIBE QUERY``, which does not execute it and fails for any
    statement that is not read-only.
    """
    spark, args = cases.sparkSession, dict(args or {})
    cases.createOrReplaceTempView(VIEW_NAME)
    spark.sql(f"DESCRIBE QUERY\n{sql}", args)
    return spark.sql(sql, args)


def run_count_queries(cases: DataFrame, queries: Mapping[str, str]) -> DataFrame:
    """Return a ``question`` and ``answer`` row per named query. Each must return a single count."""
    results = (
        query_cases(cases, sql).select(lit(name), "*").toDF("question", "answer")
        for name, sql in queries.items()
    )
    return reduce(DataFrame.unionByName, results)
