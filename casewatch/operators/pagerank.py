"""Weighted PageRank via iterative joins, with a proven error bound.

A dangling node (one with no outgoing edges) distributes its score over all nodes. Both this and
teleportation are uniform, so the scores are proportional to the solution of ``x = 1 + Ax``, where
``A`` is the damped transition matrix, and no iteration needs a global sum. The maximum residual of
that equation bounds the relative error of every ``x``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode, when, zip_with

from casewatch.functions.columns import array_sum
from casewatch.operators.frames import with_totals
from casewatch.scratch import as_table, materialize

# Plain warm-up iterations remove most of the error. The remainder has few components, which each
# cycle then cancels by extrapolation. Lineage is truncated after each group of iterations.
_WARM_UP_STEPS = (9, 9)
_STEPS_PER_CYCLE = 14
_MAX_CYCLES = 100


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute a ``score`` per ``node`` from materialised ``src``, ``dst``, ``weight`` edges.

    Scores sum to 1, and each is within the relative ``tolerance`` of its exact value.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(out_weights, "src").select(
        "src", "dst", (damping * col("weight") / col("outgoing")).alias("share")
    )
    # Zero-weight self-loops retain nodes with no incoming edges in every iteration.
    nodes = edges.select(explode(array("src", "dst")).alias("src")).distinct()
    self_loops = nodes.withColumns({"dst": col("src"), "share": lit(0.0)})
    links = materialize(transitions.unionByName(self_loops))

    scores = nodes.withColumn("x0", lit(1.0))
    for n_steps in _WARM_UP_STEPS:
        for _ in range(n_steps):
            scores = _propagate_scores(links, scores, [_aggregate_contributions("x0")])
        scores = materialize(scores)
    for _ in range(_MAX_CYCLES):
        scores = as_table(
            _extrapolate(materialize(_run_iteration_cycle(links, scores)))
        )
        if scores.filter(F.abs("residual") > tolerance / (2 + tolerance)).isEmpty():
            return with_totals(scores, total=F.sum("x0")).select(
                col("src").alias("node"), (col("x0") / col("total")).alias("score")
            )
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _aggregate_contributions(score_col: str) -> Column:
    return 1 + F.sum(col("share") * col(score_col))


def _propagate_scores(
    links: DataFrame, scores: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Propagate scores along links and aggregate them by destination as ``x0``, ``x1``, etc."""
    return (
        links.join(scores.hint("shuffle_hash"), "src")
        .groupBy("dst")
        .agg(*aggregates)
        .toDF("src", *(f"x{index}" for index in range(len(aggregates))))
    )


def _run_iteration_cycle(links: DataFrame, initial_scores: DataFrame) -> DataFrame:
    """Run one cycle and return each node's score after every iteration.

    Each iteration advances all existing iterates by one step. The first iterate is preserved
    through the node's self-loop, which builds the sequence without an extra join.
    """
    first_iterate = F.max(when(col("share") == 0, col("x0")))
    next_iterates = [
        _aggregate_contributions(f"x{index}") for index in range(_STEPS_PER_CYCLE - 1)
    ]
    iterates = _propagate_scores(links, initial_scores, next_iterates[:1])
    for step in range(1, _STEPS_PER_CYCLE):
        iterates = _propagate_scores(
            links, iterates, [first_iterate, *next_iterates[:step]]
        )
    return iterates


def _extrapolate(iterates: DataFrame) -> DataFrame:
    """Combine successive iterates to minimise the residual (reduced rank extrapolation).

    This more than halves the iteration count, at the cost of one aggregation and a linear system
    of about a dozen equations.
    """
    n_deltas = _STEPS_PER_CYCLE - 1
    prev_scores = array(*iterates.columns[1:-1])
    next_scores = array(*iterates.columns[2:])
    deltas = zip_with(next_scores, prev_scores, lambda new, old: new - old)
    series_df = iterates.select(
        "src", next_scores.alias("values"), deltas.alias("changes")
    )
    inner_products = (
        series_df.select("changes", posexplode("changes").alias("i", "first"))
        .select("i", "first", posexplode("changes").alias("j", "second"))
        .groupBy("i", "j")
        .agg(F.sum(col("first") * col("second")))
    )
    gram = np.zeros((n_deltas, n_deltas))
    for i, j, product in inner_products.collect():
        gram[i, j] = product

    norms = np.sqrt(np.diag(gram)) + 1e-100
    scaled_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(n_deltas)
    solution = np.linalg.solve(scaled_gram, 1 / norms) / norms
    weights = lit((solution / solution.sum()).tolist())

    def weighted_sum(array_col: str) -> Column:
        return array_sum(
            zip_with(array_col, weights, lambda x, weight: x * weight), "double"
        )

    return series_df.select(
        "src",
        weighted_sum("values").alias("x0"),
        weighted_sum("changes").alias("residual"),
    )
