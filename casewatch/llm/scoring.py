"""Score texts with an n-gram language model smoothed by deleted interpolation.

A token's probability is a weighted mean of a uniform term and the maximum-likelihood estimates
of all orders. The weights depend on a *bucket*: the longest context seen in training, and that
context's count rounded down to a power of two. To fit the weights, a subset of the training texts
is held out ("deleted") from the counts, and expectation-maximisation (EM) maximises the likelihood
of that subset. Scoring then uses the counts from all training texts.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, when, xxhash64

from casewatch.functions.columns import zero_if_null, sum_if
from casewatch.llm.arrays import sum_segments
from casewatch.llm.ngram_counts import (
    Block,
    Role,
    count_ngrams,
    get_counts_per_token,
    map_blocks,
    build_token_blocks,
)
from casewatch.llm.tables import select_id_and_text, saved, staging
from casewatch.llm.tasks import Columns, map_groups

_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
_COUNT_CLASSES = 64
# Held-out tokens are counted by estimate, quantised to quarter bits to bound the histogram size.
_LEVELS_PER_BIT, _LEVEL_BITS = 4, 8
_NEVER = (1 << _LEVEL_BITS) - 1
_MAX_ORDER = 6


class Totals(NamedTuple):
    """Size of the corpus subset used to compute n-gram counts."""

    texts: int
    tokens: int
    blocks: int


class ScoredCorpus(NamedTuple):
    """Document scores and fitted interpolation weights.

    ``weights[orders seen, count class]`` holds the uniform weight, then one per n-gram order.
    """

    scores: DataFrame
    weights: np.ndarray


def score_texts(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    n_folds: int = 10,
    block_bytes: int = 5 * 1024 * 1024,
    shard_tokens: int = 1_500_000,
    cohort_blocks: int = 16_384,
) -> ScoredCorpus:
    """Train on all rows where ``is_training`` is true, then score every row.

    The scores contain ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, the log10 probabilities ``base_score`` (add-one unigrams) and
    ``score`` (the model), and the model's ``perplexity``. Counts are not pruned and texts are not
    truncated.

    A null or empty text consists of only the end token. A null ``is_training`` is treated as false.
    With no training rows, both scores are 0. Duplicate rows are each counted and scored, identical
    texts get the same score, other columns are ignored, and empty input returns no rows.
    ``block_bytes``, ``shard_tokens`` and ``cohort_blocks`` bound task memory and do not affect the
    result.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {_MAX_ORDER}")
    is_deleted = pmod(xxhash64("doc_id"), lit(n_folds)) == 0
    training_role = when(is_deleted, int(Role.DELETED)).otherwise(int(Role.RETAINED))
    role = when(is_training, training_role).otherwise(int(Role.SCORED_ONLY))
    texts = select_id_and_text(documents, role.alias("role"))
    with staging() as materialise:
        blocks = materialise(build_token_blocks(texts, block_bytes))
        retained, training, overall = _compute_totals(blocks)
        n_cohorts = overall.blocks // cohort_blocks + 1
        n_shards = overall.tokens // (n_cohorts * shard_tokens) + 1
        # The highest order has the largest shuffle, so run it first, while storage use is lowest.
        counts = [
            materialise(count_ngrams(blocks, n, n_shards, n_cohorts))
            for n in range(order, 0, -1)
        ]
        (n_types,) = counts[-1].select(zero_if_null(F.sum("n_types"))).first()
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), counts, blocks
        )

        deleted = rows.filter(f"role = {Role.DELETED} OR length(retained_counts) > 0")
        weights = _learn_weights(deleted.drop("counts"), order, retained, n_types)
        score_fn = partial(
            _score_block, weights=weights, training=training, n_types=n_types
        )
        scores = saved(
            map_blocks(rows.drop("retained_counts"), score_fn, _SCORE_SCHEMA)
        )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return ScoredCorpus(scores.withColumn("perplexity", perplexity), weights)


def fit_mixture_weights(estimates: np.ndarray, tallies: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM, with ``tallies`` as the frequency of each row of ``estimates``.

    Each component gets a pseudocount of 0.5 so that no weight becomes zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(1000):
        expected_counts = (
            weights * ((tallies / (estimates @ weights)) @ estimates) + 0.5
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    return weights


def _compute_totals(blocks: DataFrame) -> list[Totals]:
    """Return totals for the retained texts, the training texts and all texts, in that order."""
    sizes = col("n_texts"), col("n_tokens"), lit(1)
    sums = [
        array(*(sum_if(col("role") <= int(max_role), n) for n in sizes))
        for max_role in Role
    ]
    return [Totals(*values) for values in blocks.select(*sums).first()]


def _learn_weights(
    deleted: DataFrame, order: int, retained: Totals, n_types: int
) -> np.ndarray:
    """Fit interpolation weights for each bucket.

    A bucket with no held-out tokens falls back to the nearest one with the same context length.
    """
    count_fn = partial(_count_estimates, order=order, retained=retained)
    histogram = (
        map_blocks(deleted, count_fn, "bucket bigint, levels bigint, tokens bigint")
        .groupBy("bucket", "levels")
        .agg(F.sum("tokens").alias("tokens"))
    )
    fit_fn = partial(_fit_bucket, n_types=n_types)
    bucket_weights = map_groups(
        histogram, ["bucket"], fit_fn, "bucket int, weights array<double>"
    )
    fitted = dict(bucket_weights.collect())
    weights = np.zeros((order + 1, _COUNT_CLASSES, order + 1))
    for bucket, row in enumerate(weights.reshape(-1, order + 1)):
        n_seen = bucket // _COUNT_CLASSES
        candidates = [
            (abs(b - bucket), b) for b in fitted if b // _COUNT_CLASSES == n_seen
        ]
        row[: n_seen + 1] = (
            fitted[min(candidates)[1]] if candidates else 1 / (n_seen + 1)
        )
    return weights


def _compute_ngram_estimates(
    block: Block, counts: list[np.ndarray], totals: Totals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    A context is the (n-1)-gram ending at the previous token, so its count is already available.
    """
    context_counts = np.full(len(counts[0]), totals.tokens)
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = []
    for n_seen, count in enumerate(counts, 1):
        seen = context_counts > 0
        buckets[seen] = n_seen * _COUNT_CLASSES + np.frexp(context_counts[seen])[1] - 1
        estimates.append(count / np.maximum(context_counts, 1))
        context_counts = block.previous(count, totals.texts)
    return buckets, estimates


def _count_estimates(rows: pa.Table, order: int, retained: Totals) -> Columns:
    keys, estimates = _compute_ngram_estimates(
        *get_counts_per_token(rows, order, "retained_counts"), retained
    )
    for estimate in reversed(estimates):
        levels = np.full(len(estimate), _NEVER)
        levels[estimate > 0] = np.rint(
            -_LEVELS_PER_BIT * np.log2(estimate[estimate > 0])
        )
        keys = keys << _LEVEL_BITS | levels
    keys, token_counts = np.unique(keys, return_counts=True)
    return [*np.divmod(keys, 1 << _LEVEL_BITS * order), token_counts]


def _fit_bucket(tallies: pa.Table, n_types: int) -> Columns:
    tallies = tallies.sort_by("levels")
    bucket = tallies["bucket"][0].as_py()
    shifts = _LEVEL_BITS * np.arange(bucket // _COUNT_CLASSES)
    levels = tallies["levels"].to_numpy()[:, None] >> shifts & _NEVER
    estimates = np.exp2(-levels / _LEVELS_PER_BIT) * (levels != _NEVER)
    with_uniform = np.insert(estimates, 0, 1 / (n_types + 1), axis=1)
    return [[bucket], [fit_mixture_weights(with_uniform, tallies["tokens"].to_numpy())]]


def _score_block(
    rows: pa.Table, weights: np.ndarray, training: Totals, n_types: int
) -> Columns:
    block, counts = get_counts_per_token(rows, len(weights) - 1, "counts")
    buckets, estimates = _compute_ngram_estimates(block, counts, training)
    component_weights = weights.reshape(-1, len(weights)).T
    probs = sum(
        w[buckets] * p
        for w, p in zip(component_weights, [1 / (n_types + 1), *estimates])
    )
    add_one_probs = (counts[0] + 1) / (training.tokens + n_types + 1)
    return [
        block.doc_ids,
        np.full(len(block.doc_ids), block.role == Role.SCORED_ONLY),
        np.diff(block.offsets),
        sum_segments(counts[0] > 0, block.offsets),
        np.full(len(block.doc_ids), training.tokens),
        sum_segments(np.log10(add_one_probs), block.offsets, np.float64),
        sum_segments(np.log10(probs), block.offsets, np.float64),
    ]
