"""Temperature-based sampling to mix sources at target weights.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the original
distribution and 0 weights all sources equally. The exponent is found by bisection. Each source is
then sampled in epochs until its token budget is used, with blocks reshuffled every epoch, so no
document repeats before all the others in its source have been sampled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from casewatch.functions.columns import integer_divide
from casewatch.llm.encoding import ENCODE_BATCH_BYTES, load_encoder
from casewatch.llm.tables import select_id_and_text, saved
from casewatch.llm.tasks import Columns, map_texts
from casewatch.operators.joins import lookup_join

# Each (source, epoch) is sorted in a single task, so cap the block count. Very large sources get
# larger blocks instead.
_MAX_BLOCKS = 1 << 20


def compute_document_sizes(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Return a saved table of ``doc_id``, ``source`` and ``n_tokens`` (including one EOS token)."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        _, offsets = load_encoder(tokenizer).encode(batch["text"])
        return [batch["doc_id"], batch["source"], np.diff(offsets) + 1]

    texts_df = select_id_and_text(documents, col("source").cast("string"))
    schema = "doc_id bigint, source string, n_tokens bigint"
    return saved(
        map_texts(texts_df, count_tokens, schema, slice_bytes=ENCODE_BATCH_BYTES)
    )


def plan_mixture(
    doc_sizes_df: DataFrame,
    budget_tokens: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Compute ``source_tokens``, ``exponent``, ``weight`` and token ``budget`` per ``source``.

    ``doc_sizes_df`` must have ``source`` and ``n_tokens``. A null source is treated as a separate
    source, and rows without a positive token count are excluded. The budget defaults to the total
    token count. See ``choose_exponent`` for ``target_entropy`` and ``max_epochs``. Empty input
    returns no rows.
    """
    source_totals_df = saved(
        _filter_nonempty(doc_sizes_df)
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("source_tokens"))
    )
    # Equal-sized sources have equal weights, so collect only a histogram of sizes. It stays small:
    # n tokens allow fewer than sqrt(2n) distinct sizes.
    histogram = source_totals_df.groupBy("source_tokens").count().toArrow()
    sizes, counts = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    budget = float(sizes @ counts if budget_tokens is None else budget_tokens)
    exponent = choose_exponent(sizes, counts, budget, target_entropy, max_epochs)
    weight = F.pow("source_tokens", exponent) / float(sizes**exponent @ counts)
    return source_totals_df.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("bigint"),
        }
    )


def choose_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: float,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Choose the sampling exponent in [0, 1], given ``counts[i]`` sources of ``sizes[i]`` tokens.

    Returns the largest exponent whose weights reach ``target_entropy``, expressed as a fraction of
    the entropy of uniform weights. If any source would then exceed ``max_epochs``, the exponent is
    increased until none does. A target of 1 therefore gives the most uniform mixture within the
    epoch limit.
    """
    if not 0 <= target_entropy <= 1:
        raise ValueError("target_entropy must lie between 0 and 1")
    if not len(sizes):
        return 1.0
    if not 0 <= budget <= max_epochs * (sizes @ counts):
        raise ValueError(
            f"the budget must lie between 0 and {max_epochs} times the corpus"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy < target_entropy * np.log(counts.sum()) - 1e-12

    def is_within_epoch_limit(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= max_epochs

    return max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(is_within_epoch_limit),
    )


def sample_mixture(
    doc_sizes_df: DataFrame,
    plan_df: DataFrame,
    block_tokens: int = 250_000,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to fill each source's planned token budget, with one row per sample.

    Returns ``doc_id``, ``source``, ``n_tokens``, the source's ``weight``, the zero-based ``epoch``,
    the token ``position`` in the source's stream, and ``progress``, the fraction of the budget
    used at that position. Sorting by ``progress`` interleaves the sources according to weight.

    Documents are never truncated: one is included if its midpoint falls within the budget. Ordering
    is based on hashes of the ids and ``seed``, so it is independent of partitioning, and equal
    sizes need no tie-breaker. Duplicate rows are each sampled, and other columns are ignored.
    """
    # Wrap the join key in a struct to make the join null-safe: null struct fields compare equal.
    join_key = struct("source").alias("key")
    budgets_df = plan_df.select(join_key, "source_tokens", "weight", "budget")
    n_blocks = least(ceil(col("source_tokens") / block_tokens), lit(_MAX_BLOCKS))
    doc_blocks_df = (
        lookup_join(
            _filter_nonempty(doc_sizes_df).select(join_key, "doc_id", "n_tokens"),
            budgets_df,
            ["key"],
        )
        .withColumn("lot", xxhash64("doc_id", lit(seed)))
        .withColumn("block", pmod("lot", n_blocks))
    )
    epochs = sequence(
        lit(0), integer_divide("budget", col("source_tokens")).cast("int")
    )
    block_sort_key = xxhash64("key", "epoch", "block", lit(seed))
    block_start = col("epoch") * col("source_tokens") + _sum_preceding_tokens(
        ["key", "epoch"], block_sort_key
    )
    block_epochs_df = (
        doc_blocks_df.groupBy("key", "block", "source_tokens", "budget")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("epoch", explode(epochs))
        .withColumn("start", block_start)
        .filter("start < budget")
        .select("key", "block", "epoch", "start")
    )
    return (
        doc_blocks_df.withColumn(
            "offset", _sum_preceding_tokens(["key", "block"], "lot", "n_tokens")
        )
        .join(block_epochs_df.hint("merge"), ["key", "block"])
        .withColumn("position", col("start") + col("offset"))
        .filter("2 * position + n_tokens <= 2 * budget")
        .withColumn("progress", col("position") / col("budget"))
        .select(
            "doc_id",
            "key.source",
            "n_tokens",
            "weight",
            "epoch",
            "position",
            "progress",
        )
    )


def _filter_nonempty(doc_sizes_df: DataFrame) -> DataFrame:
    return doc_sizes_df.filter(col("n_tokens") > 0)


def _sum_preceding_tokens(partition_cols: list[str], *order: Column | str) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(cumulative_window) - col("n_tokens")


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] satisfying ``predicate``, or 1 if none does.

    ``predicate`` must be monotonic: once true, it stays true as the exponent increases.
    """
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
