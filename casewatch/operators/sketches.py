"""Fixed-size sketches that avoid shuffling every distinct value."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    least,
    lit,
    log2,
    sequence,
    xxhash64,
)

from casewatch.operators.joins import lookup_join
from casewatch.scratch import materialize

# 2**14 registers: 16 KB at most, and a standard error of 0.8%.
_HLL_BITS = 14
_HASH_RANGE = 2**63 - 1


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(column, _HLL_BITS)


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values found in at least ``min_share`` of rows, with ``occurrences`` and ``total``.

    A frequent-items sketch over the value hashes selects candidates, and a second scan counts
    only those. The long tail is never shuffled and the counts are exact.
    """
    k = int(2 / min_share)
    value_hash = xxhash64(column)
    top_k = call_function("approx_top_k", value_hash, lit(k), lit(16 * k))
    total, candidates = df.select(count("*"), top_k["item"]).first()
    return (
        df.filter(value_hash.isin(candidates or []))
        .groupBy(column)
        .agg(count("*").alias("occurrences"), lit(total).cast("bigint").alias("total"))
        .filter(col("occurrences") >= Decimal(str(min_share)) * total)
    )


def find_similar_sets(
    df: DataFrame,
    set_col: str,
    member_col: str,
    min_overlap: float,
    sample_size: int = 4096,
) -> DataFrame:
    """Find set pairs (``first``, ``second``) with Jaccard ``overlap`` of at least ``min_overlap``.

    Similarity is estimated from the members with the smallest hashes. The larger set retains
    roughly ``sample_size`` members or more, and small sets are not downsampled. The standard
    error is at most ``0.5 / sqrt(sample_size)``.
    """
    groups = group_shared_members(df, set_col, member_col, min_overlap, sample_size)
    group_keys = groups.select("name", "level", "holders")
    group_counts = groups.select(
        col("name").alias("first"), "level", "holders", "members"
    )
    intersection_size = F.sum("members")
    return (
        find_candidate_pairs(groups, min_overlap)
        .join(group_counts, ["first", "level"])
        .join(
            group_keys.withColumnRenamed("name", "second"),
            ["second", "level", "holders"],
        )
        .groupBy("first", "second")
        .agg(
            (intersection_size / (F.max("sizes") - intersection_size)).alias("overlap")
        )
        .filter(col("overlap") >= min_overlap)
    )


def group_shared_members(
    df: DataFrame,
    set_col: str,
    member_col: str,
    min_overlap: float,
    sample_size: int = 4096,
) -> DataFrame:
    """Sample each set and group its shared members by the sets that contain them (``holders``).

    The sample at ``level`` n keeps one in 2**n hashes. Each set appears at its ``own`` level and
    at every coarser level where a larger set could still be similar. ``size`` is the total sample
    size, and ``reach`` is the cumulative sum of ``members``, starting from the groups shared by
    the most sets.
    """
    hashed = df.select(set_col, xxhash64(member_col).bitwiseAND(_HASH_RANGE)).toDF(
        "name", "token"
    )
    size_ratio = greatest(approx_count_distinct("token") / sample_size, lit(1))
    levels = materialize(
        hashed.groupBy("name").agg(floor(log2(size_ratio)).alias("own_level"))
    )

    def is_sampled_at(level: str) -> Column:
        return expr(f"token <= shiftright({_HASH_RANGE}, int({level}))")

    sampled = lookup_join(hashed, levels, ["name"]).filter(is_sampled_at("own_level"))
    tokens = materialize(sampled.distinct())
    token_stats = tokens.groupBy("token").agg(
        count("*").alias("sets"), bit_xor(xxhash64("name")).alias("holders")
    )
    extra_levels = math.ceil(-math.log2(min_overlap)) + 1
    window = Window.partitionBy("name", "level")
    return materialize(
        tokens.join(materialize(token_stats).hint("merge"), "token")
        .withColumn(
            "level", explode(sequence("own_level", col("own_level") + extra_levels))
        )
        .filter(is_sampled_at("level"))
        .groupBy("name", "level", expr("level = own_level AS own"), "sets", "holders")
        .agg(count("*").alias("members"))
        .withColumn("size", F.sum("members").over(window))
        .withColumn(
            "reach", F.sum("members").over(window.orderBy(desc("sets"), "holders"))
        )
        .filter(col("own") | (col("size") >= min_overlap * sample_size / 2))
        .filter("sets > 1")
    )


def find_candidate_pairs(groups: DataFrame, min_overlap: float) -> DataFrame:
    """Return candidate pairs of similar sets with their ``level`` and combined ``sizes``.

    Applies prefix filtering to the output of ``group_shared_members``. The intersection size of
    two sets is bounded by the ``reach`` of their rarest shared group, so only groups whose
    ``reach`` can satisfy ``min_overlap`` are joined. A few members common to every set therefore
    generate no pairs. The smaller set of a pair must share a larger fraction of its members.
    """
    min_share = min_overlap / (1 + min_overlap) - 1e-9

    def filter_prefix(threshold: float, alias: str) -> DataFrame:
        return groups.filter(col("reach") >= threshold * col("size")).alias(alias)

    combined_size = col("small.size") + col("large.size")
    return (
        filter_prefix(2 * min_share, "small")
        .join(filter_prefix(min_overlap - 1e-9, "large"), ["level", "holders"])
        .filter(
            "(small.size, small.name) < (large.size, large.name) AND (small.own OR large.own)"
        )
        .filter(least("small.reach", "large.reach") >= min_share * combined_size)
        .select(
            least("small.name", "large.name").alias("first"),
            greatest("small.name", "large.name").alias("second"),
            "level",
            combined_size.alias("sizes"),
        )
        .distinct()
    )
