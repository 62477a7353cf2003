"""Jaccard similarity self-join over word n-gram sets, using MinHash LSH banding.

1. Documents with the same n-gram set are deduplicated to one representative with a copy count.
2. Representatives are shuffled by band hash. Those that share an LSH bucket become candidates.
3. Each candidate is assigned to the *group* of the minimum id in any of its buckets, and large
   groups are split into *blocks*. A candidate is replicated to the blocks of every group it shares
   a bucket with, so each pair lands in exactly one *tile* (block pair), however many bands match.
4. Each tile compares the full n-gram sets and emits link counts and local components, not pairs.

Skewed groups have two common causes, and each has an exact optimisation. Texts that only share
boilerplate have too many unique n-grams to reach the threshold and are pruned. Near-duplicates of
one text are handled with the triangle inequality: all sets within half the maximum Jaccard
distance of their consensus set are linked. Links in this *core* are counted without comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from casewatch.functions.columns import zero_if_null
from casewatch.llm.arrays import (
    to_list_array,
    mix64,
    pack_binary_array,
    sum_segments,
    unlisted,
)
from casewatch.llm.minhash import Banding, build_ngram_sets, compute_intersection_sizes
from casewatch.llm.tables import (
    Materialiser,
    select_id_and_text,
    deduplicate_by_id,
    saved,
    staging,
)
from casewatch.llm.tasks import Columns, map_groups, map_texts
from casewatch.operators.graph import connected_components
from casewatch.operators.joins import lookup_join, prepare_skew_join

_TILE_KEYS = ("first_group", "first_part", "second_group", "second_part")
_SIGNATURE_SCHEMA = "doc_id bigint, fingerprint binary, bands array<bigint>"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings.

    ``recall`` is the minimum probability of finding a link. Block sizes only affect performance.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_rows: int = 1024
    block_ngrams: int = 500_000

    @property
    def least_share(self) -> Fraction:
        """The threshold as a fraction, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class _PreparedJoin(NamedTuple):
    signed: DataFrame
    representatives: DataFrame
    placed: DataFrame
    tiles: DataFrame


def compute_similarity_classes(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their similarity is at or above the threshold, including exact
    duplicates. A class is a connected component, identified by its minimum ``doc_id``. Words are
    matched exactly and texts are not truncated. A text shorter than an n-gram counts as one
    n-gram, and a null or wordless text forms a singleton class. Rows are deduplicated by id, null
    ids are dropped, other columns are ignored, and empty input returns no rows.
    """
    with staging() as materialise:
        signatures, representatives, assignments, tiles = _prepare_join(
            documents, settings, materialise, count_cores=True
        )
        process_tile = partial(_summarise_tile, least_share=settings.least_share)
        tile_links = map_groups(
            tiles, _TILE_KEYS, process_tile, "id bigint, root bigint, links bigint"
        )
        core_links = assignments.filter("core").select(
            "id", "group", col("members") - col("copies")
        )
        all_links = materialise(tile_links.union(core_links))
        classes = connected_components(
            all_links.select("id", "root").toDF("src", "dst")
        )
        link_counts = all_links.groupBy("id").agg(F.sum("links").alias("links"))
        linked_sets = (
            representatives.join(link_counts.hint("merge"), "id", "left")
            .join(classes.toDF("id", "class_id").hint("merge"), "id", "left")
            .filter("copies > 1 OR links > 0")
        )
        return saved(
            signatures.join(linked_sets.hint("merge"), "fingerprint", "left").select(
                "doc_id",
                coalesce("class_id", "id", "doc_id").alias("class_id"),
                (zero_if_null(col("copies") - 1) + zero_if_null("links")).alias(
                    "n_links"
                ),
            )
        )


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Find linked pairs, handling edge cases as ``compute_similarity_classes`` does.

    Returns the pairs of representatives (``left_id`` < ``right_id``, ``similarity``) and a mapping
    from each ``doc_id`` to its ``representative``. A large class can produce very many pairs.
    """
    with staging() as materialise:
        signatures, representatives, _, tiles = _prepare_join(
            documents, settings, materialise, count_cores=False
        )
        process_tile = partial(_list_tile_pairs, least_share=settings.least_share)
        pairs = map_groups(
            tiles,
            _TILE_KEYS,
            process_tile,
            "left_id bigint, right_id bigint, similarity double",
        )
        members = signatures.join(
            representatives.hint("merge"), "fingerprint", "left"
        ).select("doc_id", coalesce("id", "doc_id").alias("representative"))
        return saved(pairs), saved(members)


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per similarity class: the lowest ``doc_id``, with all its columns."""
    documents = deduplicate_by_id(documents)
    canonical_ids = (
        compute_similarity_classes(documents, settings)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    return documents.join(canonical_ids.hint("merge"), "doc_id", "left_semi")


def _prepare_join(
    documents: DataFrame,
    settings: JoinSettings,
    materialise: Materialiser,
    count_cores: bool,
) -> _PreparedJoin:
    banding = Banding.for_recall(
        settings.threshold, settings.recall, settings.max_hashes
    )
    texts = select_id_and_text(deduplicate_by_id(documents))
    compute_signatures = partial(
        _compute_signatures, size=settings.ngram_words, banding=banding
    )
    signatures = materialise(map_texts(texts, compute_signatures, _SIGNATURE_SCHEMA))
    representatives = materialise(
        signatures.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("doc_id"), count("*"), F.first("bands"))
        .toDF("fingerprint", "id", "copies", "bands")
    )
    candidates = materialise(
        _add_ngrams(_find_candidates(representatives), texts, settings)
    )
    has_oversized_groups = not _find_oversized_groups(candidates, settings).isEmpty()
    if has_oversized_groups:
        candidates = materialise(
            _prune_isolated_candidates(candidates, settings.least_share)
        )
    with_core_flag = candidates.withColumn("core", lit(False))
    if has_oversized_groups and count_cores:
        with_core_flag = _mark_cores(candidates, settings, materialise)
    assignments = materialise(_assign_blocks(with_core_flag, settings))
    candidate_ngrams = candidates.select("id", "copies", "ngrams").hint("merge")
    return _PreparedJoin(
        signatures,
        representatives,
        assignments,
        _assign_tiles(assignments).join(candidate_ngrams, "id"),
    )


def _find_candidates(representatives: DataFrame) -> DataFrame:
    """Return sets that share a bucket, with those ``buckets`` and their minimum id, ``anchor``."""
    entries = representatives.select("id", "copies", explode("bands").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("id").alias("least"), count("*").alias("size")
    )
    shared_buckets = bucket_stats.filter("size > 1").drop("size")
    return (
        entries.join(prepare_skew_join(shared_buckets, "bucket"), "bucket")
        .groupBy("id", "copies")
        .agg(F.min("least").alias("anchor"), collect_list("bucket").alias("buckets"))
    )


def _add_ngrams(
    candidates: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    def compute_ngrams(batch: pa.RecordBatch) -> Columns:
        values, offsets = build_ngram_sets(batch["text"], settings.ngram_words)
        return [
            *batch.columns[:-1],
            np.diff(offsets),
            to_list_array(values.view(np.int64), offsets),
        ]

    return map_texts(
        candidates.hint("merge").join(texts.toDF("id", "text"), "id"),
        compute_ngrams,
        "id long, copies long, anchor long, buckets array<long>, n_ngrams long, ngrams array<long>",
    )


def _find_oversized_groups(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    return (
        candidates.groupBy("anchor").agg(_partition_count(settings)).filter("parts > 1")
    )


def _prune_isolated_candidates(
    candidates: DataFrame, least_share: Fraction
) -> DataFrame:
    """Drop candidates that share too few n-grams with other candidates to reach the threshold."""
    unshared_counts = (
        candidates.select("id", explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .agg(F.min("id").alias("id"), count("*").alias("sets"))
        .filter("sets = 1")
        .groupBy("id")
        .agg(count("*").alias("unshared"))
    )
    size = col("n_ngrams")
    can_match = (
        size - zero_if_null("unshared")
    ) * least_share.denominator >= size * least_share.numerator
    return (
        candidates.join(unshared_counts.hint("merge"), "id", "left")
        .filter(can_match)
        .drop("unshared")
    )


def _mark_cores(
    candidates: DataFrame, settings: JoinSettings, materialise: Materialiser
) -> DataFrame:
    """Flag the ``core`` members of groups that span multiple blocks.

    The distance bound holds for any centre, so one block's consensus set is used for the whole
    group. It is replicated to every block to spread a skewed group across many tasks.
    """
    oversized_groups = materialise(_find_oversized_groups(candidates, settings))
    members = lookup_join(candidates, oversized_groups, ["anchor"], "left").withColumn(
        "part", _hash_partition_id()
    )
    first_blocks = members.filter("part = 0").select("anchor", "parts", "ngrams")
    schema = "anchor bigint, parts bigint, centre array<bigint>"
    centres = materialise(
        map_groups(first_blocks, ["anchor"], _compute_consensus_ngrams, schema)
    )
    partition_ids = explode(sequence(lit(0).cast("bigint"), col("parts") - 1)).alias(
        "part"
    )
    block_centres = centres.select("anchor", partition_ids, "centre")
    intersection_size = array_size(array_intersect("ngrams", "centre")).cast("bigint")
    union_size = col("n_ngrams") + array_size("centre") - col("shared")
    core_threshold = (1 + settings.least_share) / 2
    is_core = (
        col("shared") * core_threshold.denominator
        >= union_size * core_threshold.numerator
    )
    return materialise(
        members.join(block_centres.hint("merge"), ["anchor", "part"], "left")
        .withColumn("shared", intersection_size)
        .withColumn("core", coalesce(is_core, lit(False)))
        .drop("ngrams", "centre", "shared", "parts", "part")
    )


def _assign_blocks(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each candidate a ``group`` and ``part``. Each core forms a separate group."""
    groups = candidates.groupBy("anchor", "core").agg(
        F.min("id").alias("group"),
        F.sum("copies").alias("members"),
        _partition_count(settings),
    )
    return candidates.join(
        prepare_skew_join(groups, "anchor"), ["anchor", "core"]
    ).select(
        "id",
        "copies",
        "buckets",
        "core",
        "group",
        "members",
        "parts",
        _hash_partition_id().alias("part"),
    )


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Assign each candidate to its tiles and flag which side of each tile it is on."""
    entries = assignments.withColumn("bucket", explode("buckets"))
    bucket_groups = (
        entries.select("bucket", "group", "parts")
        .distinct()
        .toDF("bucket", "host", "blocks")
    )
    own_block = struct("group", "part")
    other_block = struct(col("host").alias("group"), "other.part")
    first = least(own_block, other_block)
    second = greatest(own_block, other_block)
    partition_ids = sequence(lit(0).cast("bigint"), col("blocks") - 1)
    tile_keys = first.group, first.part, second.group, second.part
    return (
        entries.join(bucket_groups.hint("merge"), "bucket")
        .filter("host != group OR NOT core")
        .select("id", "group", "part", "host", "blocks")
        .distinct()
        .withColumn("other", explode(arrays_zip(partition_ids.alias("part"))))
        .select("id", own_block == first, own_block == second, *tile_keys)
        .toDF("id", "is_left", "is_right", *_TILE_KEYS)
    )


def _partition_count(settings: JoinSettings) -> Column:
    """Return an aggregate expression for the number of blocks a group needs."""
    block_counts = (
        count("*") / settings.block_rows,
        F.sum("n_ngrams") / settings.block_ngrams,
    )
    return ceil(greatest(*block_counts)).alias("parts")


def _hash_partition_id() -> Column:
    return pmod(xxhash64("id"), "parts")


def _compute_signatures(batch: pa.RecordBatch, size: int, banding: Banding) -> Columns:
    """Compute each n-gram set's 128-bit fingerprint and band hashes, or nulls for an empty set."""
    values, offsets = build_ngram_sets(batch["text"], size)
    is_empty, offsets = np.diff(offsets) == 0, np.unique(offsets)
    hash_halves = np.column_stack(
        [sum_segments(v, offsets, np.uint64) for v in (values, mix64(values))]
    )
    row_offsets = np.arange(len(offsets))
    fingerprints = pack_binary_array(hash_halves.ravel(), 2 * row_offsets)
    bands = to_list_array(
        banding.buckets((values, offsets)).ravel(), banding.bands * row_offsets
    )
    indices = pa.array(np.cumsum(~is_empty) - 1, mask=is_empty)
    return [batch["doc_id"], fingerprints.take(indices), bands.take(indices)]


def _compute_consensus_ngrams(voters: pa.Table) -> Columns:
    ngrams, counts = np.unique(unlisted(voters["ngrams"])[0], return_counts=True)
    anchor, parts = (voters[name][0].as_py() for name in ("anchor", "parts"))
    return [[anchor], [parts], [ngrams[2 * counts > len(voters)]]]


def _find_links(
    tile: pa.Table, least_share: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices and the similarity of each linked pair in a tile."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    left_sets, right_sets = (
        unlisted(tile["ngrams"].take(rows)) for rows in (left, right)
    )
    intersection_sizes = compute_intersection_sizes(left_sets, right_sets)
    union_sizes = (
        np.diff(left_sets[1])[:, None] + np.diff(right_sets[1]) - intersection_sizes
    )
    is_linked = (
        intersection_sizes * least_share.denominator
        >= union_sizes * least_share.numerator
    )
    i, j = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(left, right) else is_linked
    )
    return left[i], right[j], intersection_sizes[i, j] / union_sizes[i, j]


def _list_tile_pairs(tile: pa.Table, least_share: Fraction) -> Columns:
    ids, (left, right, similarity) = tile["id"].to_numpy(), _find_links(
        tile, least_share
    )
    return [
        np.minimum(ids[left], ids[right]),
        np.maximum(ids[left], ids[right]),
        similarity,
    ]


def _summarise_tile(tile: pa.Table, least_share: Fraction) -> Columns:
    """Return each linked set's id, minimum component id and link count within the tile."""
    tile = tile.sort_by("id")
    left, right, _ = _find_links(tile, least_share)
    rows = np.concatenate([left, right])
    neighbours = np.concatenate([right, left])
    link_counts, roots = np.zeros(len(tile), np.int64), np.arange(len(tile))
    np.add.at(link_counts, rows, tile["copies"].to_numpy()[neighbours])
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, rows, roots[neighbours])
        roots = roots[roots]
    ids = tile["id"].to_numpy()
    return [column[link_counts > 0] for column in (ids, ids[roots], link_counts)]
