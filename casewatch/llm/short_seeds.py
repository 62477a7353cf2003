"""Extract short word k-mers at every position and join each to its first occurrence.

There is one k-mer per word, too many to store as individual rows. Instead, they are packed into
arrays and shuffled to shards of bounded size: first by seed, then by document for those that also
occur in an earlier document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from casewatch.llm.arrays import (
    to_list_array,
    mix64,
    pack_binary_array,
    encode_varints,
    run_start_mask,
    unpack_binary_array,
    decode_varints,
)
from casewatch.llm.tables import Materialiser
from casewatch.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_groups,
    map_groups_in_parts,
    map_texts,
)
from casewatch.llm.words import Words, find_ngram_positions, hash_windows

SHARD_TEXT_BYTES = 8 * 1024 * 1024

# Maximum occurrences of a seed that one text slice sends to the seed's shard. The surplus is sharded
# by document, with one source lookup per seed and shard, so common phrases do not cause skew.
_PACKED_REPEATS = 8

_ANCHOR = np.dtype(
    [
        ("doc_id", "i8"),
        ("source_id", "i8"),
        ("position", "i4"),
        ("source_position", "i4"),
    ]
)
_SOURCE = ("source_id", "source_position")

_PACKED_SCHEMA = (
    "shard int, is_surplus boolean, seeds binary, doc_ids binary, positions binary"
)
_RESOLVED_SCHEMA = (
    "shard int, seed bigint, anchors binary, source_id bigint, source_position int"
)
_ANCHORS_SCHEMA = "doc_id bigint, anchors array<struct<position int, source_id bigint, source_position int>>"


def find_short_anchors(
    texts: DataFrame,
    size: int,
    materialise: Materialiser,
    batch_fn: Callable[[pa.RecordBatch], Columns] = attrgetter("columns"),
    schema: str = _ANCHORS_SCHEMA,
) -> DataFrame:
    """Return the ``anchors`` per ``doc_id``: all ``size``-word k-mers seen in an earlier document.

    ``batch_fn`` converts batches of these rows to rows of ``schema`` in the worker that groups
    them. Mapping over the result instead would start a second Python worker per core, and Spark
    keeps them all alive.
    """
    (text_bytes,) = texts.select(F.sum(octet_length("text"))).first()
    n_shards = (text_bytes or 0) // SHARD_TEXT_BYTES + 1
    shard = col("shard")
    packed_seeds = map_texts(
        texts, partial(_pack_seeds, size=size, n_shards=n_shards), _PACKED_SCHEMA
    )
    resolve_fn = partial(_resolve_seed_sources, n_shards=n_shards)
    resolved = materialise(
        map_groups(packed_seeds, ["shard"], resolve_fn, _RESOLVED_SCHEMA, shard)
    )

    first_occurrences = resolved.filter("shard IS NULL").select("seed", *_SOURCE)
    surplus = (
        resolved.filter("shard IS NOT NULL")
        .drop(*_SOURCE)
        .join(first_occurrences.hint("merge"), "seed")
    )
    all_anchors = resolved.filter("seed IS NULL").unionByName(surplus).drop("seed")
    return map_groups_in_parts(
        all_anchors,
        ["shard"],
        lambda group: map(batch_fn, _group_by_document(group)),
        schema,
        shard,
    )


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map hashes to shard ids, using the narrowest dtype because NumPy sorts it fastest."""
    return (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def _assign_document_shards(doc_ids: np.ndarray, n_shards: int) -> np.ndarray:
    return _assign_shards(mix64(doc_ids.astype(np.uint64)), n_shards)


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and offsets of runs of equal values."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.append(starts, len(columns[0]))


def _pack_seeds(batch: pa.RecordBatch, size: int, n_shards: int) -> Columns:
    batch = batch.sort_by("doc_id")
    words = Words.of(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    positions, rows = find_ngram_positions(words.offsets, size)
    seeds = hash_windows(words.hashes(), size)[positions]
    order = np.argsort(seeds, kind="stable")
    is_surplus = np.zeros(len(seeds), bool)
    later = order[_PACKED_REPEATS:]
    earlier = order[:-_PACKED_REPEATS]
    is_surplus[later[seeds[later] == seeds[earlier]]] = True

    shards = _assign_shards(seeds, n_shards)
    shards[is_surplus] = _assign_document_shards(doc_ids, n_shards)[rows[is_surplus]]
    order = np.lexsort((shards, is_surplus))
    shards = shards[order]
    is_surplus = is_surplus[order]
    rows = rows[order]
    starts, offsets = _find_runs(shards, is_surplus)
    return [
        shards[starts],
        is_surplus[starts],
        pack_binary_array(seeds[order], offsets),
        pack_binary_array(doc_ids[rows], offsets),
        encode_varints(positions[order] - words.offsets[rows], offsets),
    ]


def _resolve_seed_sources(shard: pa.Table, n_shards: int) -> Columns:
    """Resolve a shard's seeds to their first occurrences.

    Returns three kinds of rows:

    - Null ``seed``: occurrences of seeds seen in an earlier document, packed per document shard.
    - Null ``shard``: the source of a seed that may have surplus occurrences.
    - Neither null: the surplus occurrences of one seed.
    """
    is_surplus = shard["is_surplus"].to_numpy()
    seeds, anchors = _unpack_occurrences(shard, ~is_surplus, repeated_only=True)
    starts, offsets = _find_runs(seeds)
    counts = np.diff(offsets)
    source_ids = np.minimum.reduceat(anchors["doc_id"], starts)
    anchors["source_id"] = np.repeat(source_ids, counts)
    is_duplicate = anchors["source_id"] < anchors["doc_id"]
    source_positions = np.where(
        is_duplicate, np.iinfo(np.int32).max, anchors["position"]
    )
    anchors["source_position"] = np.repeat(
        np.minimum.reduceat(source_positions, starts), counts
    )
    hot_starts = starts[counts >= _PACKED_REPEATS]
    first_occurrences = {"seed": seeds[hot_starts]} | {
        name: anchors[name][hot_starts] for name in _SOURCE
    }

    anchors = anchors[is_duplicate]
    doc_shards = _assign_document_shards(anchors["doc_id"], n_shards)
    order = np.argsort(doc_shards, kind="stable")
    starts, offsets = _find_runs(doc_shards[order])
    duplicates = {
        "shard": doc_shards[order[starts]],
        "anchors": pack_binary_array(anchors.take(order), offsets),
    }

    seeds, anchors = _unpack_occurrences(shard, is_surplus, repeated_only=False)
    starts, offsets = _find_runs(seeds)
    doc_shards = _assign_document_shards(anchors["doc_id"][starts], n_shards)
    surplus = {
        "shard": doc_shards,
        "seed": seeds[starts],
        "anchors": pack_binary_array(anchors, offsets),
    }
    result = pa.concat_tables(
        map(pa.table, (surplus, duplicates, first_occurrences)),
        promote_options="default",
    )
    return [column.combine_chunks() for column in result.columns]


def _unpack_occurrences(
    packed_seeds: pa.Table, mask: np.ndarray, repeated_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the rows selected by ``mask`` into sorted seeds and anchors with unresolved sources.

    Only one column is copied at a time.
    """
    seeds, _ = unpack_binary_array(packed_seeds["seeds"].filter(mask), np.int64)
    order = np.argsort(seeds)
    if repeated_only:
        is_start = run_start_mask(seeds[order])
        order = order[~(is_start & np.roll(is_start, -1))]
    seeds = seeds[order]
    anchors = np.zeros(len(order), _ANCHOR)
    anchors["position"] = decode_varints(packed_seeds["positions"].filter(mask))[order]
    anchors["doc_id"] = unpack_binary_array(
        packed_seeds["doc_ids"].filter(mask), np.int64
    )[0][order]
    return seeds, anchors


def _group_by_document(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Group anchors by document and yield batches of whole documents.

    A batch exceeds ``SLICE_BYTES`` by at most the size of its last document's anchors.
    """
    anchors, offsets = unpack_binary_array(shard["anchors"], _ANCHOR)
    fields = {"position": anchors["position"]}
    for name in _SOURCE:
        # The source is set on either the anchor or its row. The other is zero, so they can be added.
        fields[name] = anchors[name] + shard[name].fill_null(0).to_numpy().repeat(
            np.diff(offsets)
        )
    duplicate_idx = np.flatnonzero(fields["source_id"] < anchors["doc_id"])
    order = duplicate_idx[np.argsort(anchors["doc_id"][duplicate_idx])]
    doc_ids = anchors["doc_id"][order]
    starts, offsets = _find_runs(doc_ids)
    _, boundaries = _find_runs(starts * _ANCHOR.itemsize // SLICE_BYTES)
    for start, end in pairwise(boundaries):
        indices = order[offsets[start] : offsets[end]]
        structs = pa.record_batch(
            {name: values[indices] for name, values in fields.items()}
        )
        anchor_lists = to_list_array(
            structs.to_struct_array(), offsets[start : end + 1] - offsets[start]
        )
        yield pa.record_batch(
            {"doc_id": doc_ids[starts[start:end]], "anchors": anchor_lists}
        )
