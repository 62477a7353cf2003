"""Pack documents into training sequences using large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired by
greedy matching. Smaller pieces are then placed, longest first, in the smallest gap that fits.

Pieces of equal length are interchangeable, so the plan is built from the length histogram, which
has at most ``capacity`` entries regardless of corpus size. Each piece is assigned a slot by its
rank among pieces of the same length. The packing is global and independent of partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from casewatch.functions.columns import quoted, integer_divide
from casewatch.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    pack_binary_array,
    concat_ranges,
)
from casewatch.llm.encoding import ENCODE_BATCH_BYTES, load_encoder
from casewatch.llm.tables import select_id_and_text, saved
from casewatch.llm.tasks import Columns, map_texts

CAPACITY = 1024

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "n_sequences",
    "first_sequence",
    "offset",
)


@dataclass(frozen=True, order=True)
class Layout:
    """A packing pattern shared by ``count`` sequences, as runs of (piece length, piece count)."""

    gap: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def adding(self, length: int, n_pieces: int, count: int) -> Layout:
        """Return a layout for ``count`` sequences with ``n_pieces`` of ``length`` appended."""
        return Layout(
            self.gap - length * n_pieces, (*self.runs, (length, n_pieces)), count
        )


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Only a
    document's first piece can be shorter than ``capacity``. A null or empty text yields one piece
    containing just the end id, and long texts are never truncated. Duplicate rows are split
    independently, other columns are ignored, and empty input returns no rows.
    """
    split_batch = partial(
        _tokenize_and_split, path=tokenizer_path, end_id=end_id, capacity=capacity
    )
    return map_texts(
        select_id_and_text(documents),
        split_batch,
        _PIECE_SCHEMA,
        slice_bytes=ENCODE_BATCH_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, rows_per_group: int = 256
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``, packing pieces contiguously.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns pass
    through. The n pieces of each length are ranked by a hash of id and piece, in salted groups of
    about ``max(rows_per_group, sqrt(n))`` rows. This keeps both the size and the number of groups
    small even when lengths are skewed. Duplicate rows each get their own slot.
    """
    passthrough_columns = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    row = struct(*map(quoted, passthrough_columns)).alias("row")
    materialised = saved(
        pieces.select("length", xxhash64("doc_id", "piece").alias("lot"), row)
    )
    length_counts = materialised.groupBy("length").count()
    histogram = dict(length_counts.limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")

    counts = (histogram.get(length, 0) for length in range(capacity + 1))
    n_groups = [min(count // rows_per_group, isqrt(count)) + 1 for count in counts]
    groups_by_length = expr(f"array({', '.join(map(str, n_groups))})")
    salted = materialised.withColumn(
        "group", pmod("lot", get(groups_by_length, "length"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = (
        salted.groupBy("length", "group").count().withColumn("shift", preceding_count)
    )
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "group").orderBy("lot")) - 1
    )
    ranked = (
        salted.withColumn("place", rank_in_group)
        .join(group_offsets.hint("merge"), ["length", "group"])
        .select("row", "length", (col("shift") + col("place")).alias("rank"))
    )

    slot_rows = np.array(
        list(_iter_slots(plan_layouts(histogram, capacity))), np.int64
    ).reshape(-1, 6)
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slot_rows.T), _SLOT_COLUMNS)
    )
    # Assign ranks round-robin to spread duplicates of a document across sequences.
    relative_rank = col("rank") - col("first_rank")
    n_sequences = col("n_sequences")
    return (
        ranked.join(broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(
            "row.*",
            (col("first_sequence") + relative_rank % n_sequences).alias("sequence_id"),
            (
                col("offset")
                + integer_divide(relative_rank, n_sequences) * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan sequence layouts from a histogram of piece lengths.

    Each length adds at most four layouts, so there are never more than ``4 * capacity``.
    """
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    layouts = sorted(_pair_large_pieces(large_counts, capacity))
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        _place_best_fit(layouts, length, histogram[length], capacity)
    return layouts


def _pair_large_pieces(histogram: Mapping[int, int], capacity: int) -> Iterator[Layout]:
    """Greedily pair the longest piece with the longest that fits, giving a maximum matching."""
    remaining = +Counter(histogram)
    while remaining:
        longest = max(remaining)
        candidates = (
            n
            for n in remaining
            if longest + n <= capacity and remaining[n] > (n == longest)
        )
        selected = Counter([longest, *sorted(candidates)[-1:]])
        count = min(
            remaining[length] // n_pieces for length, n_pieces in selected.items()
        )
        yield Layout(
            capacity - sum(selected.elements()), tuple(selected.items()), count
        )
        remaining -= {length: n_pieces * count for length, n_pieces in selected.items()}


def _place_best_fit(
    layouts: list[Layout], length: int, remaining: int, capacity: int
) -> None:
    """Add pieces of one length to ``layouts`` in place, keeping the list sorted by gap.

    The best-fit gap remains the best fit as it shrinks, so it is filled with as many pieces as fit.
    """
    while remaining:
        best_index = bisect_left(layouts, length, key=lambda layout: layout.gap)
        best_fit = (
            layouts.pop(best_index)
            if best_index < len(layouts)
            else Layout(capacity, (), remaining)
        )
        n_pieces = min(best_fit.gap // length, remaining)
        count = min(best_fit.count, remaining // n_pieces)
        insort(layouts, best_fit.adding(length, n_pieces, count))
        if best_fit.runs and count < best_fit.count:
            insort(layouts, Layout(best_fit.gap, best_fit.runs, best_fit.count - count))
        remaining -= n_pieces * count


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` rows mapping each length's rank ranges to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += n_pieces * layout.count
            yield length, first_rank, next_rank[
                length
            ], layout.count, first_sequence, offset
            offset += length * n_pieces
        first_sequence += layout.count


def _tokenize_and_split(
    batch: pa.RecordBatch, path: str, end_id: int, capacity: int
) -> Columns:
    ids, offsets = load_encoder(path).encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    sizes = np.diff(offsets) + 1
    n_pieces = -(-sizes // capacity)
    rows = offsets_to_segment_ids(sizes_to_offsets(n_pieces))
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = sizes[rows] - capacity * (n_pieces[rows] - 1 - piece_index)
    length = np.minimum(end, capacity)
    packed_ids = pack_binary_array(
        ids.astype("<u4", copy=False), sizes_to_offsets(length)
    )
    return [batch["doc_id"].take(rows), piece_index, end - length, length, packed_ids]
