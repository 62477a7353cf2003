"""Select word k-mers as seeds and join each seed to its first occurrence."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, min_by, struct

from casewatch.llm.arrays import run_start_mask, flatten_struct_lists
from casewatch.llm.tables import Materialiser
from casewatch.llm.words import find_ngram_positions

SEED_SCHEMA = "seed bigint, doc_id bigint, position int, first_here boolean"


def find_minimisers(
    kmers: np.ndarray, offsets: np.ndarray, size: int, window: int
) -> np.ndarray:
    """Return positions of k-mers that are the minimum of ``window`` consecutive ones in a text."""
    starts, _ = find_ngram_positions(offsets, size + window - 1)
    if not len(starts):
        return starts
    min_positions = starts + sliding_window_view(kmers, window).argmin(axis=1)[starts]
    return min_positions[run_start_mask(min_positions)]


def build_seed_batch(
    positions: np.ndarray, kmers: np.ndarray, offsets: np.ndarray, doc_ids: pa.Array
) -> pa.RecordBatch:
    """Build a ``SEED_SCHEMA`` batch from the k-mers at ascending, batch-relative word positions."""
    keys = kmers[positions]
    rows = np.searchsorted(offsets, positions, "right") - 1
    order = np.argsort(keys, kind="stable")
    is_first_in_doc = np.empty(len(keys), bool)
    is_first_in_doc[order] = run_start_mask(keys[order], rows[order])
    return pa.record_batch(
        {
            "seed": keys.view(np.int64),
            "doc_id": doc_ids.take(rows),
            "position": positions - offsets[rows],
            "first_here": is_first_in_doc,
        }
    )


def anchors_by_document(seeds: DataFrame, materialise: Materialiser) -> DataFrame:
    """Return each ``doc_id`` with its ``anchors``: the seeds it shares with another document.

    A document has no more anchors than words, so they fit in one row. ``seeds`` is read twice.
    First occurrences are materialised before the join so that Spark can split the skewed
    partitions caused by hot seeds.
    """
    first_occurrences = materialise(
        seeds.filter("first_here")
        .groupBy("seed")
        .agg(F.min("doc_id"), min_by("position", "doc_id"), count("*"))
        .toDF("seed", "source_id", "source_position", "n_documents")
        .filter("n_documents > 1")
        .drop("n_documents")
    )
    anchors = collect_list(struct("position", "source_id", "source_position"))
    return (
        seeds.join(first_occurrences.hint("merge"), "seed")
        .groupBy("doc_id")
        .agg(anchors.alias("anchors"))
    )


class Anchors(NamedTuple):
    """The anchors of a batch from ``anchors_by_document``, as flat columns."""

    rows: np.ndarray
    positions: np.ndarray
    source_ids: np.ndarray
    source_positions: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Anchors:
        """Flatten a batch's anchors and sort them by row and position."""
        rows, fields = flatten_struct_lists(batch["anchors"])
        anchors = cls(rows, *(field.to_numpy() for field in fields))
        return anchors._take(np.lexsort((anchors.positions, rows)))

    def borrowed(self, doc_ids: pa.Array) -> Anchors:
        """Return the anchors whose source is an earlier document."""
        return self._take(self.source_ids < doc_ids.to_numpy()[self.rows])

    def thinned(self, stride: int) -> Anchors:
        """Downsample to one anchor per seed per ``stride`` words, enough for periodic text."""
        keys = (
            self.positions // stride,
            self.source_positions,
            self.source_ids,
            self.rows,
        )
        order = np.lexsort(keys)
        return self._take(order[run_start_mask(*(key[order] for key in keys))])

    def matches(self, seed_words: int) -> np.ndarray:
        """Merge overlapping or adjacent seeds on the same diagonal into matches.

        Returns rows of (row, source id, start, end, source start, source end).
        """
        diagonals = self.source_positions - self.positions
        order = np.lexsort((self.positions, diagonals, self.source_ids, self.rows))
        (rows, positions, source_ids, _), diagonals = (
            self._take(order),
            diagonals[order],
        )
        is_start = run_start_mask(rows, source_ids, diagonals) | (
            np.diff(positions, prepend=0) > seed_words
        )
        bounds = positions[is_start], positions[np.roll(is_start, -1)] + seed_words
        source_bounds = (bound + diagonals[is_start] for bound in bounds)
        return np.column_stack(
            [rows[is_start], source_ids[is_start], *bounds, *source_bounds]
        )

    def stretches(self, max_gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group anchors at most ``max_gap`` words apart into runs.

        Returns the row, first position and last position of each run.
        """
        is_start = run_start_mask(self.rows) | (
            np.diff(self.positions, prepend=0) > max_gap
        )
        return (
            self.rows[is_start],
            self.positions[is_start],
            self.positions[np.roll(is_start, -1)],
        )

    def _take(self, indexer: np.ndarray) -> Anchors:
        return Anchors(*(column[indexer] for column in self))


def merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent matches on the same diagonal, in ``Anchors.matches`` format."""
    rows, source_ids, starts, ends, source_starts, _ = matches.T
    keys = np.stack([ends, starts, source_starts - starts, source_ids, rows])
    ends, starts, diagonals, source_ids, rows = keys[:, np.lexsort(keys)]
    is_new_diagonal = run_start_mask(rows, source_ids, diagonals)
    group_offsets = np.cumsum(is_new_diagonal) << 32
    running_max_end = np.maximum.accumulate(ends + group_offsets) - group_offsets
    is_start = is_new_diagonal | (starts > np.roll(running_max_end, 1))
    bounds = starts[is_start], running_max_end[np.roll(is_start, -1)]
    source_bounds = (bound + diagonals[is_start] for bound in bounds)
    return np.column_stack(
        [rows[is_start], source_ids[is_start], *bounds, *source_bounds]
    )


def filter_supported_matches(
    matches: np.ndarray, min_words: int, max_gap: int
) -> np.ndarray:
    """Drop short, isolated matches.

    A match is kept if it spans at least ``min_words``, or if in both the document and the source
    it is within ``max_gap`` words of another match to the same source.
    """
    rows, source_ids, starts, ends, source_starts, source_ends = matches.T
    has_neighbour = np.ones(len(matches), bool)
    for start, end in ((starts, ends), (source_starts, source_ends)):
        order = np.lexsort((start, source_ids, rows))
        exceeds_gap = start[order] > np.roll(end[order], 1) + max_gap
        is_start = run_start_mask(rows[order], source_ids[order]) | exceeds_gap
        has_neighbour[order[is_start & np.roll(is_start, -1)]] = False
    return matches[has_neighbour | (ends - starts >= min_words)]
