"""Word n-gram sets, MinHash LSH banding, and exact intersection sizes between blocks of sets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from casewatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    sum_segments,
)
from casewatch.llm.words import Words, hash_windows

Sets = tuple[np.ndarray, np.ndarray]

_MAX_CHUNK_CELLS = 1 << 21
# Counting one pair costs about as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 256


@dataclass(frozen=True)
class Banding:
    """LSH banding: sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding within ``max_hashes`` meeting the recall target.

        Recall is evaluated for pairs whose similarity equals ``threshold``.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity matches in any band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, sets: Sets) -> np.ndarray:
        """Return one bucket hash per set and band. All sets must be non-empty."""
        values, offsets = sets
        hashes32 = (values >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(hashes32)
        coefficients = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), (len(offsets) - 1, 1))
        for hash_index, (multiplier, increment) in enumerate(
            coefficients.view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(hashes32, multiplier | np.uint32(1), out=permuted)
            permuted += increment
            band = buckets[:, hash_index // self.rows]
            band[:] = mix64(
                band * GOLDEN_GAMMA + np.minimum.reduceat(permuted, offsets[:-1])
            )
        return buckets.view(np.int64)


def build_ngram_sets(texts: pa.Array, size: int) -> Sets:
    """Return the sorted, distinct n-gram hashes of each text.

    A text with at least one word but fewer than ``size`` produces a single n-gram.
    """
    words = Words.of(texts)
    counts = words.counts
    padded_offsets = sizes_to_offsets(np.maximum(counts, size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    n_ngrams = np.maximum(counts - size + 1, counts > 0)
    values = hash_windows(padded, size)[concat_ranges(padded_offsets[:-1], n_ngrams)]
    offsets = sizes_to_offsets(n_ngrams)
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    distinct_mask = run_start_mask(values, offsets_to_segment_ids(offsets))
    return values[distinct_mask], sizes_to_offsets(sum_segments(distinct_mask, offsets))


def compute_intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Return the intersection size of every left set with every right set.

    N-grams shared by many pairs are counted by matrix multiplication, and the rest pair by pair.
    """
    shape = (len(left[1]) - 1, len(right[1]) - 1)
    vocabulary, ngram_ids = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    (left_rows, left_offsets), (right_rows, right_offsets) = (
        _build_postings(side_ids, offsets, len(vocabulary))
        for side_ids, offsets in zip(
            np.split(ngram_ids, [len(left[0])]), (left[1], right[1])
        )
    )
    n_left = np.diff(left_offsets)
    n_right = np.diff(right_offsets)
    pair_counts = n_left * n_right
    intersection_sizes = np.zeros(shape, np.int64)
    is_common = pair_counts * _CELLS_PER_PAIR >= intersection_sizes.size

    common_ids = np.flatnonzero(is_common)
    for chunk in _split_into_chunks(common_ids, np.full(len(common_ids), max(shape))):
        left_matrix = _build_incidence_matrix(left_rows, left_offsets, chunk, shape[0])
        right_matrix = _build_incidence_matrix(
            right_rows, right_offsets, chunk, shape[1]
        )
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)

    rare_ids = np.flatnonzero(~is_common & (pair_counts > 0))
    for chunk in _split_into_chunks(rare_ids, pair_counts[rare_ids]):
        posting_ngrams = np.repeat(chunk, n_left[chunk])
        rows = np.repeat(
            left_rows[concat_ranges(left_offsets[chunk], n_left[chunk])],
            n_right[posting_ngrams],
        )
        columns = right_rows[
            concat_ranges(right_offsets[posting_ngrams], n_right[posting_ngrams])
        ]
        intersection_sizes += np.bincount(
            rows * shape[1] + columns, minlength=intersection_sizes.size
        ).reshape(shape)
    return intersection_sizes


def _build_postings(ngram_ids: np.ndarray, offsets: np.ndarray, n_ngrams: int) -> Sets:
    """Build an inverted index from each n-gram to the sets that contain it."""
    set_ids = offsets_to_segment_ids(offsets)[np.argsort(ngram_ids, kind="stable")]
    return set_ids, sizes_to_offsets(np.bincount(ngram_ids, minlength=n_ngrams))


def _build_incidence_matrix(
    rows: np.ndarray, offsets: np.ndarray, ngram_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    sizes = offsets[ngram_ids + 1] - offsets[ngram_ids]
    matrix = np.zeros((n_sets, len(ngram_ids)), np.float32)
    matrix[
        rows[concat_ranges(offsets[ngram_ids], sizes)],
        offsets_to_segment_ids(sizes_to_offsets(sizes)),
    ] = 1
    return matrix


def _split_into_chunks(items: np.ndarray, cell_counts: np.ndarray) -> list[np.ndarray]:
    """Split items into chunks with bounded memory use."""
    chunk_starts = np.flatnonzero(
        run_start_mask(np.cumsum(cell_counts) // _MAX_CHUNK_CELLS)
    )
    return np.split(items, chunk_starts)[1:]
