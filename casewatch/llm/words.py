"""Vectorised word splitting and hashing for text batches. Words are split on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from casewatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    pack_binary_array,
    concat_ranges,
    get_bytes_and_offsets,
    sum_segments,
)

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words. The input must not contain nulls."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        if not len(self.starts):
            return pa.array([], pa.large_string())
        words_and_separators = pack_binary_array(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        return words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).view(pa.large_string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, reading all its bytes in 8-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) // 8
        block_offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        blocks = uint64_view[np.repeat(self.starts, n_blocks) + block_offsets]
        remaining_bytes = np.repeat(lengths, n_blocks) - block_offsets
        blocks &= _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        block_hashes = mix64(
            mix64(blocks) + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
        )
        return sum_segments(block_hashes, sizes_to_offsets(n_blocks), np.uint64)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete sliding window of ``size`` consecutive values."""
    n_windows = max(len(hashes) - size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[shift : shift + n_windows]
    return mix64(window_hashes)


def find_ngram_positions(
    offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and text index of every n-gram contained in a single text."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), offsets_to_segment_ids(
        sizes_to_offsets(counts)
    )
