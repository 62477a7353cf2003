"""Cache of token ids by word, so that a worker encodes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewatch.llm.arrays import concat_ranges, get_bytes_and_offsets
from casewatch.llm.words import Words

# Flattened token ids and the token count of each word.
Encoded = tuple[np.ndarray, np.ndarray]


class WordCache:
    """Token id cache keyed by word hash. Hits are verified by byte comparison; resets when full."""

    def __init__(
        self, encode: Callable[[pa.Array], Encoded], max_bytes: int = 16 * 1024 * 1024
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def encode(self, words: pa.Array) -> Encoded:
        """Return the token ids and per-word token counts for a binary array of words."""
        if self._words.nbytes > self._max_bytes:
            self._forget()
        dict_encoded = words.dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        starts = self._offsets[entries]
        indices = dict_encoded.indices.to_numpy()
        sizes = (self._offsets[entries + 1] - starts)[indices]
        return self._ids[concat_ranges(starts[indices], sizes)], sizes

    def _forget(self) -> None:
        """Reset the cache to an empty-word sentinel (hash 0), so every search finds an entry."""
        self._words = pa.array([b""], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(2, np.int64)
        self._sorted_hashes, self._entry_by_hash = np.zeros(1, np.uint64), np.zeros(
            1, np.int32
        )

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(unique_words)
        hashes = Words(
            data, offsets[:-1], offsets[1:], np.array([0, len(unique_words)])
        ).hashes()
        order = np.argsort(hashes)
        entries = np.empty(len(unique_words), np.int32)
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[order], "right")
        entries[order] = self._entry_by_hash[insert_positions - 1]
        is_miss = pc.not_equal(self._words.take(entries), unique_words)
        is_new = is_miss.to_numpy(zero_copy_only=False)[order]

        new_indices = order[is_new]
        entries[new_indices] = len(self._words) + np.arange(len(new_indices))
        ids, sizes = self._encode(new_words := unique_words.take(new_indices))
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(sizes)]
        )
        self._ids = np.concatenate([self._ids, ids])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions[is_new], hashes[new_indices]
        )
        self._entry_by_hash = np.insert(
            self._entry_by_hash, insert_positions[is_new], entries[new_indices]
        )
        return entries
