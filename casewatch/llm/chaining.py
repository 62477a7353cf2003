"""Collinear chaining of exact matches between two texts, and alignment along the chains."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# X-drop threshold: stop extending once the score drops below the best by the cost of this many edits.
_X_DROP_EDITS = 5

# Limits on working array sizes: passages extended per batch, and words compared per step.
_PASSAGES_AT_ONCE, _WORDS_AT_ONCE = 4096, 32
_UNREACHED = -(1 << 30)


class Match(NamedTuple):
    """A match between words ``start:end`` of a text and ``source_start:source_end`` of its source."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries with an exclusive upper bound."""

    def __init__(self, size: int, min_value: tuple):
        self._least = min_value
        self._nodes = [min_value] * (size + 1)

    def offer(self, position: int, value: tuple) -> None:
        node = position + 1
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def below(self, position: int) -> tuple:
        max_value = self._least
        while position:
            max_value = max(max_value, self._nodes[position])
            position &= position - 1
        return max_value


def chain_matches(matches: Sequence[Match], gap_cost: float) -> list[list[Match]]:
    """Partition matches into collinear chains, with the highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    The gap penalty separates into one term for each of the two adjacent matches, so a sweep over
    the text finds each match's best predecessor with a single prefix maximum query over source
    positions. The total running time is O(n log n).
    """
    matches = sorted(matches)
    if len(matches) == 1:
        return [matches]
    source_positions = sorted(
        {pos for match in matches for pos in (match.source_start, match.source_end)}
    )
    rank = {pos: index for index, pos in enumerate(source_positions)}
    tree = PrefixMaxTree(len(source_positions), (float("-inf"), -1))
    pending_by_end = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores, predecessors = [], []
    for match in matches:
        while matches[pending_by_end[-1]].end <= match.start:
            candidate = matches[index := pending_by_end.pop()]
            adjusted_score = scores[index] + gap_cost * (
                candidate.end + candidate.source_end
            )
            tree.offer(rank[candidate.source_end], (adjusted_score, index))
        adjusted_score, index = tree.below(rank[match.source_start] + 1)
        gain = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def bridge_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    words_per_edit: int,
    max_gap_edits: int,
) -> Iterator[Match]:
    """Merge a chain's matches into passages with at most one edit per ``words_per_edit`` words.

    Adjacent matches are merged if the gap between them aligns within ``max_gap_edits`` and the
    result stays within that edit rate. Otherwise a new passage starts after the gap.
    """
    passage = chain[0]
    for match in chain[1:]:
        gap = (
            words[passage.end : match.start],
            source[passage.source_end : match.source_start],
        )
        edit_budget = (match.end - passage.start) // words_per_edit - passage.edits
        edits = edit_distance(*gap, min(edit_budget, max_gap_edits))
        if edits is None:
            yield passage
            passage = match
        else:
            ends = {"end": match.end, "source_end": match.source_end}
            passage = passage._replace(**ends, edits=passage.edits + edits)
    yield passage


class Flanks(NamedTuple):
    """The flanking words of a batch of passages, as slices of ``words`` by ``starts`` and ``sizes``."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def after(
        cls, words: np.ndarray, ends: np.ndarray, bounds: np.ndarray, max_words: int
    ) -> Flanks:
        """Return flanks of up to ``max_words`` words, from each passage end towards its bound."""
        return cls(words, ends, np.minimum(bounds - ends, max_words))

    @classmethod
    def before(
        cls, words: np.ndarray, ends: np.ndarray, bounds: np.ndarray, max_words: int
    ) -> Flanks:
        """Like ``after``, but return the preceding words in reverse order."""
        return cls.after(
            words[::-1].copy(), len(words) - ends, len(words) - bounds, max_words
        )

    def take(self, indices: np.ndarray, offset: np.ndarray | int = 0) -> Flanks:
        """Select the flanks at ``indices``, skipping the first ``offset`` words of each."""
        return Flanks(
            self.words, self.starts[indices] + offset, self.sizes[indices] - offset
        )


def extend_alignments(a: Flanks, b: Flanks, words_per_edit: int) -> np.ndarray:
    """Find the best prefix alignment for each pair of flanks, with edit penalty ``words_per_edit``.

    Returns three rows: the aligned lengths in ``a``, the aligned lengths in ``b`` and the edit
    counts. The wavefront holds the furthest offset in ``a`` reachable with a given number of edits,
    with one row per flank pair and one column per diagonal.
    """
    n_pairs = len(a.starts)
    best_alignments = np.zeros((3, n_pairs), np.int64)
    best_scores = np.zeros(n_pairs, np.int64)
    for batch_start in range(0, n_pairs, _PASSAGES_AT_ONCE):
        active = np.arange(batch_start, min(batch_start + _PASSAGES_AT_ONCE, n_pairs))
        wavefront = np.zeros((len(active), 1), np.int64)
        edits = 0
        while len(active):
            diagonals = np.arange(-edits, edits + 1)
            cells = rows, columns = np.nonzero(wavefront >= 0)
            pair_ids, offsets = active[rows], wavefront[cells]
            wavefront[cells] = offsets + _common_prefix_lengths(
                a.take(pair_ids, offsets),
                b.take(pair_ids, offsets - diagonals[columns]),
            )

            scores = wavefront - np.maximum(diagonals, 0) - words_per_edit * edits
            running_max = np.maximum(
                np.maximum.accumulate(scores, axis=1), best_scores[active, None]
            )
            rows = np.flatnonzero(running_max[:, -1] > best_scores[active])
            columns = scores[rows].argmax(axis=1)
            ends = wavefront[rows, columns]
            best_alignments[:, active[rows]] = (
                ends,
                ends - diagonals[columns],
                np.full_like(ends, edits),
            )
            best_scores[active] = running_max[:, -1]

            within_x_drop = scores > running_max - _X_DROP_EDITS * words_per_edit
            still_active = within_x_drop.any(axis=1)
            wavefront = np.where(within_x_drop, wavefront, _UNREACHED)[still_active]
            active = active[still_active]
            wavefront = _expand_wavefront(
                wavefront, diagonals, a.sizes[active], b.sizes[active]
            )
            edits = edits + 1
    return best_alignments


def edit_distance(a: Sequence[int], b: Sequence[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance, or ``None`` if it exceeds ``max_edits``."""
    if abs(len(a) - len(b)) <= max_edits:
        wavefront = {0: _extend_diagonal(a, b, 0, 0)}
        for edits in range(max_edits + 1):
            if wavefront.get(len(a) - len(b)) == len(a):
                return edits
            wavefront = _next_wavefront(a, b, wavefront)
    return None


def _expand_wavefront(
    wavefront: np.ndarray,
    diagonals: np.ndarray,
    a_sizes: np.ndarray,
    b_sizes: np.ndarray,
) -> np.ndarray:
    """Advance the wavefront by one insertion, substitution or deletion, adding a diagonal per side."""
    a_has_more = wavefront < a_sizes[:, None]
    b_has_more = wavefront - diagonals < b_sizes[:, None]
    expanded = np.full((len(wavefront), len(diagonals) + 2), _UNREACHED)
    transitions = (
        (wavefront, b_has_more),
        (wavefront + 1, a_has_more & b_has_more),
        (wavefront + 1, a_has_more),
    )
    for shift, (offsets, is_valid) in enumerate(transitions):
        target = expanded[:, shift : shift + len(diagonals)]
        np.maximum(target, np.where(is_valid, offsets, _UNREACHED), out=target)
    return expanded


def _common_prefix_lengths(a: Flanks, b: Flanks) -> np.ndarray:
    """Return the longest common prefix length, in words, for each pair of flanks."""
    max_lengths = np.minimum(a.sizes, b.sizes)
    lengths, active, step = (
        np.zeros_like(max_lengths),
        np.flatnonzero(max_lengths > 0),
        1,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(step)
        a_words, b_words = (
            f.words.take(f.starts[active, None] + offsets, mode="clip") for f in (a, b)
        )
        n_matched = np.logical_and.accumulate(a_words == b_words, axis=1).sum(axis=1)
        lengths[active] += n_matched
        active = active[(n_matched == step) & (lengths[active] < max_lengths[active])]
        step = min(4 * step, _WORDS_AT_ONCE)
    return np.minimum(lengths, max_lengths)


def _next_wavefront(
    a: Sequence[int], b: Sequence[int], wavefront: dict[int, int]
) -> dict[int, int]:
    """Return the furthest offset in ``a`` reachable on each diagonal with one more edit."""
    starts: dict[int, int] = {}
    for diagonal, end in wavefront.items():
        for next_diagonal, offset in (
            (diagonal - 1, end),
            (diagonal, end + 1),
            (diagonal + 1, end + 1),
        ):
            if starts.get(next_diagonal, -1) < offset <= len(
                a
            ) and offset - next_diagonal <= len(b):
                starts[next_diagonal] = offset
    return {
        diagonal: _extend_diagonal(a, b, offset, offset - diagonal)
        for diagonal, offset in starts.items()
    }


def _extend_diagonal(a: Sequence[int], b: Sequence[int], i: int, j: int) -> int:
    while i < len(a) and j < len(b) and a[i] == b[j]:
        i, j = i + 1, j + 1
    return i
