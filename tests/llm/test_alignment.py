from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.llm.arrays import sizes_to_offsets
from casewatch.llm.chaining import Flanks, Match, edit_distance, extend_alignments
from casewatch.llm.passages import _iter_source_windows

WORD_LISTS = st.lists(st.sampled_from([0, 0, 0, 1, 2]), max_size=9)


def flanks(texts) -> Flanks:
    offsets = sizes_to_offsets([len(words) for words in texts])
    return Flanks.after(
        np.array(sum(texts, []), np.int32), offsets[:-1], offsets[1:], 100
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(WORD_LISTS, WORD_LISTS), min_size=1, max_size=6))
def test_batched_extension_finds_optimal_score_for_each_pair(pairs):
    def score(a, b) -> int:
        return min(len(a), len(b)) - 2 * edit_distance(a, b, 9)

    extensions = extend_alignments(
        *map(flanks, zip(*pairs)), words_per_edit=2
    ).T.tolist()
    for (a, b), (end, source_end, edits) in zip(pairs, extensions, strict=True):
        best_score = max(
            score(a[:i], b[:j]) for i in range(len(a) + 1) for j in range(len(b) + 1)
        )
        assert edit_distance(a[:end], b[:source_end], 9) == edits
        assert score(a[:end], b[:source_end]) == best_score


def test_chains_with_same_source_span_share_one_window():
    periodic_chains = [[Match(offset, offset + 8, 500, 508)] for offset in range(2000)]
    windows = _iter_source_windows(
        [[Match(0, 8, 9000, 9008)], *periodic_chains], reach=100
    )
    sizes = [(start, size, len(matches) // 5) for start, size, matches in windows]
    assert sizes == [(400, 208, 2000), (8900, 208, 1)]
