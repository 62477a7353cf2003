from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casewatch.llm.encoding import get_tokenizer_path
from casewatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_layouts,
)
from tests.builders import make_df, rows
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    text,
    with_conflicting_columns,
)

CHUNK_SCHEMA = "doc_id bigint, piece bigint, length bigint"
TOKENIZER = "byte_bpe_50k.json"


def reference_packing_gaps(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time (pair the large ones, then best fit) and return the sorted gaps."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    gaps = []
    while large_lengths:
        gap = capacity - large_lengths.pop()
        if candidates := [length for length in large_lengths if length <= gap]:
            large_lengths.remove(candidates[-1])
            gap -= candidates[-1]
        gaps.append(gap)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        best_fit_gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if best_fit_gap < capacity:
            gaps.remove(best_fit_gap)
        gaps.append(best_fit_gap - length)
    return sorted(gaps)


def get_sequence_gaps(placements: list, capacity: int) -> list[int]:
    """Return each sequence's unused capacity, asserting its pieces are contiguous from offset 0."""
    used_tokens = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == used_tokens[row.sequence_id]
        used_tokens[row.sequence_id] += row.length
    return sorted(capacity - n_tokens for n_tokens in used_tokens.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=200))
def test_plan_matches_reference_packing(lengths):
    layouts = plan_layouts(Counter(lengths), 30)
    assert sorted(
        x.gap for x in layouts for _ in range(x.count)
    ) == reference_packing_gaps(lengths, 30)
    packed_lengths = [
        n for x in layouts for n, n_pieces in x.runs for _ in range(n_pieces * x.count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 1024).tolist()
    assert len(plan_layouts(dict(enumerate(counts, 1)), 1024)) <= 4 * 1024


def test_packs_contiguously_with_skewed_lengths(spark):
    lengths = [7 if n % 3 == 0 else 1 + n * n % 64 for n in range(900)]
    pieces_df = make_df(
        spark, CHUNK_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    placements = pack_pieces(pieces_df, capacity=64, rows_per_group=20).collect()
    assert get_sequence_gaps(placements, 64) == reference_packing_gaps(lengths, 64)
    assert sorted(pack_pieces(pieces_df.repartition(5), 64, 20).collect()) == sorted(
        placements
    )


def test_repeated_documents_are_packed_into_different_sequences(spark):
    pieces_df = with_conflicting_columns(
        make_df(spark, CHUNK_SCHEMA, [(n // 2, 0, 8) for n in range(40)])
    )
    packed_df = pack_pieces(pieces_df, capacity=32)
    assert len(set(rows(packed_df, "sequence_id", "doc_id"))) == 40
    assert set(rows(packed_df, "rank", "group", "`a.b`")) == {("mine", "mine", "mine")}


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    records = [(n, text(generate_words(n, 3 * n))) for n in range(30)]
    records += [
        (30, None),
        (31, " é😀 <|endoftext|>\n"),
        (32, text(generate_words(0, 20_000))),
    ]
    records += [(33, " a" * 63), (34, " a" * 64), (None, "no id"), records[5]]
    documents_df = with_conflicting_columns(make_documents_df(spark, records))
    packed_df = pack_pieces(
        split_into_pieces(documents_df, get_tokenizer_path(TOKENIZER), 2, capacity=64),
        64,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }

    expected = Counter()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    for doc_id, content in records:
        token_ids = [*tokenizer.encode(content or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, piece, start, *token_ids[start:end]] += 1
    pieces = packed_df.collect()
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            *sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    )
    assert get_sequence_gaps(pieces, 64) == reference_packing_gaps(
        [p.length for p in pieces], 64
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        rows(
            pack_pieces(
                split_into_pieces(
                    make_documents_df(spark, {}), get_tokenizer_path(TOKENIZER), 2
                )
            )
        )
        == []
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(make_df(spark, CHUNK_SCHEMA, [(1, 0, 9)]), capacity=8)
