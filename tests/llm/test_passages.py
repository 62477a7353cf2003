from __future__ import annotations

import random
from collections import defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.llm.chaining import Match, chain_matches, edit_distance
from casewatch.llm.passages import (
    PassageSettings,
    remove_repeated_passages,
    find_repeated_passages,
)
from casewatch.llm.short_seeds import find_short_anchors
from casewatch.llm.tables import saved
from tests.builders import rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_words,
    text,
    with_conflicting_columns,
)

EXACT = generate_words(1, 50)
SHORT = generate_words(2, 49)
FUZZY = generate_words(3, 400)
PATCHWORK = generate_words(4, 60)
REVISED = replace_words(
    [*FUZZY[:150], "new", "words", *FUZZY[150:290], *FUZZY[293:]], range(20, 380, 25)
)
CORPUS = {
    1: text(
        generate_words(11, 30),
        EXACT,
        generate_words(12, 30),
        SHORT,
        generate_words(13, 30),
        FUZZY,
    ),
    2: text(generate_words(14, 20), EXACT, generate_words(15, 20)),
    3: text(generate_words(16, 20), SHORT, generate_words(17, 20)),
    4: text(generate_words(18, 10), REVISED, generate_words(19, 10)),
    5: text(FUZZY[300:], generate_words(20, 10), FUZZY[:100]),
    6: text(generate_words(21, 60), generate_words(21, 60)),
    **{10 + n: text(PATCHWORK[10 * n : 10 * n + 30]) for n in range(4)},
    20: text(PATCHWORK),
    21: text(generate_words(22, 5), PATCHWORK),
}


def levenshtein(a, b) -> int:
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (left != right), prev_costs[j + 1] + 1, costs[j] + 1
                )
            )
    return costs[-1]


@pytest.fixture(scope="module")
def found(spark):
    passages = defaultdict(list)
    for doc_id, *passage in rows(
        find_repeated_passages(make_documents_df(spark, CORPUS))
    ):
        passages[doc_id].append(tuple(passage))
    return dict(passages)


def test_finds_exact_duplicate_passage_with_correct_boundaries(found):
    assert found[2] == [(1, 20, 70, 30, 80, 0)]


def test_single_chain_spans_substitutions_insertions_and_deletions(found):
    assert found[4] == [(1, 10, 409, 189, 589, levenshtein(FUZZY, REVISED))]


def test_reordered_passages_form_separate_chains(found):
    assert found[5] == [(1, 0, 100, 489, 589, 0), (1, 110, 210, 189, 289, 0)]


def test_finds_passage_whose_seeds_all_first_occur_in_other_documents(found):
    assert found[21] == [(20, 5, 65, 0, 60, 0)]


def test_ignores_first_occurrences_short_matches_and_intra_document_repeats(found):
    assert set(found) == {2, 4, 5, 21}


def test_finds_passages_up_to_max_edit_rate(spark):
    corpus, expected = {}, []
    for n in range(120):
        step = 5 + n % 6
        words = generate_words(100 + n, 59)
        edit_positions = range(step - 1, 55, step)
        corpus |= {n: text(words), 1000 + n: text(replace_words(words, edit_positions))}
        expected.append((1000 + n, n, 0, 59, 0, 59, len(edit_positions)))
        corpus[2000 + n] = text(replace_words(words, range(3, 59, 4), mark="y"))
    assert rows(find_repeated_passages(make_documents_df(spark, corpus))) == expected


def test_matches_each_short_seed_to_its_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr("casewatch.llm.short_seeds.SHARD_TEXT_BYTES", 500)
    rng = random.Random(0)
    corpus = {n: rng.choices("aaaaabcd", k=rng.randrange(60)) for n in range(60)}
    first_occurrences, expected = {}, []
    for doc_id, words in corpus.items():
        for position in range(len(words) - 3):
            first = first_occurrences.setdefault(
                tuple(words[position : position + 4]), (doc_id, position)
            )
            expected += [(doc_id, position, *first)] * (first[0] < doc_id)
    documents_df = make_documents_df(
        spark, {doc_id: text(words) for doc_id, words in corpus.items()}
    )
    assert (
        rows(
            find_short_anchors(documents_df, 4, saved).selectExpr(
                "doc_id", "inline(anchors)"
            )
        )
        == expected
    )


def test_finds_all_cross_document_duplicates_without_false_positives(spark):
    rng = random.Random(0)
    phrases = [generate_words(n, rng.randint(1, 9)) for n in range(7)]
    corpus = {n: sum(rng.choices(phrases, k=rng.randrange(25)), []) for n in range(150)}
    passage_settings = PassageSettings(min_words=16, seed_words=3, seed_window=4)
    documents_df = make_documents_df(
        spark, {doc_id: text(words) for doc_id, words in corpus.items()}
    )

    removed_positions, passages = set(), rows(
        find_repeated_passages(documents_df, passage_settings)
    )
    for doc_id, source_id, start, end, *source_range, edits in passages:
        passage_words = corpus[doc_id][start:end]
        source_words = corpus[source_id][slice(*source_range)]
        assert source_id < doc_id and len(passage_words) >= 16
        assert (
            passage_words == source_words
            or levenshtein(passage_words, source_words)
            <= edits
            <= len(passage_words) / 5
        )
        removed_positions |= {(doc_id, position) for position in range(start, end)}
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in corpus.items():
        for start in range(len(words) - 15):
            if any(
                (doc_id, position) not in removed_positions
                for position in range(start, start + 16)
            ):
                doc_ids_by_ngram[tuple(words[start : start + 16])].add(doc_id)
    assert removed_positions and max(map(len, doc_ids_by_ngram.values())) == 1


def test_passage_shared_by_all_documents_returns_one_row_per_duplicate(spark):
    corpus = {n: text([f"lead{n}"] * (n % 9), EXACT, [f"end{n}"]) for n in range(1500)}
    passages = rows(find_repeated_passages(make_documents_df(spark, corpus)))
    assert passages == [(n, 0, n % 9, n % 9 + 50, 0, 50, 0) for n in range(1, 1500)]


def test_removal_handles_edge_case_documents(spark):
    long_passage = generate_words(5, 150_000)
    records = [
        (None, text(EXACT)),
        (1, text(EXACT, long_passage)),
        (2, f"kept  as\tis\n{text(EXACT)} and é😀"),
        (3, None),
        (4, " \n"),
        (5, text(["before"], long_passage, ["after"])),
        (6, text(EXACT)),
        (6, text(EXACT)),
        (7, "la " * 3000),
        (8, "la " * 5000),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, records))
    )
    result = collect_by_id(deduplicated_df)
    assert {
        doc_id: (row.text, row.removed_words) for doc_id, row in result.items()
    } == {
        1: (text(EXACT, long_passage), 0),
        2: ("kept  as\tis\nand é😀", 50),
        3: (None, 0),
        4: (" \n", 0),
        5: ("before after", 150_000),
        6: ("", 50),
        7: ("la " * 3000, 0),
        8: ("", 5000),
    }
    assert result[2].passages == [(3, 53, 1, 0, 0)]
    assert result[2]["cut"] == result[2]["row"] == result[2]["a.b"] == "mine"


def test_empty_input_returns_no_passages(spark):
    assert rows(remove_repeated_passages(make_documents_df(spark, {}))) == []


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 99), st.integers(0, 99), st.integers(1, 9)), min_size=1
    )
)
def test_fenwick_tree_finds_optimal_chain(match_specs):
    matches = [
        Match(start, start + size, source_start, source_start + size)
        for start, source_start, size in match_specs
    ]

    def precedes(a: Match, b: Match) -> bool:
        return a.end <= b.start and a.source_end <= b.source_start

    def compute_gap_cost(a: Match, b: Match) -> float:
        return 0.25 * (b.start - a.end + b.source_start - a.source_end)

    @cache
    def best_score_ending_at(last: Match) -> float:
        prefix_scores = [
            best_score_ending_at(m) - compute_gap_cost(m, last)
            for m in matches
            if precedes(m, last)
        ]
        return last.end - last.start + max([0, *prefix_scores])

    chains = chain_matches(matches, gap_cost=0.25)
    assert sorted(sum(chains, [])) == sorted(matches)
    assert all(precedes(a, b) for chain in chains for a, b in zip(chain, chain[1:]))
    score = sum(m.end - m.start for m in chains[0]) - sum(
        map(compute_gap_cost, chains[0], chains[0][1:])
    )
    assert score == max(map(best_score_ending_at, matches))


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12), st.integers(0, 8))
def test_bounded_edit_distance_matches_reference_levenshtein(a, b, limit):
    distance = levenshtein(a, b)
    assert edit_distance(a, b, limit) == (distance if distance <= limit else None)
