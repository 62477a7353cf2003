from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm import jaccard
from casewatch.llm.jaccard import (
    JoinSettings,
    find_similar_pairs,
    compute_similarity_classes,
)
from casewatch.llm.minhash import Banding, build_ngram_sets, compute_intersection_sizes
from tests.builders import rows
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    generate_words,
    split_words,
    text,
    with_conflicting_columns,
)


def ngrams(content: str | None) -> frozenset:
    words = split_words(content)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(
    corpus: dict[int, str | None],
) -> dict[tuple[int, int], float]:
    ngram_sets = sorted((doc_id, ngrams(content)) for doc_id, content in corpus.items())
    return {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(ngram_sets, 2)
        if left and 5 * len(left & right) >= 4 * len(left | right)
    }


def brute_force_clusters(corpus: dict[int, str | None]) -> list[tuple[int, int, int]]:
    edges, clusters = brute_force_similar_pairs(corpus), {
        doc_id: {doc_id} for doc_id in corpus
    }
    for a, b in edges:
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (n, min(clusters[n]), sum(n in pair for pair in edges)) for n in corpus
    )


@pytest.fixture(scope="module")
def corpus():
    """Build variants around the threshold, duplicates, a transitive chain and unrelated texts."""
    rng = random.Random(0)
    original = generate_words(1, 200)
    chain_words = generate_words(2, 400)
    texts = [
        text(replace_words(original, rng.sample(range(200), rng.randrange(7)), f"v{n}"))
        for n in range(120)
    ]
    texts += rng.choices(texts, k=40)
    texts += [text(chain_words[start : start + 150]) for start in range(0, 240, 12)]
    texts += [text(generate_words(100 + n, 30)) for n in range(40)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_clusters_and_link_counts_match_brute_force(spark, corpus, block_rows):
    clusters = compute_similarity_classes(
        make_documents_df(spark, corpus), JoinSettings(block_rows=block_rows)
    )
    assert rows(clusters) == brute_force_clusters(corpus)


def test_representative_pairs_cover_all_similar_pairs(spark, corpus):
    pairs, members = find_similar_pairs(
        make_documents_df(spark, corpus), JoinSettings(block_rows=32)
    )
    representatives = dict(rows(members))
    assert all(ngrams(corpus[n]) == ngrams(corpus[representatives[n]]) for n in corpus)
    expected_pairs = (
        (*sorted((representatives[a], representatives[b])), s)
        for (a, b), s in brute_force_similar_pairs(corpus).items()
    )
    assert rows(pairs) == sorted(
        {(a, b, similarity) for a, b, similarity in expected_pairs if a != b}
    )


def test_texts_that_only_share_boilerplate_are_never_compared(spark, monkeypatch):
    compared_ids = set()
    original_map_groups = jaccard.map_groups

    def spy_map_groups(members, keys, *args):
        if "first_group" in keys:
            compared_ids.update(row.id for row in members.select("id").collect())
        return original_map_groups(members, keys, *args)

    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)
    suffix_lengths = [30] * 300 + [0, 24, 25]
    texts = {
        n: text(generate_words(0, 100), generate_words(1 + n, size))
        for n, size in enumerate(suffix_lengths)
    }
    clusters = compute_similarity_classes(
        make_documents_df(spark, texts), JoinSettings(block_rows=16)
    )
    assert rows(clusters.filter("n_links > 0")) == [(300, 300, 1), (301, 300, 1)]
    assert compared_ids == {300, 301}


def test_handles_edge_case_documents(spark):
    long_doc = generate_words(3, 100_000)
    at_threshold = generate_words(4, 104)
    below_threshold = generate_words(5, 104)
    texts = [None, None, "", " \n", "two words", "two\n words ", "Two words"]
    texts += [
        text(long_doc),
        text(long_doc[:95_000]),
        text(long_doc[:50_000], generate_words(6, 50_000)),
    ]
    texts += [
        text(at_threshold),
        text(at_threshold[:84]),
        text(below_threshold),
        text(below_threshold[:83]),
    ]
    records = [*enumerate(texts), (4, "two words"), (None, "two words")]
    clusters = rows(
        compute_similarity_classes(
            with_conflicting_columns(make_documents_df(spark, records))
        )
    )
    assert clusters == brute_force_clusters(dict(enumerate(texts)))
    assert [row[:2] for row in clusters if row[0] != row[1]] == [
        (5, 4),
        (8, 7),
        (11, 10),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert rows(compute_similarity_classes(make_documents_df(spark, {}))) == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 and Banding(21, 6).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_measured_recall_at_threshold_matches_theoretical_recall():
    banding = Banding.for_recall(0.8, 0.9, 64)
    originals = [generate_words(n, 54) for n in range(3000)]
    full_buckets, truncated_buckets = (
        banding.buckets(
            build_ngram_sets(pa.array([text(words[:size]) for words in originals]), 5)
        )
        for size in (54, 44)
    )
    assert (full_buckets == truncated_buckets).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )


def test_common_and_rare_ngrams_are_both_counted():
    texts = [
        text(
            generate_words(0, 20),
            generate_words(1 + n // 2, 20),
            generate_words(100 + n, 5),
        )
        for n in range(80)
    ]
    left, right = (build_ngram_sets(pa.array(part), 5) for part in (texts, texts[10:]))
    expected = [[len(ngrams(a) & ngrams(b)) for b in texts[10:]] for a in texts]
    assert np.array_equal(compute_intersection_sizes(left, right), expected)
