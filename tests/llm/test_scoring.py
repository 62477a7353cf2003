from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from casewatch.llm import ngram_counts
from casewatch.llm.scoring import fit_mixture_weights, score_texts
from casewatch.llm.tables import select_id_and_text, saved
from tests.builders import rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_words,
    split_words,
    text,
    with_conflicting_columns,
)

BEGIN, END = 0, 1
VOCABULARY = generate_words(0, 40)


def generate_markov_words(seed: int, n_words: int) -> list[str]:
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    word_index = 0
    words = []
    for _ in range(n_words):
        word_index = (7 * word_index + rng.choice((1, 2, 5))) % len(VOCABULARY)
        words.append(VOCABULARY[word_index])
    return words


def trigrams(content: str | None) -> list[tuple]:
    tokens = [
        BEGIN,
        BEGIN,
        *(word.encode().lower() for word in split_words(content)),
        END,
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """In-memory reference implementation of the interpolated trigram model."""

    def __init__(self, texts: list[str | None], weights: np.ndarray):
        ngrams = [
            gram[start:] for t in texts for gram in trigrams(t) for start in range(3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(gram[:-1] for gram in ngrams)
        self.types = [gram[0] for gram in self.counts if len(gram) == 1]
        self.weights = weights

    def chance(self, trigram: tuple) -> float:
        supported_ngrams = [
            gram
            for gram in (trigram[2:], trigram[1:], trigram)
            if self.contexts[gram[:-1]]
        ]
        mixture_weights = self.weights[
            len(supported_ngrams),
            self.contexts[supported_ngrams[-1][:-1]].bit_length() - 1,
        ]
        estimates = [
            self.counts[gram] / self.contexts[gram[:-1]] for gram in supported_ngrams
        ]
        return sum(
            w * p
            for w, p in zip(mixture_weights, [1 / (len(self.types) + 1), *estimates])
        )

    def describe(self, content: str | None) -> tuple:
        ngrams = trigrams(content)
        train_tokens = self.contexts[()]
        counts = [self.counts[gram[2:]] for gram in ngrams]
        base_score = sum(
            math.log10((count + 1) / (train_tokens + len(self.types) + 1))
            for count in counts
        )
        score = sum(
            frequency * math.log10(self.chance(gram))
            for gram, frequency in Counter(ngrams).items()
        )
        return (
            len(ngrams),
            sum(count > 0 for count in counts),
            train_tokens,
            base_score,
            score,
        )


SENTENCE = generate_markov_words(999, 60)
TRAINING = [
    (n, text(generate_markov_words(n, n % 50), generate_words(n, n % 2)))
    for n in range(300)
]
TRAINING += [
    (300, None),
    (301, "Été ÉTÉ éTé </s>"),
    (302, "twice over"),
    (302, "twice over"),
]
HELD_OUT = [
    (1000, text(SENTENCE)),
    (1001, text(sorted(SENTENCE))),
    (1002, text(SENTENCE).upper()),
    (1003, ""),
    (1004, "never seen\xa0before"),
    (1005, text(generate_markov_words(5, 100_000))),
]


@pytest.fixture(scope="module")
def table(spark):
    return with_conflicting_columns(
        make_documents_df(spark, [(None, "no id"), *TRAINING, *HELD_OUT])
    )


@pytest.fixture(scope="module")
def scored(table):
    return score_texts(table, col("doc_id") < 1000)


@pytest.fixture(scope="module")
def plain(scored):
    return ReferenceModel([content for _, content in TRAINING], scored.weights)


def test_scores_match_reference_model(scored, plain):
    records = [(None, "no id"), *TRAINING, *HELD_OUT]
    for row, record in zip(
        rows(scored.scores.drop("perplexity")), records, strict=True
    ):
        assert row[:2] == (record[0], record not in TRAINING)
        assert row[2:] == pytest.approx(plain.describe(record[1]), rel=1e-9)


def test_conditional_probabilities_sum_to_one(plain):
    known_context = trigrams(text(SENTENCE))[5][:2]
    for context in (
        known_context,
        (BEGIN, BEGIN),
        (b"new", known_context[1]),
        (b"new", b"new"),
    ):
        probabilities = (
            plain.chance((*context, token)) for token in [*plain.types, b"unknown"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_word_order_affects_held_out_perplexity(scored):
    result = collect_by_id(scored.scores.filter("held_out"))
    assert result[1000].base_score == pytest.approx(result[1001].base_score)
    assert result[1000].perplexity < 4 and result[1001].perplexity > len(VOCABULARY)
    assert result[1000].score == result[1002].score


def test_weights_depend_on_context_frequency(scored):
    rare_weights = scored.weights[3, 0]
    frequent_weights = scored.weights[3, 5]
    assert frequent_weights[2:].sum() > 0.9
    assert not np.allclose(rare_weights, frequent_weights, atol=0.05)


def test_result_is_invariant_to_block_and_shard_size(table, scored):
    rescored = score_texts(
        table, col("doc_id") < 1000, block_bytes=4000, shard_tokens=10_000
    )
    assert np.array_equal(rescored.weights, scored.weights)
    assert rows(rescored.scores) == rows(scored.scores)


def test_result_is_invariant_to_cohort_preaggregation(table, scored):
    size_kwargs = {"block_bytes": 2000, "shard_tokens": 10_000, "cohort_blocks": 10}
    rescored = score_texts(table, col("doc_id") < 1000, **size_kwargs)
    assert np.array_equal(rescored.weights, scored.weights)
    assert rows(rescored.scores) == rows(scored.scores)


def test_hot_key_is_sent_to_its_shard_once_per_cohort(spark, monkeypatch):
    requested_shards = []
    original_lookup = ngram_counts._answered

    def spy_lookup(requests_df):
        requested_shards.extend(row.shard for row in requests_df.collect())
        return original_lookup(requests_df)

    monkeypatch.setattr(ngram_counts, "_answered", spy_lookup)
    texts_df = select_id_and_text(
        make_documents_df(spark, dict.fromkeys(range(100), "the")), lit(0).alias("role")
    )
    blocks_df = saved(ngram_counts.build_token_blocks(texts_df, block_bytes=1))
    ngram_counts.count_ngrams(blocks_df, order=1, n_shards=2, n_cohorts=5)
    assert blocks_df.count() == 100
    assert max(Counter(requested_shards).values()) == 5


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    weights = fit_mixture_weights(components, 10**6 * components @ [0.3, 0.7])
    assert weights == pytest.approx([0.3, 0.7], abs=1e-4)


def test_handles_input_without_training_rows(spark):
    untrained = score_texts(make_documents_df(spark, {1: "a b"}), lit(False))
    assert rows(untrained.scores) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert rows(score_texts(make_documents_df(spark, {}), lit(True)).scores) == []
