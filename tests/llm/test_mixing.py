from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from casewatch.llm.encoding import get_tokenizer_path
from casewatch.llm.mixing import (
    choose_exponent,
    sample_mixture,
    plan_mixture,
    compute_document_sizes,
)
from tests.builders import make_df, rows
from tests.llm.corpus import collect_by_id, make_documents_df, with_conflicting_columns

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
SIZES = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)


def weights(exponent: float) -> np.ndarray:
    return SIZES**exponent / (SIZES**exponent).sum()


@pytest.fixture(scope="module")
def sized(spark):
    sources = ["web"] * 900 + ["books"] * 200 + [None] * 60
    return make_df(
        spark,
        TOKEN_COUNT_SCHEMA,
        [(n, source, 10 + n * 7 % 30) for n, source in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def plan(sized):
    return plan_mixture(sized, target_entropy=0.9)


@pytest.fixture(scope="module")
def draws(sized, plan):
    return sample_mixture(sized, plan, block_tokens=500).collect()


def test_exponent_meets_target_entropy():
    mixture_weights = weights(
        choose_exponent(SIZES, ONE_EACH, 10_000, 0.8, max_epochs=100)
    )
    assert -(mixture_weights * np.log(mixture_weights)).sum() == pytest.approx(
        0.8 * np.log(3)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    mixture_weights = weights(
        choose_exponent(SIZES, ONE_EACH, 10_000, 1.0, max_epochs=4)
    )
    assert (mixture_weights * 10_000 / SIZES).max() == pytest.approx(4)


def test_balanced_corpus_is_not_reweighted():
    assert choose_exponent(np.array([100.0, 101.0]), np.ones(2), 201, 0.95, 4) == 1
    assert choose_exponent(np.array([100.0]), np.ones(1), 100, 1.0, 4) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        choose_exponent(SIZES, ONE_EACH, 40_001, 0.9, max_epochs=4)


def test_weights_are_normalised_powers_of_token_shares(plan):
    sources = plan.collect()
    powers = np.array([row.source_tokens**row.exponent for row in sources])
    assert 0 < sources[0].exponent < 1
    assert [row.weight for row in sources] == pytest.approx(powers / powers.sum())


def test_each_source_meets_token_budget_with_contiguous_positions(plan, draws):
    for source, source_plan in collect_by_id(plan, "source").items():
        stream = sorted(
            (row.position, row.n_tokens) for row in draws if row.source == source
        )
        positions, sizes = np.array(stream).T
        assert positions.tolist() == [0, *np.cumsum(sizes)[:-1]]
        assert abs(sizes.sum() - source_plan.budget) <= sizes.max() / 2


def test_samples_without_replacement_within_each_epoch(sized, draws):
    sample_counts = Counter(row.doc_id for row in draws)
    counts_by_source = {source: set() for source in ("web", "books", None)}
    for doc_id, source, _ in sized.collect():
        counts_by_source[source].add(sample_counts[doc_id])
    assert counts_by_source == {"web": {0, 1}, "books": {1, 2}, None: {3, 4}}


def test_documents_are_reshuffled_between_epochs(draws):
    stream = sorted(
        (row for row in draws if row.source is None), key=lambda row: row.position
    )
    first, second, third = (
        [row.doc_id for row in stream if row.epoch == n] for n in range(3)
    )
    assert sorted(first) == sorted(second) == sorted(third)
    assert not first == second == third


def test_sampling_depends_on_seed_but_not_on_partitioning_or_extra_columns(
    sized, plan, draws
):
    repartitioned_df = with_conflicting_columns(sized.repartition(7))
    assert Counter(
        sample_mixture(repartitioned_df, plan, block_tokens=500).collect()
    ) == Counter(draws)
    assert Counter(
        sample_mixture(sized, plan, block_tokens=500, seed=1).collect()
    ) != Counter(draws)


def test_samples_all_edge_case_documents_from_single_source(spark):
    records = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (3, "one two"),
        (None, "a"),
        (4, " the" * 10**5),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, records))
    sizes_df = compute_document_sizes(
        documents_df, get_tokenizer_path("byte_bpe_50k.json")
    )
    samples = rows(
        sample_mixture(sizes_df, plan_mixture(sizes_df)), "doc_id", "n_tokens"
    )
    assert samples == [(None, 2), (1, 1), (2, 1), (3, 3), (3, 3), (4, 10**5 + 1)]


def test_input_without_tokens_returns_empty_plan_and_sample(spark):
    sizes_df = make_df(spark, TOKEN_COUNT_SCHEMA, [(1, "a", None), (2, "a", 0)])
    plan_df = plan_mixture(sizes_df)
    assert rows(plan_df) == rows(sample_mixture(sizes_df, plan_df)) == []
