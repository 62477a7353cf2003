from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm.language import fit_language_model, identify_languages
from tests.builders import rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_words,
    text,
    with_conflicting_columns,
)

# Three synthetic languages; adjacent ones share most of their syllables.
LANGUAGES = {
    "aa": SYLLABLES[:30],
    "bb": SYLLABLES[8:38],
    "cc": [*SYLLABLES[16:44], "çé", "ñö"],
}


def generate_samples(first_id: int, count: int, n_words: int) -> list[tuple]:
    lang_codes = list(LANGUAGES)
    return [
        (
            n,
            text(generate_words(n, n_words, LANGUAGES[lang_codes[n % 3]])),
            lang_codes[n % 3],
        )
        for n in range(first_id, first_id + count)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_records = [(900, None, "zz"), (901, "12 34", "zz"), (902, "no label", None)]
    return make_documents_df(spark, [*generate_samples(0, 300, 150), *invalid_records])


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_identifies_language_of_held_out_texts(spark, model):
    held_out = generate_samples(1000, 150, 20)
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, [r[:2] for r in held_out]), model)
    )
    assert model.languages == ("aa", "bb", "cc")
    assert (
        np.mean([predictions[n].lang_pred == lang for n, _, lang in held_out]) >= 0.99
    )
    assert np.mean([row.rejected for row in predictions.values()]) <= 0.05


def test_scores_are_calibrated_and_rejection_removes_most_errors(model):
    _, texts, langs = zip(*generate_samples(2000, 3000, 2))
    probabilities = model.probabilities(*model.means(pa.array(texts)))
    is_correct = np.array(model.languages)[probabilities.argmax(axis=1)] == langs
    scores = probabilities.max(axis=1)
    assert is_correct.mean() < 0.97
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (~is_correct[scores >= model.least_score]).sum() < (~is_correct).sum() / 2


def test_unknown_script_is_rejected_but_assigned_a_known_language(spark, model):
    (row,) = identify_languages(
        make_documents_df(spark, {1: "слово за словом " * 9}), model
    ).collect()
    assert row.rejected and row.familiarity < 0.5 and row.lang_pred in LANGUAGES


def test_handles_edge_case_documents(spark, model):
    mixed_language_text = text(
        generate_words(0, 5000, LANGUAGES["aa"]),
        generate_words(1, 100_000, LANGUAGES["cc"]),
    )
    duplicate = (5, text(generate_words(2, 30, LANGUAGES["bb"])).upper())
    records = [
        (None, duplicate[1]),
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, mixed_language_text),
        duplicate,
        duplicate,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, records)), model
    )
    actual = rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in actual] == [
        "bb",
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "bb",
    ]
    assert all(
        (score == 0) == (lang == "und") and score <= 1 for _, lang, score in actual
    )
    assert rows(identify_languages(make_documents_df(spark, {}), model)) == []


def test_model_is_invariant_to_partitioning_duplicates_and_extra_columns(
    training, model
):
    refitted_model = fit_language_model(
        with_conflicting_columns(training.union(training).repartition(5))
    )
    assert np.array_equal(refitted_model.table, model.table)


def test_training_enforces_sample_and_language_limits(training, model):
    for limit_kwargs in ({"sample_chars": 3}, {"sample_rows_per_language": 1}):
        n_seen = fit_language_model(training, **limit_kwargs).table[:, -1].sum()
        assert 0 < n_seen < 0.8 * model.table[:, -1].sum()
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(training, max_languages=2)


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], "und"), ([(1, "bada", "aa")], "aa")]
)
def test_training_supports_zero_or_one_language(spark, labelled, expected):
    model = fit_language_model(make_documents_df(spark, labelled))
    assert (
        identify_languages(make_documents_df(spark, {1: "fido"}), model)
        .first()
        .lang_pred
        == expected
    )
