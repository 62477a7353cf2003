from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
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

PASSAGE = generate_words(1, 60)
ORIGINAL = generate_words(2, 200)
RECORDS = [
    (1, text(ORIGINAL, PASSAGE), "en", "books"),
    (2, text(ORIGINAL, PASSAGE), "en", "books"),
    (3, text(replace_words(ORIGINAL, [100]), PASSAGE), "en", "books"),
    (4, text(generate_words(3, 70), PASSAGE), None, "books"),
    (5, text(PASSAGE), "en", "books"),
    (6, "too short", "en", "books"),
    (7, None, None, None),
    *((n, text(generate_words(n, 60)), "en", "web") for n in range(100, 160)),
]
CLEAN_IDS = set(range(100, 160))

LONG_TEXT = text(generate_words(4, 60_000))
EDGE_CASE_RECORDS = [
    (None, text(PASSAGE)),
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    *[(4, text(ORIGINAL))] * 2,
]
EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [None, 3, 4, 4],
    "ngram_jaccard_join": [1, 2, 3, 4],
    "substring_dedup": [1, 2, 3, 4],
    "source_mixing": [1, 2, 3, 4],
}


@pytest.fixture(scope="module")
def outputs(spark):
    results = {}
    documents_df = make_documents_df(spark, RECORDS)
    for name, stage in corpus_pipeline.STAGES:
        results[name] = documents_df = saved(stage(spark, documents_df, ""))
    return results


def test_each_filter_drops_only_expected_documents(outputs):
    assert set(collect_by_id(outputs["quality_rules"])) == {1, 2, 3, 4, 5} | CLEAN_IDS
    assert set(collect_by_id(outputs["ngram_jaccard_join"])) == {1, 4, 5} | CLEAN_IDS
    assert set(collect_by_id(outputs["substring_dedup"])) == {1, 4} | CLEAN_IDS


def test_substring_dedup_removes_repeated_passage_and_updates_length(outputs):
    expected_text = text(generate_words(3, 70))
    assert collect_by_id(outputs["substring_dedup"])[4] == (
        4,
        expected_text,
        None,
        "books",
        len(expected_text),
    )


def test_mixing_upsamples_small_source_and_downsamples_large_source(outputs):
    sample_counts = Counter(row.doc_id for row in outputs["source_mixing"].collect())
    assert min(sample_counts[1], sample_counts[4]) >= 3
    assert {sample_counts[doc_id] for doc_id in CLEAN_IDS} == {0, 1}


def test_every_sampled_document_is_packed(outputs):
    first_pieces_df = outputs["best_fit_packing"].filter("piece = 0")
    assert rows(first_pieces_df, "doc_id") == rows(outputs["source_mixing"], "doc_id")


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_IDS)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, name):
    documents_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_RECORDS))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, "")
    input_by_id = {row[0]: row for row in rows(documents_df)}
    assert result_df.dtypes == documents_df.dtypes
    assert rows(result_df) == [
        input_by_id[doc_id] for doc_id in EXPECTED_EDGE_CASE_IDS[name]
    ]


def test_packing_stage_handles_edge_case_rows(spark):
    packed_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(make_documents_df(spark, EDGE_CASE_RECORDS)), ""
    )
    assert rows(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in EDGE_CASE_RECORDS
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
