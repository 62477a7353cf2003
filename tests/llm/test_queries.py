"""Test the corpus queries against the sample tables."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from casewatch.llm import queries
from casewatch.llm.__main__ import main
from casewatch.llm.encoding import get_tokenizer_path
from casewatch.plans.catalog import load_equivalent_sql
from tests.comparison import assert_matches_sql, get_data_dir
from tests.llm.corpus import collect_by_id, split_words


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] for row in records(folder, "documents")}


def records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def encode_texts(tokenizer_name: str, texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return {
        n: tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in texts.items()
    }


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.near_duplicate_classes]
)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, load_equivalent_sql(query))


def test_cli_writes_extracted_article_text(spark, folder, tmp_path):
    main(["page_texts", folder, str(tmp_path / "texts")])
    extracted = collect_by_id(spark.read.parquet(str(tmp_path / "texts")), "page_id")
    for page in records(folder, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert extracted[page["page_id"]][1:] == (page["url"], expected, len(expected))


def test_token_counts_match_reference_tokenizer(spark, folder, texts):
    counts_by_id = collect_by_id(queries.token_counts(spark, folder))
    for doc_id, ids in encode_texts(queries.COUNTING_TOKENIZER, texts).items():
        assert counts_by_id[doc_id][1:4] == (
            len(texts[doc_id].encode()),
            len(ids),
            len(ids) > 2048,
        )


def test_packed_sequences_preserve_all_tokens_with_high_utilisation(
    spark, folder, texts
):
    token_ids = {
        n: [*ids, 2]
        for n, ids in encode_texts(queries.TRAINING_TOKENIZER, texts).items()
    }
    pieces = queries.packed_sequences(spark, folder).collect()
    total_tokens = sum(map(len, token_ids.values()))
    for piece in pieces:
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (
            piece.ids_crc32 == zlib.crc32(piece_tokens)
            and piece.offset + piece.length <= 1024
        )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * total_tokens / 1024


def test_mixture_token_count_matches_corpus_size(spark, folder, texts):
    total_tokens = sum(
        len(ids) + 1 for ids in encode_texts(queries.TRAINING_TOKENIZER, texts).values()
    )
    samples = queries.source_mixture(spark, folder).collect()
    assert sum(sample.n_tokens for sample in samples) == pytest.approx(
        total_tokens, rel=0.01
    )


def test_language_predictions_match_held_out_labels(spark, folder):
    predictions = collect_by_id(queries.document_languages(spark, folder))
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in records(folder, "documents")
        if assign_fold(row["doc_id"], 5) == 0
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.95
    )


def test_quality_verdicts_agree_with_labels(spark, folder):
    verdicts = collect_by_id(queries.quality_verdicts(spark, folder))
    passed_by_label = {True: [], False: []}
    for label in records(folder, "labels"):
        verdict = verdicts[label["doc_id"]]
        assert not (verdict.base_failed and verdict.kept)
        if not verdict.base_failed:
            passed_by_label[label["quality"] == 1 and label["toxic"] == 0].append(
                verdict.kept
            )
    assert (
        np.mean(passed_by_label[True]) >= 0.95
        and np.mean(passed_by_label[False]) <= 0.25
    )


def test_passage_dedup_leaves_no_50_gram_shared_across_documents(spark, folder, texts):
    deduplicated = collect_by_id(queries.passage_dedup(spark, folder))
    doc_frequencies = Counter()
    for doc_id, text in texts.items():
        words = split_words(deduplicated[doc_id].text)
        assert len(split_words(text)) - len(words) == deduplicated[doc_id].removed_words
        assert deduplicated[doc_id].passages or deduplicated[doc_id].text == text
        doc_frequencies.update(
            {hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)}
        )
    assert max(doc_frequencies.values()) == 1


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder, texts
):
    scores = collect_by_id(queries.language_model_scores(spark, folder))
    held_out = [scores[doc_id] for doc_id in texts if assign_fold(doc_id, 7) == 2]
    train_tokens = sum(
        len(split_words(text)) + 1
        for n, text in texts.items()
        if assign_fold(n, 7) != 2
    )
    assert {(row.held_out, row.train_tokens) for row in held_out} == {
        (True, train_tokens)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
