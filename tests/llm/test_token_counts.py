from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casewatch.llm.encoding import load_encoder, get_tokenizer_path
from casewatch.llm.token_counts import count_tokens, iter_token_segments
from casewatch.llm.word_memo import WordCache
from tests.builders import rows
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    text,
    with_conflicting_columns,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

# Synthetic fragments whose tokenization is sensitive to chunk boundaries.
FRAGMENTS = [
    *"the theory I'll 's ' 12 . , ?! ΟΔΟΣ İ ß é 漢字 😀 <|endoftext|> <|startoftext|> </s>".split(),
    *(" ", " ", " ", "   ", "\n", "\n", "\r\n\t", "\xa0", "\x85", " ", "́", "\0"),
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=150).map(
    "".join
)


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda content: tokenizer.encode(content, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None)
@given(edge_case_texts, st.integers(1, 60), st.integers(1, 40))
def test_chunked_encoding_matches_reference_tokenizer(
    name, content, chunk_chars, overlap_chars
):
    encoder = load_encoder(get_tokenizer_path(name))
    segments = iter_token_segments(encoder, content, chunk_chars, overlap_chars)
    assert np.concatenate([s.ids for s in segments]).tolist() == library(name)(content)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(edge_case_texts | st.text(max_size=20), max_size=4))
def test_cached_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = load_encoder(get_tokenizer_path(name)).encode(
        pa.array(texts, pa.string())
    )
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        *map(library(name), texts)
    ]


@pytest.mark.parametrize(("max_bytes", "encodings"), [(1000, 3), (10, 4)])
def test_encodes_each_word_once_until_cache_is_full(max_bytes, encodings):
    cache_misses = []

    def encode_as_bytes(words: pa.Array):
        cache_misses.extend(batch := words.to_pylist())
        return np.array(list(b"".join(batch)), np.uint32), np.array(
            [*map(len, batch)], np.int64
        )

    word_cache = WordCache(encode_as_bytes, max_bytes)
    for words in ([b"ab", b"c", b"ab"], [b"de", b"c"]):
        ids, sizes = word_cache.encode(pa.array(words, pa.large_binary()))
        assert (ids.tolist(), sizes.tolist()) == (
            list(b"".join(words)),
            [*map(len, words)],
        )
    assert len(cache_misses) == encodings


def test_widens_chunk_overlap_inside_long_word():
    content = text(generate_words(0, 10), ["ab" * 400], generate_words(1, 200))
    encoder = load_encoder(get_tokenizer_path(TOKENIZERS[0]))
    first, *rest = iter_token_segments(
        encoder, content, chunk_chars=200, overlap_chars=80
    )
    assert first.widenings >= 3 and rest
    assert sum(len(s.ids) for s in (first, *rest)) == len(
        library(TOKENIZERS[0])(content)
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    records = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "É😀 <|endoftext|>"),
    ]
    records += [
        (5, "twice"),
        (5, "twice"),
        (6, text(generate_words(0, 30_000))),
        (7, "z" * 40_000),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, records))
    counts = rows(count_tokens(documents_df, get_tokenizer_path(name)))
    assert [row[:3] for row in counts] == [
        (doc_id, len((content or "").encode()), len(library(name)(content or "")))
        for doc_id, content in records
    ]
    assert [doc_id for doc_id, _, _, n_chunks, _ in counts if n_chunks > 1] == [6]


def test_empty_input_returns_no_counts(spark):
    assert (
        rows(
            count_tokens(
                make_documents_df(spark, {}), get_tokenizer_path(TOKENIZERS[0])
            )
        )
        == []
    )
