"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs about 100 times the text size in memory, so long texts are encoded in
overlapping chunks. Tokens near a chunk boundary are incorrect, but adjacent encodings
resynchronise within the overlap and are spliced there.

A splice point is *stable* if both chunks start a pre-token there, all ids and offsets match for
that pre-token and the next, and their distance from both chunk boundaries exceeds the length of
the longest special token. Merges never cross pre-tokens, and pre-tokenizers scan left to right
without lookbehind. The left chunk's tokens before that point are therefore unaffected by
truncation, and the right chunk continues from it exactly as the full text would.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casewatch.llm.encoding import (
    ENCODE_BATCH_BYTES,
    JsonEncoder,
    TokenizedText,
    SentencePieceEncoder,
    load_encoder,
)
from casewatch.llm.tables import select_id_and_text
from casewatch.llm.tasks import Columns, map_texts

_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_tokens bigint, n_chunks int, n_widenings int"
)
_MIN_MATCHING_WORDS = 2


class TokenSegment(NamedTuple):
    """Token ids between two splice points, and how many times the trailing overlap was widened."""

    ids: np.ndarray
    widenings: int


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_chunks`` and ``n_widenings`` per input row.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file on the executors. Counts match the
    tokenizer library's output for the full text without added special tokens; chunk and overlap
    sizes affect only performance. Null text is treated as empty and has zero tokens. Duplicate rows
    are each counted, other columns are ignored, and empty input returns no rows. Does not shuffle.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    count_batch = partial(
        _count_batch_tokens,
        path=tokenizer,
        chunk_chars=chunk_chars,
        overlap_chars=overlap_chars,
    )
    return map_texts(
        select_id_and_text(documents),
        count_batch,
        _SCHEMA,
        slice_bytes=ENCODE_BATCH_BYTES,
    )


def iter_token_segments(
    encoder: JsonEncoder | SentencePieceEncoder,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> Iterator[TokenSegment]:
    """Yield a text's token ids in segments, holding two chunks in memory at a time.

    If an overlap has no stable splice point, it is doubled and both chunks are re-encoded. A text
    with no stable point at all, such as one very long word, is encoded as a single chunk.
    """

    def encode_chunk(start: int, end: int) -> TokenizedText:
        tokens = encoder.locate(text[start:end])
        return tokens._replace(starts=tokens.starts + start)

    start, end = 0, chunk_chars + overlap_chars
    left, last_splice = encode_chunk(start, end), 0
    overlap, widenings = overlap_chars, 0
    while end < len(text):
        overlap_start = end - overlap
        margin = encoder.longest_special + 1
        right = encode_chunk(overlap_start, end + chunk_chars)
        splice_point = _find_splice_point(
            left, right, max(overlap_start + margin, last_splice), end - margin
        )
        if splice_point is None:
            end, overlap, widenings = end + overlap, 2 * overlap, widenings + 1
            left = encode_chunk(start, end)
            continue
        yield TokenSegment(
            left.ids[(left.starts >= last_splice) & (left.starts < splice_point)],
            widenings,
        )
        start, end, left, last_splice = (
            overlap_start,
            end + chunk_chars,
            right,
            splice_point,
        )
        overlap, widenings = overlap_chars, 0
    yield TokenSegment(left.ids[left.starts >= last_splice], widenings)


def _find_splice_point(
    left: TokenizedText, right: TokenizedText, min_offset: int, max_offset: int
) -> int | None:
    """Return the character offset of the first stable splice point in the range, or None."""

    def iter_candidates(tokens: TokenizedText) -> Iterator[tuple[int, tuple]]:
        # One character can produce several pre-tokens; only the first is a valid splice point.
        is_new_offset = np.diff(tokens.starts, prepend=-1) > 0
        in_range = (tokens.starts >= min_offset) & (tokens.starts <= max_offset)
        word_starts = np.flatnonzero(tokens.begins_word & is_new_offset & in_range)
        for start, end in zip(word_starts, word_starts[_MIN_MATCHING_WORDS:]):
            signature = (
                tokens.ids[start:end].tobytes(),
                tokens.starts[start : end + 1].tobytes(),
            )
            yield int(tokens.starts[start]), signature

    left_signatures = dict(iter_candidates(left))
    return next(
        (
            offset
            for offset, signature in iter_candidates(right)
            if left_signatures.get(offset) == signature
        ),
        None,
    )


def _count_batch_tokens(
    batch: pa.RecordBatch, path: str, chunk_chars: int, overlap_chars: int
) -> Columns:
    encoder, texts = load_encoder(path), batch["text"]
    is_single_chunk = pc.utf8_length(texts).to_numpy() <= chunk_chars + overlap_chars
    n_tokens, n_widenings = np.zeros((2, len(texts)), np.int64)
    n_chunks = is_single_chunk.astype(np.int64)
    n_tokens[is_single_chunk] = np.diff(
        encoder.encode(texts.filter(is_single_chunk))[1]
    )
    for row in np.flatnonzero(~is_single_chunk):
        for segment in iter_token_segments(
            encoder, texts[row].as_py(), chunk_chars, overlap_chars
        ):
            n_tokens[row] += len(segment.ids)
            n_chunks[row] += 1
            n_widenings[row] += segment.widenings
    return [batch["doc_id"], pc.binary_length(texts), n_tokens, n_chunks, n_widenings]
