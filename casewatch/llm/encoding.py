"""Encode batches of text to exact token ids using a ``tokenizers`` or ``sentencepiece`` file."""

from __future__ import annotations

import json
import os
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casewatch.llm.arrays import (
    sizes_to_offsets,
    pack_binary_array,
    get_bytes_and_offsets,
    run_start_mask,
)
from casewatch.llm.word_memo import Encoded, WordCache
from casewatch.llm.worker_memory import kept_while_used

# Pre-tokenizer pattern for BPE vocabularies with end-of-word suffixes. It never matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Every call copies the word cache, so callers should batch about this much text to amortise the cost.
ENCODE_BATCH_BYTES = 4 * 1024 * 1024
_WORDS_PER_CALL = 256


class TokenizedText(NamedTuple):
    """The tokens of one text: ids, character start offsets, and whether each starts a pre-token."""

    ids: np.ndarray
    starts: np.ndarray
    begins_word: np.ndarray


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@kept_while_used
def load_encoder(path: str) -> JsonEncoder | SentencePieceEncoder:
    """Load an encoder, cached across consecutive tasks. ``path`` must exist on every executor."""
    return SentencePieceEncoder(path) if path.endswith(".model") else JsonEncoder(path)


class JsonEncoder:
    """An encoder for a ``tokenizers`` file, without added special tokens, truncation or padding.

    If the tokenizer's config guarantees that no token spans a word and the space after it, each
    distinct word is encoded once, with its leading space, and its ids are cached.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )
        use_word_cache = _can_encode_by_word(self._tokenizer)
        self._memo = WordCache(self._encode_words) if use_word_cache else None
        self._token_bytes = (
            _get_token_byte_lengths(self._tokenizer) if use_word_cache else None
        )

    def locate(self, text: str) -> TokenizedText:
        """Encode one text with character offsets."""
        tokens = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.fromiter(
            (start for start, _ in tokens.offsets), np.int64, len(tokens)
        )
        ids = np.array(tokens.ids, np.uint32)
        return TokenizedText(ids, starts, run_start_mask(np.array(tokens.word_ids)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts into a flat array of token ids and per-text offsets."""
        if self._memo is None:
            encode = self._tokenizer.encode
            return _to_ragged_array(
                [encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
            )
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        ids, sizes = self._memo.encode(pack_binary_array(data, word_offsets))
        return ids, sizes_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)]

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode words into token ids and per-word token counts.

        Tracking word ids is slow, so the counts are derived from token byte lengths when possible.
        """
        texts = words.view(pa.large_string())
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        batches = (
            texts[start : start + _WORDS_PER_CALL].to_pylist() for start in batch_starts
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        if self._token_bytes is not None:
            encode = self._tokenizer.encode_batch_fast
            id_lists = (encode([batch], **options)[0].ids for batch in batches)
            ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
            token_starts = sizes_to_offsets(self._token_bytes[ids])
            return ids, np.diff(
                np.searchsorted(token_starts, get_bytes_and_offsets(words)[1])
            )
        ids = [np.zeros(0, np.uint32)]
        sizes = [np.zeros(0, np.int64)]
        for batch in batches:
            tokens = self._tokenizer.encode(batch, **options)
            ids.append(np.array(tokens.ids, np.uint32))
            sizes.append(
                np.bincount(np.array(tokens.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(sizes)


class SentencePieceEncoder:
    """An encoder for a ``sentencepiece`` model whose pieces do not span words. Adds no BOS or EOS."""

    longest_special = 0

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_file=path)

    def locate(self, text: str) -> TokenizedText:
        """Encode one text with character offsets."""
        tokens = self._processor.encode(text, out_type="offset_mapping")
        pieces = tokens["pieces"]
        begins_word = [
            b[0] == "▁" and not a.endswith("▁") for a, b in zip(["", *pieces], pieces)
        ]
        starts = np.array([start for start, _ in tokens["offsets"]], np.int64)
        return TokenizedText(
            np.array(tokens["ids"], np.uint32), starts, np.array(begins_word, bool)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts into a flat array of token ids and per-text offsets."""
        return _to_ragged_array(
            [self._processor.encode(text) for text in texts.to_pylist()]
        )


def _can_encode_by_word(tokenizer) -> bool:
    """Return whether every tokenizer step is known to process words independently."""
    normalisers = _get_component_steps(tokenizer.normalizer, "normalizers")
    pre_tokenizers = _get_component_steps(tokenizer.pre_tokenizer, "pretokenizers")
    if not pre_tokenizers or any(
        step not in _LOCAL_NORMALISERS for step in normalisers
    ):
        return False
    *preceding_steps, last_step = pre_tokenizers
    regex_split_step = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        last_step["type"] == "ByteLevel"
        and not last_step["add_prefix_space"]
        and preceding_steps == ([] if last_step["use_regex"] else [regex_split_step])
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(set(token.content) & set(" \n.,") for token in added_tokens)
    )


def _get_token_byte_lengths(tokenizer) -> np.ndarray | None:
    """Return each token's byte length for a lossless byte-level tokenizer, otherwise ``None``."""
    vocabulary = tokenizer.get_vocab()
    affixes = ("continuing_subword_prefix", "end_of_word_suffix")
    alphabet = getattr(tokenizer.pre_tokenizer, "alphabet", None)
    if (
        tokenizer.normalizer is not None
        or not alphabet
        or set(alphabet()) - vocabulary.keys()
    ):
        return None
    if any(getattr(tokenizer.model, affix, True) for affix in affixes):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [*map(len, vocabulary)]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _get_component_steps(component, steps_key: str) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(steps_key, [config])


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and guaranteed pre-token boundaries.

    Pre-token boundaries fall before a space or line feed that follows a non-whitespace character,
    after an isolated line feed, and between a letter and a full stop or comma. Missing one is
    harmless, so only printable ASCII and U+00C0 to U+07FF are treated as non-whitespace.
    """
    padded = np.pad(data, 2)
    is_printable = (padded > 0x20) & (padded < 0x7F)
    is_lead_byte = (padded >= 0xC3) & (padded <= 0xDF)
    after_non_space = is_printable[1:-3] | is_lead_byte[:-4]
    before_non_space = (is_printable | is_lead_byte)[3:-1]
    after_letter = (padded[1:-3] >= ord("a")) & (padded[1:-3] <= ord("z"))
    is_line_end = after_non_space & (data == ord("\n"))
    is_punctuation = after_letter & ((data == ord(".")) | (data == ord(",")))
    is_boundary = np.append(
        after_non_space & (data == ord(" ")) | is_line_end | is_punctuation, False
    )
    is_boundary[1:] |= is_line_end & before_non_space
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_ragged_array(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(ids) for ids in id_lists], np.int64)
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), sizes_to_offsets(
        sizes
    )
