"""Language identification with averaged subword embeddings and a linear softmax classifier.

A text is represented by the mean embedding of its hashed subwords: the byte n-grams of its
lower-case, space-padded words. The embeddings and output layer are trained jointly by stochastic
gradient descent on a bounded sample. Part of the sample is held out to calibrate the
probabilities and fit the rejection thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from casewatch.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    get_bytes_and_offsets,
    sum_segments,
)
from casewatch.llm.tables import select_id_and_text, sanitise_text
from casewatch.llm.tasks import Columns, map_texts

UNDETERMINED = "und"

_BUCKET_BITS = 17
_SUBWORD_BYTES = (2, 3, 4)
_STEP_BYTES = 64 * 1024
_LETTER = r"\p{L}"
# Training spans cycle through these character lengths so the model also learns short texts.
_SPAN_LENGTHS = (16, 48, 160, 800)
_SCHEMA = "doc_id bigint, lang_pred string, score double, familiarity double, rejected boolean"

_BYTES = np.arange(256)
_LETTER_BYTES = np.where(
    (_BYTES >= 0x80) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)), _BYTES, 0x20
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its calibration parameters.

    ``table`` has one row per subword bucket: its logits, then 1 if it was seen in training. The
    output layer is linear, so it can be applied to each embedding in advance. The mean logits
    over ``n`` subwords are scaled by ``n / (n + half_trust)`` and divided by ``temperature``.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    temperature: float = 1.0
    half_trust: float = 0.0
    least_score: float = 0.0
    least_familiarity: float = 0.0

    def means(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean table row over all its subwords, and its subword count."""
        sums = np.zeros((len(texts), self.table.shape[1]))
        counts = np.zeros(len(texts), np.int64)
        for first_row, buckets, offsets in _iter_subword_buckets(texts):
            rows = slice(first_row, first_row + len(offsets) - 1)
            sums[rows] += sum_segments(
                self.table.take(buckets, axis=0), offsets, np.float64
            )
            counts[rows] += np.diff(offsets)
        return sums / np.maximum(counts, 1)[:, None], counts

    def probabilities(self, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        shrinkage = counts / np.maximum(counts + self.half_trust, 1)
        return _softmax(means[:, :-1] * (shrinkage / self.temperature)[:, None])


def fit_language_model(
    labelled: DataFrame,
    sample_chars: int = 4_000_000,
    sample_rows_per_language: int = 1000,
    max_languages: int = 256,
    dimensions: int = 16,
    epochs: int = 2,
    target_precision: float = 0.995,
    seed: int = 0,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, skipping rows with a null ``lang`` or no letters.

    Each language's distinct texts are sampled in hash order, without truncation, until it has
    ``sample_rows_per_language`` texts or reaches its equal share of ``sample_chars``. Raises
    ``ValueError`` if there are more than ``max_languages`` labels. If there are no valid rows,
    the model has no languages.
    """
    sample = _sample_texts_by_language(
        labelled, sample_chars, sample_rows_per_language, max_languages, seed
    )
    languages = tuple(sorted(sample))
    texts_by_label = [sample[language] for language in languages]
    spans, labels = _split_into_spans(
        [[t for i, t in enumerate(texts) if i % 5 < 4] for texts in texts_by_label]
    )
    table = _train(
        spans, labels, len(languages), dimensions, epochs, np.random.default_rng(seed)
    )
    model = LanguageModel(languages, table)
    spans, labels = _split_into_spans([texts[4::5] for texts in texts_by_label])
    return _calibrate(model, spans, labels, target_precision) if len(spans) else model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``familiarity`` and ``rejected`` for each row.

    ``score`` is the calibrated probability of the most likely language, computed on the full text;
    ties are broken alphabetically. ``familiarity`` is the fraction of subwords seen in training.
    A prediction is ``rejected`` if either is below its calibrated threshold. Null texts, texts
    without letters, and all texts if the model has no languages, are rejected as ``und`` with
    score 0. Duplicate rows are each scored, other columns are ignored, and empty input returns
    no rows. No shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_id_and_text(documents),
        lambda batch: _predict_batch(batch, broadcast_model.value),
        _SCHEMA,
    )


def _predict_batch(batch: pa.RecordBatch, model: LanguageModel) -> Columns:
    texts = batch["text"]
    predictions, (score, familiarity) = np.full(len(texts), -1), np.zeros(
        (2, len(texts))
    )
    if model.languages:
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        means, counts = model.means(texts.filter(has_letter))
        probs = model.probabilities(means, counts)
        predictions[has_letter], score[has_letter] = probs.argmax(axis=1), probs.max(
            axis=1
        )
        familiarity[has_letter] = means[:, -1]
    rejected = (
        (predictions < 0)
        | (score < model.least_score)
        | (familiarity < model.least_familiarity)
    )
    label_names = np.array([*model.languages, UNDETERMINED], object)
    return [batch["doc_id"], label_names[predictions], score, familiarity, rejected]


def _sample_texts_by_language(
    labelled: DataFrame,
    char_budget: int,
    rows_per_language: int,
    max_languages: int,
    seed: int,
) -> dict[str, list[str]]:
    """Sample each language's texts with the lowest ``lot``, a text hash scaled to [0, 1].

    A hash cutoff is estimated from each language's distinct count, so only slightly more texts
    are shuffled than are sampled.
    """
    valid_rows = (
        labelled.select(col("lang").cast("string"), sanitise_text())
        .filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
        .withColumn("lot", xxhash64("text", lit(seed)) / 2.0**64 + 0.5)
    )
    text_counts = dict(
        valid_rows.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values")
    sample = {language: [] for language in text_counts}
    if text_counts:
        cutoffs = [
            (1.5 * rows_per_language + 30) / count for count in text_counts.values()
        ]
        cutoff = map_from_arrays(lit(list(text_counts)), lit(cutoffs))[col("lang")]
        window = Window.partitionBy("lang").orderBy("lot", "text")
        length = F.length("text")
        within_budget = F.sum(length).over(window) - length < char_budget / len(
            text_counts
        )
        is_sampled = within_budget & (row_number().over(window) <= rows_per_language)
        candidates = (
            valid_rows.filter(col("lot") <= cutoff)
            .distinct()
            .withColumn("is_drawn", is_sampled)
        )
        sampled_rows = candidates.filter("is_drawn").select("lot", "lang", "text")
        for _, language, text in sorted(sampled_rows.collect()):
            sample[language].append(text)
    return sample


def _split_into_spans(
    texts_by_label: Sequence[Sequence[str]],
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into spans and return those that contain a letter, with their labels."""
    spans, labels = [], []
    for label, texts in enumerate(texts_by_label):
        for text in texts:
            start, sizes = 0, cycle(_SPAN_LENGTHS)
            while start < len(text):
                spans.append(text[start : (start := start + next(sizes))])
                labels.append(label)
    spans = pa.array(spans, pa.large_string())
    has_letter = pc.match_substring_regex(spans, _LETTER).to_numpy(zero_copy_only=False)
    return spans.filter(has_letter), np.array(labels, np.int64)[has_letter]


def _iter_subword_buckets(
    texts: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield subword buckets in bounded chunks of (first text index, buckets, per-text offsets)."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    data = np.insert(_LETTER_BYTES.astype(np.uint8)[data], offsets, 0x20)
    offsets = offsets + np.arange(len(offsets))
    for start in range(0, len(data) - 1, _STEP_BYTES):
        chunk = data[start : start + _STEP_BYTES + _SUBWORD_BYTES[-1] - 1]
        first_row = np.searchsorted(offsets, start, "right") - 1
        chunk_offsets = (
            offsets[first_row : np.searchsorted(offsets, start + _STEP_BYTES) + 1]
            - start
        )
        is_letter = chunk != 0x20
        ngrams = chunk.astype(np.uint64)
        within_word = is_letter[:-1] | is_letter[1:]
        for size in _SUBWORD_BYTES:
            ngrams = ngrams[:-1] << np.uint64(8) | chunk[size - 1 :]
            if size > 2:
                within_word = within_word[:-1] & is_letter[size - 2 : -1]
            positions = np.flatnonzero(within_word[:_STEP_BYTES])
            buckets = ngrams[positions] * GOLDEN_GAMMA >> np.uint64(64 - _BUCKET_BITS)
            yield first_row, buckets.view(np.int64), np.searchsorted(
                positions, chunk_offsets
            )


def _train(
    spans: pa.Array,
    labels: np.ndarray,
    n_labels: int,
    dimensions: int,
    epochs: int,
    rng: np.random.Generator,
    learning_rate: float = 0.5,
) -> np.ndarray:
    """Run SGD with one span per step and linear learning rate decay; return the model's table."""
    buckets, offsets = _subwords_by_text(spans)
    shape = (1 << _BUCKET_BITS, dimensions)
    embeddings = rng.uniform(-1 / dimensions, 1 / dimensions, shape).astype(np.float32)
    output_weights = np.zeros((dimensions, n_labels), np.float32)
    # Balance sampling across languages, with a minimum step count so small samples train enough.
    n_steps = max(epochs * len(labels), 4000) * (n_labels > 1)
    if n_steps:
        sample_weights = 1 / np.bincount(labels)[labels]
        for step, span_index in enumerate(
            rng.choice(len(labels), n_steps, p=sample_weights / sample_weights.sum())
        ):
            rows = buckets[offsets[span_index] : offsets[span_index + 1]]
            rows, counts = np.unique(rows, return_counts=True)
            frequencies = (counts / counts.sum()).astype(np.float32)
            vectors = embeddings[rows]
            hidden = frequencies @ vectors
            error = _softmax(hidden @ output_weights)
            error[labels[span_index]] -= 1
            error *= learning_rate * (1 - step / n_steps)
            embeddings[rows] = vectors - np.outer(frequencies, output_weights @ error)
            output_weights -= np.outer(hidden, error)
    seen = np.bincount(buckets, minlength=len(embeddings)) > 0
    return np.column_stack([embeddings @ output_weights * seen[:, None], seen]).astype(
        np.float32
    )


def _subwords_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buckets = [np.zeros(0, np.int32)]
    text_ids = [np.zeros(0, np.int32)]
    for first_row, chunk_buckets, offsets in _iter_subword_buckets(texts):
        buckets.append(chunk_buckets.astype(np.int32))
        chunk_text_ids = np.arange(
            first_row, first_row + len(offsets) - 1, dtype=np.int32
        )
        text_ids.append(np.repeat(chunk_text_ids, np.diff(offsets)))
    buckets = np.concatenate(buckets)
    text_ids = np.concatenate(text_ids)
    sizes = np.bincount(text_ids, minlength=len(texts))
    return buckets[np.argsort(text_ids, kind="stable")], sizes_to_offsets(sizes)


def _calibrate(
    model: LanguageModel, spans: pa.Array, labels: np.ndarray, target_precision: float
) -> LanguageModel:
    """Fit logit scaling by maximum likelihood, then set thresholds for the target precision."""
    means, counts = model.means(spans)
    # Label smoothing stops an error-free sample from driving the temperature to zero.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def loss(candidate: LanguageModel) -> float:
        return -(targets * np.log(candidate.probabilities(means, counts) + 1e-12)).sum()

    grid = product(np.geomspace(0.1, 10, 17), (0, 10, 30, 100, 300))
    model = min(
        (replace(model, temperature=t, half_trust=h) for t, h in grid), key=loss
    )
    probs = model.probabilities(means, counts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = (probs.argmax(axis=1) == labels)[order]
    valid_cutoffs = np.flatnonzero(
        np.cumsum(is_correct) >= target_precision * np.arange(1, len(is_correct) + 1)
    )
    min_score = probs[order[valid_cutoffs[-1]]].max() if len(valid_cutoffs) else 1.0
    if is_correct.mean() >= target_precision:
        min_score = min(min_score, 0.5)
    return replace(
        model,
        least_score=float(min_score),
        least_familiarity=float(np.quantile(means[:, -1], 1 - target_precision)) * 0.9,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
