"""Find and remove exact and near-duplicate passages across documents.

1. *Seeds* are word k-mers, sampled by winnowing so that both copies of a passage select the same
   ones. Dense edits can break all of them, so *short seeds* are also taken at every position. The
   longer seeds still identify the source when all the short ones are common phrases.
2. Each seed is joined to its first occurrence in the corpus. A passage shared by a million
   documents therefore produces a million matches rather than one per pair.
3. Matches between a document and each source are chained with a gap penalty.
4. The source words around the chains are joined to the document once and aligned with it.
5. An exact-match pass follows, because all of a passage's seeds may first occur elsewhere, as in
   text made of common phrases. Where a run of shared seeds includes a word not yet covered by a
   passage, every k-mer of the minimum passage length is also joined to its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.columns import quoted
from casewatch.llm.arrays import (
    ranges_to_mask,
    to_list_array,
    offsets_to_segment_ids,
    run_start_mask,
    unlisted,
    flatten_struct_lists,
    rolling_sums,
)
from casewatch.llm.chaining import Flanks, Match, bridge_chain, chain_matches, extend_alignments
from casewatch.llm.seeds import (
    SEED_SCHEMA,
    Anchors,
    anchors_by_document,
    merge_matches,
    find_minimisers,
    build_seed_batch,
    filter_supported_matches,
)
from casewatch.llm.short_seeds import find_short_anchors
from casewatch.llm.tables import select_id_and_text, deduplicate_by_id, saved, staging
from casewatch.llm.tasks import Columns, map_each_batch, map_texts
from casewatch.llm.words import Words, hash_windows
from casewatch.operators.frames import evaluate_once

_MATCH_FIELDS = ("source_id", "start", "end", "source_start", "source_end")
_MATCH = ", ".join(f"{name} bigint" for name in _MATCH_FIELDS)
_SHORT_MATCH_SCHEMA = f"doc_id bigint, short_matches array<struct<{_MATCH}>>"
_CHAIN = "source_id bigint, window_start int, window_words int, matches array<int>"
_PASSAGE = (
    "source_id bigint, start_word int, end_word int, source_start_word int, source_end_word int, "
    "edits int"
)
_CANDIDATE_SCHEMA = (
    f"doc_id bigint, chains array<struct<{_CHAIN}>>, stretches array<struct<start int, end int>>"
)
_ALIGNED_SCHEMA = (
    f"doc_id bigint, passages array<struct<{_PASSAGE}>>, long_seeds array<struct<{SEED_SCHEMA}>>"
)


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for detecting repeated passages.

    A passage has at least ``min_words`` words and at most one edit per ``words_per_edit`` words.
    Any ``seed_words + seed_window - 1`` consecutive unchanged words contain a seed. ``gap_cost`` is
    the chaining penalty per skipped word. More than ``max_gap_edits`` between seeds ends a passage.
    """

    min_words: int = 50
    words_per_edit: int = 5
    seed_words: int = 8
    seed_window: int = 7
    gap_cost: float = 0.1
    max_gap_edits: int = 12

    def __post_init__(self) -> None:
        if self.seed_words + self.seed_window - 1 > self.min_words:
            raise ValueError("a passage of min_words must be long enough to hold a seed")

    @property
    def reach(self) -> int:
        """Maximum words to align beyond a chain, enough to extend one seed into a passage."""
        return 2 * self.min_words

    @property
    def short_seed_words(self) -> int:
        """Number of consecutive unchanged words guaranteed in a passage, wherever edits fall."""
        sizes = range(self.min_words, self.min_words + self.words_per_edit)
        return max(min(size // (size // self.words_per_edit + 1) for size in sizes), 1)


def find_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find passages that each document shares with a source document of lower ``doc_id``.

    Returns ``doc_id``, ``source_id``, the word range in each (zero-based, end-exclusive) and the
    number of word ``edits``. Passages may overlap. When documents share ``min_words`` consecutive
    words, passages fully cover those words in all but at most one of the documents.

    Words are compared exactly and texts are not truncated. Repeats within a document and null or
    empty texts produce no passages. Rows are deduplicated by id, rows with a null id are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    return _find_passages(select_id_and_text(deduplicate_by_id(documents)), settings)


def remove_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Deduplicate documents by id and remove ``find_repeated_passages`` matches from ``text``.

    Adds or replaces ``removed_words`` and the ``passages`` array; all other columns pass through.
    Texts with no repeated passages, including nulls, are unchanged. A full duplicate becomes empty.
    """
    documents = deduplicate_by_id(documents)
    passages = _find_passages(select_id_and_text(documents), settings)
    passage = F.struct("start_word", "end_word", "source_id", "source_start_word", "edits")
    passages_by_doc = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(passage)).alias("passages"))
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    affected_text = F.when(F.col("passages").isNotNull(), F.make_valid_utf8("row.text"))
    remove_ranges_udf = F.arrow_udf(_remove_word_ranges, "text string, removed_words bigint")
    derived_columns = {
        "text": F.coalesce("cut.text", "row.text"),
        "removed_words": F.col("cut.removed_words"),
        "passages": F.coalesce("passages", F.array()),
    }
    columns = {name: F.col(f"row.{quoted(name)}") for name in documents.columns} | derived_columns
    joined = rows.join(passages_by_doc.hint("merge"), "doc_id", "left")
    # A downstream filter would otherwise re-evaluate the UDF for every text in a second worker.
    cleaned = evaluate_once(joined, "cut", remove_ranges_udf(affected_text, "passages.start_word", "passages.end_word"))
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def _find_passages(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    steps = _match_short_seeds, _extract_seeds, _build_chains, _align_batch, _merge_long_seeds
    match_short, extract_seeds, build_chains, align, merge = (partial(step, settings=settings) for step in steps)
    with staging() as stage:
        with staging() as stage_temporary:
            seed_size = settings.short_seed_words
            matched = find_short_anchors(texts, seed_size, stage_temporary, match_short, _SHORT_MATCH_SCHEMA)
            short_matches = stage(matched.where("size(short_matches) > 0"))
        with staging() as stage_temporary:
            seeds = stage_temporary(map_texts(texts, extract_seeds, SEED_SCHEMA))
            anchors = anchors_by_document(seeds, stage_temporary)
            coalesced_arrays = {name: F.coalesce(name, F.array()) for name in ("anchors", "short_matches")}
            joined = anchors.join(short_matches.hint("merge"), "doc_id", "full").withColumns(coalesced_arrays)
            candidates = stage(map_each_batch(joined, build_chains, _CANDIDATE_SCHEMA))
        chains = stage(_join_source_words(candidates, texts)).hint("merge")
        with_chains = candidates.drop("chains").join(chains, "doc_id", "left")
        with_texts = with_chains.join(texts.hint("merge"), "doc_id")
        aligned = stage(map_texts(with_texts, align, _ALIGNED_SCHEMA))

        long_anchors = anchors_by_document(aligned.select(F.inline("long_seeds")), stage)
        exact_passages = map_each_batch(long_anchors, merge, f"doc_id bigint, {_PASSAGE}")
        return saved(aligned.select("doc_id", F.inline("passages")).union(exact_passages))


def _join_source_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    sources = map_texts(texts, _hash_words, "source_id bigint, words array<int>")
    window = F.slice("words", F.col("window_start") + 1, "window_words").alias("window")
    chain = F.struct("source_id", "window_start", "matches", window)
    return (
        candidates.select("doc_id", F.inline("chains"))
        .join(sources.hint("merge"), "source_id")
        .select("doc_id", chain.alias("chain"))
        .groupBy("doc_id")
        .agg(F.collect_list("chain").alias("chains"))
    )


def _match_short_seeds(batch: pa.RecordBatch, settings: PassageSettings) -> Columns:
    """Return each document's short-seed runs, dropping isolated runs too short for a passage.

    An edit breaks at most k seeds of k words, which gives a minimum length for a passage's only run.
    """
    seed_size, words_per_edit = settings.short_seed_words, settings.words_per_edit
    lengths = range(settings.min_words, settings.min_words + words_per_edit)
    min_single_run = min(settings.seed_words, *(n - seed_size * (n // words_per_edit) for n in lengths))
    rows, *columns = filter_supported_matches(Anchors.of(batch).matches(seed_size), min_single_run, settings.reach).T
    matches = pa.record_batch(dict(zip(_MATCH_FIELDS, columns))).to_struct_array()
    return [batch["doc_id"], to_list_array(matches, np.searchsorted(rows, np.arange(len(batch) + 1)))]


def _extract_seeds(batch: pa.RecordBatch, settings: PassageSettings) -> Columns:
    words = Words.of(batch["text"])
    kmers = hash_windows(words.hashes(), settings.seed_words)
    positions = find_minimisers(kmers, words.offsets, settings.seed_words, settings.seed_window)
    return build_seed_batch(positions, kmers, words.offsets, batch["doc_id"]).columns


def _build_chains(batch: pa.RecordBatch, settings: PassageSettings) -> Columns:
    """Return each document's chains and the spans long enough to contain an exact duplicate.

    Chains are grouped by the window of source words needed to align them.
    """
    anchors, chains = Anchors.of(batch), [[] for _ in range(len(batch))]
    cross_doc_anchors = anchors.borrowed(batch["doc_id"]).thinned(settings.min_words)
    rows, fields = flatten_struct_lists(batch["short_matches"])
    short_matches = np.column_stack([rows, *(field.to_numpy() for field in fields)])
    runs = merge_matches(np.vstack([cross_doc_anchors.matches(settings.seed_words), short_matches])).tolist()
    for (row, source_id), source_runs in groupby(runs, key=lambda run: run[:2]):
        source_chains = chain_matches([Match(*run[2:]) for run in source_runs], settings.gap_cost)
        chains[row].extend((source_id, *window) for window in _iter_source_windows(source_chains, settings.reach))

    rows, first, last = anchors.stretches(settings.seed_window)
    margin = settings.seed_window - 1
    start, end = np.maximum(first - margin, 0), last + settings.seed_words + margin
    is_long = end - start >= settings.min_words
    spans = pa.record_batch({"start": start[is_long], "end": end[is_long]}).to_struct_array()
    offsets = np.searchsorted(rows[is_long], np.arange(len(batch) + 1))
    return [batch["doc_id"], chains, to_list_array(spans, offsets)]


def _iter_source_windows(chains: list[list[Match]], reach: int) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (start, size, matches) for each merged source window within ``reach`` of a chain.

    Periodic text produces thousands of chains to the same position, so they share one window. Each
    match is flattened to five integers: its index in the chain and its four endpoints.
    """
    windows = []
    for chain in sorted(chains, key=lambda chain: chain[0].source_start):
        start, end = max(chain[0].source_start - reach, 0), chain[-1].source_end + reach
        if not windows or start > windows[-1][1]:
            windows.append([start, end, []])
        windows[-1][1] = max(windows[-1][1], end)
        for index, match in enumerate(chain):
            windows[-1][2] += index, *match[:4]
    return ((start, end - start, matches) for start, end, matches in windows)


def _hash_words(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    return [batch["doc_id"], to_list_array(words.hashes().astype(np.int32), words.offsets)]


def _align_batch(batch: pa.RecordBatch, settings: PassageSettings) -> Columns:
    """Return each document's aligned passages and the long seeds for the exact-match pass."""
    words = Words.of(batch["text"])
    hashes, offsets = words.hashes(), words.offsets
    chain_passages = _extract_chain_passages(batch["chains"], hashes.astype(np.int32), offsets, settings)
    rows, *fields = _drop_nested_passages(chain_passages).T
    is_uncovered = ~ranges_to_mask(offsets[rows] + fields[1], offsets[rows] + fields[2], len(hashes))
    passage_batch = pa.record_batch(fields, [field.split()[0] for field in _PASSAGE.split(",")])
    passages = to_list_array(passage_batch.to_struct_array(), np.searchsorted(rows, np.arange(len(batch) + 1)))

    rows, bounds = flatten_struct_lists(batch["stretches"])
    starts, ends = (np.minimum(offsets[rows] + bound.to_numpy(), offsets[rows + 1]) for bound in bounds)
    seed_size = settings.min_words
    all_shared = rolling_sums(ranges_to_mask(starts, ends, len(hashes)), seed_size) == seed_size
    positions = np.flatnonzero(all_shared & (rolling_sums(is_uncovered, seed_size) > 0))
    positions = positions[positions + seed_size <= offsets[np.searchsorted(offsets, positions, "right")]]
    seeds = build_seed_batch(positions, hash_windows(hashes, seed_size), offsets, batch["doc_id"])
    long_seeds = to_list_array(seeds.to_struct_array(), np.searchsorted(positions, offsets))
    return [batch["doc_id"], passages, long_seeds]


def _extract_chain_passages(
    chains: pa.Array, words: np.ndarray, offsets: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Align chains into rows of (row, source id, start, end, source start, source end, edits)."""
    rows, (source_ids, window_starts, *list_fields) = flatten_struct_lists(chains)
    (match_values, match_offsets), (source, window_offsets) = map(unlisted, list_fields)
    match_values, window_ids = match_values.reshape(-1, 5), offsets_to_segment_ids(match_offsets // 5)
    # During alignment, positions index into the batch's concatenated words and source windows.
    doc_origins, source_origins = offsets[rows], window_offsets[:-1] - window_starts.to_numpy()
    origins = np.column_stack([*[doc_origins] * 2, *[source_origins] * 2, np.zeros_like(rows)])
    matches = np.pad(match_values[:, 1:], ((0, 0), (0, 1))) + origins[window_ids]
    chain_starts, passages = _align_chain_gaps(words, source, matches, match_values[:, 0] == 0, settings)
    window_ids = window_ids[chain_starts]

    starts, ends, source_starts, source_ends, _ = passages.T
    rows, reach, words_per_edit = rows[window_ids], settings.reach, settings.words_per_edit
    before = Flanks.before(words, starts, offsets[rows], reach)
    source_before = Flanks.before(source, source_starts, window_offsets[window_ids], reach)
    after = Flanks.after(words, ends, offsets[rows + 1], reach)
    source_after = Flanks.after(source, source_ends, window_offsets[window_ids + 1], reach)
    left = extend_alignments(before, source_before, words_per_edit)
    right = extend_alignments(after, source_after, words_per_edit)
    extensions = np.column_stack([-left[0], right[0], -left[1], right[1], left[2] + right[2]])
    passages = passages + extensions - origins[window_ids]
    records = np.column_stack([rows, source_ids.to_numpy()[window_ids], passages])
    return records[passages[:, 1] - passages[:, 0] >= settings.min_words]


def _align_chain_gaps(
    words: np.ndarray,
    source: np.ndarray,
    matches: np.ndarray,
    is_chain_start: np.ndarray,
    settings: PassageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Align the gaps within chains and return each passage's chain start index and fields."""
    chain_starts = np.flatnonzero(is_chain_start)
    sizes = np.diff(chain_starts, append=len(matches))
    texts = memoryview(words), memoryview(source)
    limits = settings.words_per_edit, settings.max_gap_edits
    bridged = []
    for start, size in zip(chain_starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        chain = [Match(*match) for match in matches[start : start + size].tolist()]
        bridged.extend((start, *passage) for passage in bridge_chain(*texts, chain, *limits))
    singletons, bridged = chain_starts[sizes == 1], np.array(bridged, np.int64).reshape(-1, 6)
    return np.append(singletons, bridged[:, 0]), np.vstack([matches[singletons], bridged[:, 1:]])


def _drop_nested_passages(passages: np.ndarray) -> np.ndarray:
    """Drop passages nested in another of the same document, breaking ties by lowest source id."""
    rows, source_ids, starts, ends, *rest = passages.T
    order = np.lexsort((*rest[::-1], source_ids, -ends, starts, rows))
    return passages[order[run_start_mask(np.maximum.accumulate((rows[order] << 32) + ends[order]))]]


def _merge_long_seeds(batch: pa.RecordBatch, settings: PassageSettings) -> Columns:
    matches = Anchors.of(batch).borrowed(batch["doc_id"]).matches(settings.min_words)
    rows, *columns = matches.T
    return [batch["doc_id"].take(rows), *columns, np.zeros_like(rows)]


def _remove_word_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove word ranges from non-null texts and return each text with its removed word count."""
    cleaned_texts, removed_counts = [None] * len(texts), np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False)):
        words = Words.of(texts[row : row + 1])
        keep_mask = np.ones(len(words.starts), bool)
        for start, end in zip(starts[row].as_py(), ends[row].as_py()):
            keep_mask[start:end] = False
        cleaned_texts[row], removed_counts[row] = _join_remaining_text(words, keep_mask), np.count_nonzero(~keep_mask)
    columns = [pa.array(cleaned_texts, pa.string()), pa.array(removed_counts)]
    return pa.StructArray.from_arrays(columns, ["text", "removed_words"])


def _join_remaining_text(words: Words, keep_mask: np.ndarray) -> str:
    """Join the retained spans with a newline if the removed text had one, otherwise a space."""
    edges = np.flatnonzero(np.diff(keep_mask, prepend=False, append=False))
    text, parts, previous_end = words.data.tobytes(), [], 0
    for start, end in zip(words.starts[edges[::2]], words.ends[edges[1::2] - 1]):
        parts += [b"\n" if b"\n" in text[previous_end:start] else b" ", text[start:end]]
        previous_end = end
    return b"".join(parts[1:]).decode()
