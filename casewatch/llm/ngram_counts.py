"""Corpus-wide n-gram counts for every token, without a row per token or a broadcast model.

Texts are tokenised once into *blocks* of about a million tokens. For each n-gram order, every block
sends its distinct n-gram hashes and local counts to the *shards* that own those hash ranges. Each
shard sums the counts and returns the totals in request order, so responses can omit the keys.

The most frequent n-grams occur in every block. To limit skew, each task receives requests from at
most one *cohort* of blocks. With multiple cohorts, *relays* pre-aggregate each cohort's requests
and forward them, as in a tree aggregate. An n-gram then reaches its shard once per cohort and role.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from casewatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    pack_binary_array,
    encode_varints,
    run_start_mask,
    to_contiguous_array,
    unlisted,
    unpack_binary_array,
    decode_varints,
)
from casewatch.llm.tasks import Columns, map_batches, map_groups, slice_text_batches
from casewatch.llm.words import Words

_BLOCK_SCHEMA = (
    "role int, n_texts bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "vocabulary binary, tokens binary"
)
_REQUEST_SCHEMA = "shard int, block bigint, role int, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "block bigint, shard int, counts binary, retained_counts binary, n_types bigint"
)

# monotonically_increasing_id() stores the partition id above this many row-number bits.
_ROW_BITS = 33

# Sentinel hashes for the begin-of-text and end-of-text markers, which are not real words.
_BEGIN, _END = np.uint64(1), np.uint64(2)


class Role(IntEnum):
    """How a text is used. The training set consists of the retained and deleted texts."""

    RETAINED = 0
    DELETED = 1
    SCORED_ONLY = 2


class Block:
    """The decoded tokens of one row from ``build_token_blocks``."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.role = Role(row["role"][0].as_py())
        self.doc_ids = to_contiguous_array(row["doc_ids"]).flatten()
        self.offsets = sizes_to_offsets(unlisted(row["lengths"])[0])
        self._hashes = unpack_binary_array(row["vocabulary"], np.uint64)[0][
            decode_varints(row["tokens"])
        ]

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        keys = mix64(self._hashes)
        for _ in range(order - 1):
            keys = mix64(self.previous(keys, _BEGIN) * GOLDEN_GAMMA + self._hashes)
        return keys

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted


def build_token_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenise ``doc_id`` and ``text`` rows into blocks that each have a single ``role``.

    A text's tokens are its ASCII-lowercased words followed by an end marker. Materialise the
    result to keep the block ids stable.
    """
    blocks = map_batches(
        texts, partial(_accumulate_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def map_blocks(
    rows: DataFrame, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each block's rows, colocating blocks from the same source partition."""
    return map_groups(
        rows, ["block"], work, schema, turn=shiftright("block", _ROW_BITS)
    )


def count_ngrams(
    blocks: DataFrame, order: int, n_shards: int, n_cohorts: int
) -> DataFrame:
    """Return the training counts of each block's distinct n-grams, per shard and in hash order.

    There are ``n_shards`` shards per cohort. Deleted blocks also get ``retained_counts``. The sum
    of ``n_types`` over all rows is the number of distinct n-grams in the training set.
    """
    emit_requests = partial(_emit_count_requests, order=order, n_shards=n_shards)
    requests = map_batches(blocks, emit_requests, _REQUEST_SCHEMA)
    responses = (
        _count_via_relays(requests, n_shards, n_cohorts)
        if n_cohorts > 1
        else _answered(requests)
    )
    return responses.withColumn("order", lit(order))


def get_counts_per_token(
    rows: pa.Table, max_order: int, column: str
) -> tuple[Block, list[np.ndarray]]:
    """Return a block and its per-token counts for each order, given its row and all responses."""
    block = Block(rows.filter(pc.is_null(rows["order"])))
    counts = []
    responses = rows.select(["order", "shard", column])
    for order in range(1, max_order + 1):
        encoded_counts = responses.filter(pc.equal(responses["order"], order)).sort_by(
            "shard"
        )[column]
        counts.append(decode_varints(encoded_counts)[_dense_rank(block.keys(order))])
    return block, counts


def _answered(questions: DataFrame) -> DataFrame:
    return map_groups(
        questions, ["shard"], _resolve_requests, _RESPONSE_SCHEMA, turn=col("shard")
    )


def _count_via_relays(questions: DataFrame, n_shards: int, n_cohorts: int) -> DataFrame:
    """Resolve count requests through one relay per role, cohort and hash range."""
    cohort = pmod(xxhash64("block"), lit(n_cohorts))
    relay = col("relay")
    relay_id = (col("role") * n_cohorts + cohort) * n_shards + col("shard")
    routed_requests = questions.withColumn("relay", relay_id)
    merge = partial(_merge_requests, n_shards=n_shards * n_cohorts)
    responses = _answered(
        map_groups(routed_requests, ["relay"], merge, _REQUEST_SCHEMA, turn=relay)
    )
    messages = routed_requests.unionByName(
        responses.withColumnRenamed("block", "relay"), allowMissingColumns=True
    )
    return map_groups(
        messages, ["relay"], _forward_responses, _RESPONSE_SCHEMA, turn=relay
    )


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    sort_indices = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[sort_indices] = (
        np.cumsum(run_start_mask(keys[sort_indices]), dtype=np.int32) - 1
    )
    return ranks


def _accumulate_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[Columns]:
    buffers: dict[int, list[pa.RecordBatch]] = defaultdict(list)
    for batch in slice_text_batches(batches, slice_bytes=block_bytes // 8 + 1):
        for role in batch["role"].unique().to_pylist():
            buffers[role].append(batch.filter(pc.equal(batch["role"], role)))
            if sum(chunk.nbytes for chunk in buffers[role]) >= block_bytes:
                yield _block(role, buffers.pop(role))
    yield from (_block(role, chunks) for role, chunks in buffers.items())


def _block(role: int, chunks: list[pa.RecordBatch]) -> Columns:
    hashes, lengths = [], []
    for chunk in chunks:
        words = Words.of(pc.ascii_lower(chunk["text"]))
        hashes.append(np.insert(words.hashes(), words.offsets[1:], _END))
        lengths.append(words.counts + 1)
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    tokens = encoded.indices.to_numpy()
    doc_ids = pa.concat_arrays([chunk["doc_id"] for chunk in chunks]).to_pylist()
    return [
        [role],
        [len(doc_ids)],
        [len(tokens)],
        [doc_ids],
        [np.concatenate(lengths)],
        pack_binary_array(vocabulary, [0, len(vocabulary)]),
        encode_varints(tokens, [0, len(tokens)]),
    ]


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[Columns]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        keys, counts = np.unique(Block(row).keys(order), return_counts=True)
        yield _shard_requests(row["block"][0], row["role"][0], keys, counts, n_shards)


def _merge_requests(questions: pa.Table, n_shards: int) -> Columns:
    keys, ranks = np.unique(
        unpack_binary_array(questions["keys"], np.uint64)[0], return_inverse=True
    )
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, ranks, decode_varints(questions["counts"]))
    return _shard_requests(
        questions["relay"][0], questions["role"][0], keys, counts, n_shards
    )


def _shard_requests(
    requester_id: pa.Scalar,
    role: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
) -> Columns:
    """Range-partition sorted, distinct keys and their counts into one row per non-empty shard."""
    shards = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )
    shard_starts = np.flatnonzero(run_start_mask(shards))
    offsets = np.append(shard_starts, len(keys))
    requester_columns = pa.repeat(requester_id, len(shard_starts)), pa.repeat(
        role, len(shard_starts)
    )
    return [
        shards[shard_starts],
        *requester_columns,
        pack_binary_array(keys, offsets),
        encode_varints(counts, offsets),
    ]


def _resolve_requests(questions: pa.Table) -> Columns:
    keys, offsets = unpack_binary_array(questions["keys"], np.uint64)
    ranks = _dense_rank(keys)
    counts = decode_varints(questions["counts"])
    roles = questions["role"].to_numpy()
    sizes = np.diff(offsets)
    is_training = np.repeat(roles != Role.SCORED_ONLY, sizes)
    is_deleted = np.repeat(roles == Role.DELETED, sizes)

    totals = np.zeros(ranks.max() + 1, np.int64)
    np.add.at(totals, ranks[is_training], counts[is_training])
    training_counts = encode_varints(totals[ranks], offsets)
    n_types = np.count_nonzero(totals) * (np.arange(len(questions)) == 0)

    np.subtract.at(totals, ranks[is_deleted], counts[is_deleted])
    retained_counts = encode_varints(
        totals[ranks[is_deleted]], sizes_to_offsets(sizes * (roles == Role.DELETED))
    )
    return [
        to_contiguous_array(questions["block"]),
        to_contiguous_array(questions["shard"]),
        training_counts,
        retained_counts,
        n_types,
    ]


def _forward_responses(rows: pa.Table) -> Columns:
    """Fan out a relay's shard responses to the blocks that requested them."""
    requests = rows.filter(pc.is_valid(rows["block"]))
    responses = rows.filter(pc.is_null(rows["block"])).sort_by("shard")
    keys, offsets = unpack_binary_array(requests["keys"], np.uint64)
    ranks = _dense_rank(keys)

    def fan_out_counts(column: str) -> pa.Array:
        counts = decode_varints(responses[column])
        return (
            encode_varints(counts[ranks], offsets)
            if len(counts)
            else pack_binary_array(counts, 0 * offsets)
        )

    n_types = pc.sum(responses["n_types"]).as_py() * (np.arange(len(requests)) == 0)
    routing_columns = to_contiguous_array(requests["block"]), to_contiguous_array(
        requests["shard"]
    )
    return [
        *routing_columns,
        fan_out_counts("counts"),
        fan_out_counts("retained_counts"),
        n_types,
    ]
