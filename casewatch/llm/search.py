"""Exact top-k inner-product search with Fagin's threshold algorithm.

Queries and vectors are hash-partitioned into blocks, and every query block is paired with every
vector block. Within a pair, the vectors are sorted by each dimension and the lists are scanned in
lockstep: descending where the query component is non-negative, ascending otherwise. Each vector
encountered is scored in full. The values at the current depth give an upper bound on the score of
any unseen vector, so a query stops once that bound is below its k-th score. The top-k results of
all blocks are then merged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
)

from casewatch.llm.arrays import offsets_to_segment_ids, concat_ranges, unlisted
from casewatch.llm.tasks import Columns, map_groups
from casewatch.operators.ranking import top_per_group

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_SCORE_SENTINEL = np.iinfo(np.int64).min
_QUERY_BATCH_SIZE = 256


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops vectors that are null, have a null or non-finite component, or have a norm large enough
    that a score could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return embeddings.filter(squared_norm < 2.0**62).select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("vector")
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by ``quantise``; other
    columns are ignored. Ties are broken by the smaller ``vec_id``, and a query with fewer than
    ``k`` candidates returns them all. Rows with a null id, vector or component are dropped. Shorter
    vectors, including empty ones, are zero-padded. For duplicate ids, the lexicographically
    greatest vector is used. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    n_query_blocks, n_blocks = (
        df.count() // block_rows + 1 for df in (queries, vectors)
    )

    def assign_block(count: int) -> Column:
        return pmod(F.hash("vec_id"), lit(count))

    def explode_blocks(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    columns = ("vec_id", "vector", "is_query", "query_block", "block")
    query_rows = queries.select(
        "*", lit(True), assign_block(n_query_blocks), explode_blocks(n_blocks)
    )
    vector_rows = vectors.select(
        "*", lit(False), explode_blocks(n_query_blocks), assign_block(n_blocks)
    )
    search_fn = partial(_search_block, k=k, exclude_self=exclude_self)
    group_index = col("query_block").cast("bigint") * n_blocks + col("block")
    hits = map_groups(
        query_rows.union(vector_rows).toDF(*columns),
        columns[-2:],
        search_fn,
        _HIT_SCHEMA,
        group_index,
    )
    return top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", col("position").cast("int").alias("rank"), "vec_id", "score"
    )


class SortedLists:
    """Index over a block of integer vectors, with one value-sorted list of rows per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.n_scored = 0

    def best(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and scores of each query's top ``k`` rows.

        Ties are broken by the lower row index. All queries scan the lists together, so new rows
        can be scored with a single matrix product.
        """
        n_rows = len(self.vectors)
        active = np.arange(len(queries))
        seen = np.zeros(n_rows, bool)
        hits = np.zeros((3, 0), np.int64)
        kth_score = np.full(len(queries), _SCORE_SENTINEL)
        depth = 0
        while len(active) and not seen.all():
            prev_depth = depth
            depth = min(n_rows, max(k, 2 * depth))
            weights = queries[active]
            top_rows = self.rows[::-1][prev_depth:depth, (weights >= 0).any(axis=0)]
            bottom_rows = self.rows[prev_depth:depth, (weights < 0).any(axis=0)]
            new_rows = np.union1d(top_rows, bottom_rows)
            new_rows = new_rows[~seen[new_rows]]
            seen[new_rows] = True

            scores = _compute_inner_products(weights, self.vectors[new_rows]).astype(
                np.int64
            )
            self.n_scored += scores.size
            min_scores = kth_score[active]
            if len(new_rows) >= k:
                min_scores = np.maximum(
                    min_scores, np.partition(scores, -k, axis=1)[:, -k]
                )
            query_idx, col_idx = np.nonzero(scores >= min_scores[:, None])
            candidates = np.stack(
                [active[query_idx], new_rows[col_idx], scores[query_idx, col_idx]]
            )
            hits, ranks = _select_top_k(np.hstack([hits, candidates]), k)
            kth_score[hits[0, ranks == k - 1]] = hits[2, ranks == k - 1]

            frontier = np.where(
                weights >= 0, self.values[-depth], self.values[depth - 1]
            )
            terms = weights.astype(np.float64) * frontier
            # The margin covers rounding error. Continue on equality, as an unseen row may win a tie.
            upper_bound = terms.sum(axis=1) + 1e-9 * np.abs(terms).sum(axis=1)
            active = active[upper_bound >= kth_score[active]]
        return tuple(hits)


def _select_top_k(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` (query, row, score) columns per query and their zero-based ranks."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    return hits[:, ranks < k], ranks[ranks < k]


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 path when it is lossless."""
    score_bound = float(np.abs(queries).sum(axis=1).max()) * np.abs(vectors).max(
        initial=0
    )
    dtype = np.float64 if score_bound < 2**53 else np.int64
    return queries.astype(dtype) @ vectors.astype(dtype).T


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    has_no_nulls = forall("vector", lambda x: x.isNotNull())
    return df.filter(col("vec_id").isNotNull() & has_no_nulls).select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )


def _search_block(tile: pa.Table, k: int, exclude_self: bool) -> Columns:
    n_dims = max(1, pc.max(pc.list_value_length(tile["vector"])).as_py())
    query_ids, queries = _to_padded_matrix(tile.filter(tile["is_query"]), n_dims)
    vec_ids, vectors = _to_padded_matrix(
        tile.filter(pc.invert(tile["is_query"])), n_dims
    )
    index = SortedLists(vectors)
    hits = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_idx, row_idx, scores = index.best(
            queries[start : start + _QUERY_BATCH_SIZE], k + exclude_self
        )
        hits.append(np.stack([query_ids[start + query_idx], vec_ids[row_idx], scores]))
    hits = np.hstack(hits)
    return list(hits[:, hits[0] != hits[1]] if exclude_self else hits)


def _to_padded_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors zero-padded to ``n_dims``."""
    ids, (values, offsets) = table["vec_id"].to_numpy(), unlisted(table["vector"])
    matrix = np.zeros((len(ids), n_dims), np.int64)
    matrix[
        offsets_to_segment_ids(offsets),
        concat_ranges(np.zeros_like(ids), np.diff(offsets)),
    ] = values
    unique_ids, indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        desc_order = np.lexsort(matrix.T[::-1])[::-1]
        indices = desc_order[np.unique(ids[desc_order], return_index=True)[1]]
    return unique_ids, matrix[indices]
