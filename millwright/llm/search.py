"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is a term, whose postings are the rows' integer weights in that dimension. Corpus rows are
hash-partitioned into shards and queries into blocks, both of bounded size. Each task scans one shard in id order, one
page of rows at a time. For each page:

1. Compute an upper bound on each term's contribution to a query's score.
2. Mark as non-essential the lowest-bound terms, which together cannot exceed the query's k-th best score.
3. Traverse the postings of the essential terms for all rows.
4. Probe the remaining terms in descending order of bound, only for rows that can still reach the top k.

The per-shard results are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.corpus import deduplicate_by_key
from millwright.llm.tasks import arrow_schema, expand_counts, list_values

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_NO_SCORE = np.iinfo(np.int64).min
_PAGE_ROWS = 2_048
_QUERY_BATCH_SIZE = 256


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``weights``, computed as ``floor(scale * x)`` for each component of ``embedding``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(
        F.forall(vector, lambda x: F.abs(x) < math.inf)
    )
    weights = F.transform(vector, lambda x: F.floor(x * scale))
    return valid_embeddings.select(
        F.col("vec_id").cast("long"), weights.alias("weights")
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_queries: int = 2_048,
) -> DataFrame:
    """Return up to ``k`` top-scoring corpus rows per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have the output schema of :func:`quantise`. Self-matches by id are excluded, and ties go to the smaller
    id. Shorter vectors, including empty ones, are zero-padded. Vectors with a null id are dropped, and duplicate ids
    keep the greatest vector. The search fails if the weights are large enough that a score could overflow 64 bits.
    """
    queries, corpus = (
        deduplicate_by_key(df.select("vec_id", "weights").dropna(), "vec_id")
        for df in (queries, corpus)
    )
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_shards = max(1, math.ceil(corpus.count() / shard_rows))
    schema = arrow_schema(_HITS_SCHEMA)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table(_search_shard(block, shard.sort_by("vec_id"), k), schema=schema)

    query_blocks = queries.select(
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
        "vec_id",
        "weights",
    )
    corpus_shards = corpus.select(
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
        "vec_id",
        "weights",
    )
    hits = (
        query_blocks.groupBy("block", "shard")
        .cogroup(corpus_shards.groupBy("block", "shard"))
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _weight_matrix(table: pa.Table) -> np.ndarray:
    offsets, values = list_values(table["weights"])
    matrix = np.zeros((len(table), np.diff(offsets).max(initial=1)), np.int64)
    matrix[expand_counts(np.diff(offsets))] = values
    return matrix


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> list[np.ndarray]:
    """Return a shard's top-k rows for each query in a block. The shard must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    row_ids = shard["vec_id"].to_numpy()
    query_weights = _weight_matrix(block)
    row_weights = _weight_matrix(shard)
    num_terms = min(query_weights.shape[1], row_weights.shape[1])
    best_scores = np.full((len(block), k), _NO_SCORE)
    best_ids = np.zeros((len(block), k), np.int64)
    page_start = 0
    while page_start < len(shard):
        # Start with small pages, because nothing can be pruned until there is a score threshold.
        page = slice(page_start, page_start + min(max(page_start, k + 1), _PAGE_ROWS))
        postings = np.ascontiguousarray(row_weights[page, :num_terms].T)
        page_ids = row_ids[page]
        for batch_start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            query_idx, row_idx, scores = max_score(
                query_weights[batch, :num_terms], postings, best_scores[batch, -1]
            )
            not_self = query_ids[batch][query_idx] != page_ids[row_idx]
            _merge_top_k(
                best_scores[batch],
                best_ids[batch],
                query_idx[not_self],
                page_ids[row_idx[not_self]],
                scores[not_self],
            )
        page_start = page.stop
    has_hit = best_scores != _NO_SCORE
    return [query_ids[np.nonzero(has_hit)[0]], best_ids[has_hit], best_scores[has_hit]]


def max_score(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, row index and exact score of every pair that scores above its query's threshold.

    ``queries`` has one row per query, and ``postings`` has one row per term.
    """
    abs_score_bound = (
        np.abs(queries.astype(float)) @ np.abs(postings.astype(float)).max(axis=1)
    ).max()
    if abs_score_bound >= 2.0**63:
        raise OverflowError("the weights are too large for 64-bit scores")
    term_bounds = np.maximum(
        queries * postings.max(axis=1), queries * postings.min(axis=1)
    ).clip(min=0)
    term_order = np.argsort(term_bounds, axis=1)
    # Column n is an upper bound on the total contribution of a query's n lowest-bound terms.
    cumulative_bounds = np.pad(
        np.take_along_axis(term_bounds, term_order, axis=1).cumsum(axis=1),
        ((0, 0), (1, 0)),
    )
    # Dense vectors have postings in nearly every term. Limiting the non-essential terms to half the threshold prunes
    # most rows before their first probe.
    num_non_essential = (cumulative_bounds[:, 1:] <= thresholds[:, None] // 2).sum(
        axis=1
    )
    essential_weights = np.where(
        np.argsort(term_order, axis=1) >= num_non_essential[:, None], queries, 0
    )

    exact_dtype = np.float64 if abs_score_bound < 2.0**53 else np.int64
    partial_scores = (
        essential_weights.astype(exact_dtype) @ postings.astype(exact_dtype)
    ).astype(np.int64)
    query_idx, row_idx = np.nonzero(
        partial_scores
        + np.take_along_axis(cumulative_bounds, num_non_essential[:, None], axis=1)
        > thresholds[:, None]
    )
    scores, num_unprobed = (
        partial_scores[query_idx, row_idx],
        num_non_essential[query_idx],
    )
    while len(pending := np.flatnonzero(num_unprobed)):
        num_unprobed[pending] -= 1
        term_idx = term_order[query_idx[pending], num_unprobed[pending]]
        scores[pending] += (
            queries[query_idx[pending], term_idx] * postings[term_idx, row_idx[pending]]
        )
        is_competitive = (
            scores + cumulative_bounds[query_idx, num_unprobed] > thresholds[query_idx]
        )
        query_idx, row_idx, scores, num_unprobed = (
            values[is_competitive]
            for values in (query_idx, row_idx, scores, num_unprobed)
        )
    return query_idx, row_idx, scores


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge hits into each query's top k in place. Hits are in id order and the sort is stable, so smaller ids win ties."""
    num_queries, k = best_scores.shape
    merged_query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    scores = np.concatenate([best_scores.ravel(), scores])
    ids = np.concatenate([best_ids.ravel(), ids])
    order = np.lexsort((~scores, merged_query_idx))
    top_k_idx = order[
        np.searchsorted(merged_query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    best_scores[:], best_ids[:] = scores[top_k_idx], ids[top_k_idx]
