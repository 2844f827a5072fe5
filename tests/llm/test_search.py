"""Test top-k search against brute-force pairwise scoring."""

import math
import random
from importlib import resources

import duckdb
import numpy as np
import pytest

from millwright.llm import queries
from millwright.llm.search import max_score, quantise, top_k
from millwright.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, sample_dir, collect_sorted_tuples


def make_quantised_vectors(spark, rows):
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    )
    return quantise(
        embeddings_df.selectExpr("*", "1 AS score", "2 AS shard", "3 AS weights"), 64
    )


@pytest.mark.parametrize("largest", [3, 40, 10**8])
def test_pruning_keeps_exactly_the_pairs_above_the_threshold(largest):
    rng = np.random.default_rng(largest)
    postings = rng.integers(-largest, largest, (30, 400)) * (
        rng.random((30, 400)) < 0.4
    )
    query_vectors = rng.integers(-largest, largest, (50, 30)) // rng.integers(
        1, 9, (50, 30)
    )
    all_scores = query_vectors @ postings
    thresholds = np.sort(all_scores, axis=1)[
        np.arange(50), rng.choice([0, 200, 390, 399], 50)
    ]
    query_indices, row_indices, scores = max_score(query_vectors, postings, thresholds)
    assert [query_indices.tolist(), row_indices.tolist()] == [
        indices.tolist() for indices in np.nonzero(all_scores > thresholds[:, None])
    ]
    assert (scores == all_scores[query_indices, row_indices]).all()


def test_potential_score_overflow_raises():
    with pytest.raises(OverflowError):
        max_score(np.array([[2**40]]), np.array([[2**40]]), np.array([0]))


@pytest.mark.parametrize(("k", "shard_rows"), [(5, 30), (5, 1_000), (500, 30)])
def test_top_k_handles_ties_and_short_or_invalid_vectors(spark, k, shard_rows):
    rng = random.Random(2)
    valid_vectors = {
        vec_id: [
            rng.choice([-0.02, 0, 0.02, 0.05]) for _ in range(rng.choice([0, 3, 4, 4]))
        ]
        for vec_id in range(-9, 140)
    }
    invalid_rows = [
        (200, None),
        (201, [1.0, None]),
        (202, [math.nan]),
        (203, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_quantised_vectors(
        spark, [*valid_vectors.items(), *invalid_rows, (0, valid_vectors[0])]
    )
    expected = []
    for query_id in (vec_id for vec_id in valid_vectors if vec_id % 10 == 0):
        scores = {
            vec_id: sum(
                math.floor(64 * x) * math.floor(64 * y)
                for x, y in zip(valid_vectors[query_id], vector)
            )
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    assert (
        collect_sorted_tuples(
            top_k(
                vectors_df.filter("vec_id % 10 = 0"),
                vectors_df,
                k,
                shard_rows,
                block_queries=4,
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_top_k_returns_no_rows_without_candidates(spark, rows):
    assert (
        top_k(
            make_quantised_vectors(spark, rows), make_quantised_vectors(spark, rows), 3
        ).count()
        == 0
    )


def test_sample_top_k_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir('sf0.1')}/embeddings.parquet").create_view(
        "embeddings"
    )
    reference_sql = (
        resources.files("millwright.llm") / "sql" / "exact_top_k.sql"
    ).read_text()
    assert_same_rows(
        queries.exact_top_k(spark, sample_dir("sf0.1")),
        connection.sql(reference_sql).to_arrow_table(),
    )
