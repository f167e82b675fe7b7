"""Tests for collision-counting nearest neighbour search against brute-force inner products."""

from collections import defaultdict

import numpy as np
import pytest

from remitwatch.llm import queries
from remitwatch.llm.collision_index import CollisionIndex
from remitwatch.llm.neighbours import MISS_RATE, PROJECTIONS, nearest_neighbours
from remitwatch.session import create_local_df
from tests.llm.corpora import read_parquet_rows, with_clashing_columns
from tests.support import collect_sorted_tuples


def embeddings(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<float>")


def compute_recall(neighbours_df, vectors: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k, asserting that each query has k sorted, exactly scored results. Ids index into ``vectors``."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, *entry in collect_sorted_tuples(neighbours_df):
        neighbours_by_query[query_id].append(entry)
    assert neighbours_by_query.keys() == set(query_ids)
    for query_id, entries in neighbours_by_query.items():
        ranks, ids, scores = map(list, zip(*entries))
        inner_products = vectors @ vectors[query_id]
        assert ranks == [*range(1, k + 1)] and query_id not in ids
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(inner_products[ids], rel=1e-12, abs=1e-12)
        )
        inner_products[query_id] = -np.inf
        hits += len(
            set(ids) & set(np.argsort(-inner_products.round(12), kind="stable")[:k])
        )
    return hits / k / len(neighbours_by_query)


def test_query_meets_recall_target(spark, medium_dir):
    rows = sorted(
        read_parquet_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, medium_dir),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        > 0.95
    )


def test_recall_across_shards_and_blocks_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((1800, 24)) * rng.lognormal(0, 0.7, (1800, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0] * 2
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, shard_vectors=500, block_queries=40
    )
    assert (
        compute_recall(neighbours_df, vectors.astype(float), range(0, 1800, 20), 10)
        > 0.95
    )


def test_index_verifies_only_small_fraction_of_shard():
    vectors = np.random.default_rng(2).standard_normal((12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(
        np.arange(len(vectors)), vectors, PROJECTIONS, MISS_RATE, seed=1
    )
    results = index.search(np.arange(100), vectors[:100], 20)
    ground_truth = np.argsort(-vectors[:100] @ vectors.T)[:, 1:21]
    assert (
        np.mean(
            [
                np.isin(true_ids, ids).mean()
                for (ids, _), true_ids in zip(results, ground_truth)
            ]
        )
        > 1 - MISS_RATE
    )
    assert index.verified < 0.15 * 100 * len(vectors)


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        *[(1, [1.0, 0.0])] * 2,
        (4, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (2, [-3.0, 0.0]),
        (5, [7.0, 7.0, 7.0]),
    ]
    df = with_clashing_columns(
        embeddings(
            spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3, 4)"), 20)
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -3.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df, 3).isEmpty()
        and nearest_neighbours(single_row_df, empty_df, 3).isEmpty()
    )
