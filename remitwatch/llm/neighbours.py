"""Approximate nearest neighbour search by inner product, scalable in both the number of vectors and of queries.

Vectors are hash-partitioned by id into shards and queries into blocks, so both stay bounded in size however skewed the
values are. Each (shard, block) pair is cogrouped, and a ``CollisionIndex`` selects a few candidates to score exactly.
Only each shard's top-k results are shuffled for the final merge.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.collision_index import CollisionIndex
from remitwatch.operators.ordering import top_n_per_group
from remitwatch.session import get_shuffle_partitions
from remitwatch.sources.scratch import materialize

PROJECTIONS = 128
MISS_RATE = 0.04
VECTORS_PER_SHARD = 1 << 14
QUERIES_PER_BLOCK = 1 << 11
SEED = 42

CELL_KEYS = ("dimensions", "shard", "block")
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    num_projections: int = PROJECTIONS,
    miss_rate: float = MISS_RATE,
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` neighbours per query by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Every vector is indexed, and a true neighbour is missed with probability at most ``miss_rate``. Scores are exact,
    in double precision; ties go to the smaller id. A query never matches its own id or a vector of another dimension.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector. If either input is empty, so is the result.
    Other columns are ignored, regardless of their names.
    """
    if k < 1:
        raise ValueError("It takes at least one neighbour")
    vectors_df, num_shards = _assign_hash_buckets(
        _prepare_vectors(vectors, id_column, vector_column), "shard", shard_vectors
    )
    queries_df, num_blocks = _assign_hash_buckets(
        _prepare_vectors(queries, id_column, vector_column), "block", block_queries
    )

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return RESULT_SCHEMA.empty_table()
        query_ids, query_vectors = _to_numpy_arrays(block)
        matches = CollisionIndex(
            *_to_numpy_arrays(shard), num_projections, miss_rate, SEED
        ).search(query_ids, query_vectors, k)
        ids, scores = zip(*matches, strict=True)
        repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=RESULT_SCHEMA,
        )

    grouped_vectors = _replicate_to_buckets(vectors_df, "block", num_blocks).groupBy(
        *CELL_KEYS
    )
    candidates_df = grouped_vectors.cogroup(
        _replicate_to_buckets(queries_df, "shard", num_shards).groupBy(*CELL_KEYS)
    ).applyInArrow(search_cell, "query_id long, vec_id long, score double")
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_df = df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _assign_hash_buckets(
    df: DataFrame, bucket_column: str, bucket_size: int
) -> tuple[DataFrame, int]:
    num_buckets = max(ceil(df.count() / bucket_size), 1)
    bucket = F.pmod(F.xxhash64(F.lit(bucket_column), "id"), F.lit(num_buckets)).cast(
        "int"
    )
    return (
        df.withColumns({bucket_column: bucket, "dimensions": F.size("vector")}),
        num_buckets,
    )


def _replicate_to_buckets(
    df: DataFrame, bucket_column: str, num_buckets: int
) -> DataFrame:
    """Copy each row to every bucket. An explicit partition count stops AQE from coalescing small, CPU-heavy cells."""
    replicated_df = df.withColumn(
        bucket_column, F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return replicated_df.repartition(
        get_shuffle_partitions(df.sparkSession), *CELL_KEYS
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    components = (
        table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return table["id"].to_numpy(), components.reshape(len(table), -1)
