"""Hash-based uniqueness checks for large columns that avoid shuffling one row per value.

Equal values have equal hashes, so a column with no duplicate hashes is unique. Hashes are shuffled in sorted blocks,
one per hash range, and each range is checked in a single task. A duplicate hash may be a collision, so it is
inconclusive and the column needs an exact count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.operators.joins import union_all
from remitwatch.session import run_concurrently

# Approximate number of hashes a task sorts at once, on either side of the shuffle.
HASHES_PER_SORT = 1 << 20


def verify_unique_by_hash(dfs: Sequence[DataFrame]) -> list[bool]:
    """For each materialized single-column DataFrame, return whether its non-null values are guaranteed unique."""
    if not dfs:
        return []
    row_counts = run_concurrently(dfs[0].sparkSession, [df.count for df in dfs])
    blocks_df = union_all(
        _build_hash_blocks(df, math.ceil(row_count / HASHES_PER_SORT)).withColumn(
            "number", F.lit(idx)
        )
        for idx, (df, row_count) in enumerate(zip(dfs, row_counts, strict=True))
    )

    def detect_duplicates(range_blocks: pa.Table) -> pa.Table:
        hashes = np.sort(
            np.frombuffer(b"".join(range_blocks["hashes"].to_pylist()), np.uint64)
        )
        return range_blocks.select(["number"]).slice(
            0, int(np.any(hashes[1:] == hashes[:-1]))
        )

    duplicates_df = blocks_df.groupBy("number", "range").applyInArrow(
        detect_duplicates, "number int"
    )
    inconclusive_indices = {row.number for row in duplicates_df.distinct().collect()}
    return [idx not in inconclusive_indices for idx in range(len(dfs))]


def _build_hash_blocks(df: DataFrame, num_ranges: int) -> DataFrame:
    """Hash the non-null values and pack them by ``range``. A block holds each hash at most twice, even for hot keys."""
    max_buffer_size = HASHES_PER_SORT

    def build_blocks(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(buffer).view(np.uint64))
        hashes = np.delete(hashes, np.flatnonzero(hashes[2:] == hashes[:-2]))
        range_ids = ((hashes >> 32) * num_ranges >> 32).astype(np.int64)
        block_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        packed_blocks = [
            block.tobytes() for block in np.split(hashes, block_starts[1:])
        ]
        return pa.record_batch(
            {"range": range_ids[block_starts], "hashes": packed_blocks}
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            buffer.append(batch.column(0).to_numpy())
            buffer_size += batch.num_rows
            if buffer_size >= max_buffer_size:
                yield build_blocks(buffer)
                buffer, buffer_size = [], 0
        if buffer_size:
            yield build_blocks(buffer)

    value = df[0]
    return (
        df.filter(value.isNotNull())
        .select(F.xxhash64(value))
        .mapInArrow(pack_batches, "range bigint, hashes binary")
    )
