"""Link 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Two fingerprints are at most ``r`` bits apart if and only if some value is within ``floor(r / 2)`` bits of one and
``ceil(r / 2)`` bits of the other. Each fingerprint therefore emits all variants in its Hamming ball of half the
radius, the variants are shuffled, and fingerprints that share a variant are linked.

For ``r = 3`` a ball has 2,081 variants, which take more bytes than most documents. To reduce shuffle size, the
shuffle key is a variant's bit prefix, all variants of a fingerprint with the same prefix are sent as one row, and the
receiving task expands the remaining bits. This gives 79 rows per fingerprint. A bucket that would expand into too many
variants, due to corpus size or skew from near-duplicates, is rekeyed on a longer prefix. At the full 64 bits, a
bucket cannot hold more rows than a ball has variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.operators.joins import lookup_join, union_all
from remitwatch.sources.scratch import materialize

FINGERPRINT_BITS = 64
# Number of bits added to the shuffle key in each iteration.
KEY_BITS_PER_STEP = 12
# Maximum number of variants one bucket may expand into (about one second of work).
MAX_BUCKET_VARIANTS = 1 << 24
# Maximum number of variants a task looks up per batch.
MAX_PROBE_VARIANTS = 1 << 17


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_bucket_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Return verified edges (``larger``, ``smaller``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints_df`` must have distinct ``fingerprint`` values and is scanned more than once. Fingerprints that
    share a variant are all linked to one representative, which avoids generating every pair in the group.
    """
    radius = (max_distance + 1) // 2
    prefixes_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("long").alias("flips")
    )
    edge_dfs = []
    for prefix_bits in range(0, FINGERPRINT_BITS, KEY_BITS_PER_STEP):
        suffix_bits = max(FINGERPRINT_BITS - prefix_bits - KEY_BITS_PER_STEP, 0)
        prefixes_df = _expand_bit_variants(
            prefixes_df, range(suffix_bits, FINGERPRINT_BITS - prefix_bits), radius
        )
        oversized_df = materialize(
            _find_oversized_buckets(
                prefixes_df, suffix_bits, radius, max_bucket_variants
            )
        )
        if suffix_bits == 0 or oversized_df.isEmpty():
            edge_dfs.append(
                _find_collision_edges(prefixes_df, suffix_bits, max_distance)
            )
            break
        edge_dfs.append(
            _find_collision_edges(
                lookup_join(prefixes_df, oversized_df, ["bucket"], "left_anti"),
                suffix_bits,
                max_distance,
            )
        )
        prefixes_df = materialize(
            lookup_join(prefixes_df, oversized_df, ["bucket"], "left_semi").drop(
                "bucket"
            )
        )
    distance = F.bit_count(F.col("larger").bitwiseXOR(F.col("smaller")))
    return union_all(edge_dfs).distinct().filter(distance <= max_distance)


def flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``max_flips`` of the given bits."""
    masks = [
        sum(1 << bit for bit in subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _expand_bit_variants(prefixes_df: DataFrame, bits: range, radius: int) -> DataFrame:
    """Explode each row into the variants of ``bits`` within its remaining flip budget, keyed by the extended prefix."""
    masks = nested_literal(
        [flip_masks(bits, radius - used).tolist() for used in range(radius + 1)],
        "array<array<bigint>>",
    )
    exploded_df = prefixes_df.withColumn("mask", F.explode(masks[F.bit_count("flips")]))
    flips = F.col("flips").bitwiseOR(F.col("mask"))
    bucket = F.shiftright(F.col("fingerprint").bitwiseXOR(flips), bits.start)
    return exploded_df.select(
        "fingerprint", flips.alias("flips"), bucket.alias("bucket")
    )


def _find_oversized_buckets(
    prefixes_df: DataFrame, suffix_bits: int, radius: int, max_variants: int
) -> DataFrame:
    ball_sizes = [
        sum(comb(suffix_bits, flips) for flips in range(radius - used + 1))
        for used in range(radius + 1)
    ]
    variant_count = nested_literal(ball_sizes, "array<bigint>")[F.bit_count("flips")]
    return (
        prefixes_df.groupBy("bucket")
        .agg(F.sum(variant_count).alias("load"))
        .filter(F.col("load") > max_variants)
        .select("bucket")
    )


def _find_collision_edges(
    prefixes_df: DataFrame, suffix_bits: int, max_distance: int
) -> DataFrame:
    """Repartition by bucket, expand the suffix bits, and emit edges between fingerprints that share a variant."""
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = [flip_masks(range(suffix_bits), flips) for flips in range(outer_radius + 1)]

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, fingerprints in _rebatch_by_bucket(batches):
            base_variants = (buckets << suffix_bits) | (
                fingerprints & ((1 << suffix_bits) - 1)
            )
            build_blocks = list(
                _expand_variants(fingerprints, base_variants, masks, inner_radius)
            )
            if not build_blocks:
                continue
            build_variants, representatives = _min_owner_per_variant(
                *map(np.concatenate, zip(*build_blocks, strict=True))
            )
            for probe_variants, probe_fingerprints in _expand_variants(
                fingerprints, base_variants, masks, outer_radius
            ):
                positions = np.searchsorted(build_variants[:-1], probe_variants)
                matches = np.flatnonzero(build_variants[positions] == probe_variants)
                yield _distinct_edges(
                    probe_fingerprints[matches], representatives[positions[matches]]
                )

    shuffled_df = (
        prefixes_df.select("bucket", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return shuffled_df.mapInArrow(find_partition_edges, "larger bigint, smaller bigint")


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket so that no bucket spans two batches."""
    buffered = []
    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns])
        last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
        if last_bucket_start or (buffered and buffered[-1][0, -1] != rows[0, -1]):
            yield np.concatenate([*buffered, rows[:, :last_bucket_start]], axis=1)
            buffered = []
        buffered.append(rows[:, last_bucket_start:])
    if buffered:
        yield np.concatenate(buffered, axis=1)


def _expand_variants(
    fingerprints: np.ndarray,
    base_variants: np.ndarray,
    masks: list[np.ndarray],
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand each base variant to those within ``radius`` of its fingerprint, yielding (variants, fingerprints) blocks."""
    remaining_flips = radius - np.bitwise_count(
        (fingerprints ^ base_variants).view(np.uint64)
    ).astype(np.int8)
    for flips in range(radius + 1):
        indices = np.flatnonzero(remaining_flips == flips)
        block_size = max(MAX_PROBE_VARIANTS // len(masks[flips]), 1)
        for start in range(0, len(indices), block_size):
            block = indices[start : start + block_size]
            yield (base_variants[block, None] ^ masks[flips]).ravel(), np.repeat(
                fingerprints[block], len(masks[flips])
            )


def _min_owner_per_variant(
    variants: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct variants and the minimum source fingerprint of each."""
    order = np.argsort(variants)
    distinct_variants, starts = np.unique(variants[order], return_index=True)
    return distinct_variants, np.minimum.reduceat(fingerprints[order], starts)


def _distinct_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    edges = np.stack([np.maximum(src, dst), np.minimum(src, dst)])[:, src != dst]
    return pa.record_batch(list(np.unique(edges, axis=1)), names=["larger", "smaller"])
