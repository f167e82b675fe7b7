"""Near-duplicate detection with SimHash (Charikar, 2002) fingerprints of word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from remitwatch.llm.batches import limit_arrow_batch_size, map_texts
from remitwatch.llm.columns import pack_rows, unpack_rows
from remitwatch.llm.hamming_balls import FINGERPRINT_BITS, link_fingerprints
from remitwatch.operators.joins import balanced_lookup
from remitwatch.operators.linking import connected_components
from remitwatch.operators.ordering import first_per_group
from remitwatch.sources.scratch import RollingCheckpoint, materialize, scratch_scope

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Number of shingle hashes whose bits are summed per block.
VOTE_BLOCK_SIZE = (1 << 16) - 1


def fingerprint(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than ``shingle_size``
    words is a single shingle; null and texts without words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        bits = np.array(
            [
                _majority_bits(text.lower().split(), shingle_size)
                for text in encoded_texts
            ]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return map_texts(text, compute_fingerprints, "bigint")


def _majority_bits(words: list[bytes], shingle_size: int) -> np.ndarray:
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BLOCK_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BLOCK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every input row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. It is null only if all ids in the component are null. Null and empty texts count as duplicates
    of each other. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = _materialize_fingerprints(
        documents, shingle_size, id_column, text_column
    )
    return _with_representatives(fingerprints_df, max_distance).select(
        F.col("identity.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one full row per ``near_duplicate_groups`` group, keeping the smallest id (nulls last).

    Ties on id are broken deterministically by row contents. Other columns pass through, regardless of their names.
    The set of rows to drop grows with the corpus, so the anti join shuffles the texts once instead of broadcasting it.
    The texts are sorted only if the input has duplicate rows.
    """
    fingerprints_df = _materialize_fingerprints(
        documents, shingle_size, id_column, text_column
    )
    is_near_duplicate = F.col("identity") != F.col("leader")
    is_repeated = F.count("*") > 1
    # Cast the identity to string so that its type matches on both sides and the window and join share one shuffle.
    duplicates_df = materialize(
        _with_representatives(fingerprints_df, max_distance)
        .groupBy(
            F.col("identity").cast("string").alias("identity"),
            is_near_duplicate.alias("follows"),
        )
        .agg(is_repeated.alias("repeated"))
        .filter(F.col("follows") | F.col("repeated"))
    )
    packed_df = pack_rows(
        documents, identity=_row_identity(id_column, text_column).cast("string")
    )
    if not duplicates_df.filter("repeated").isEmpty():
        packed_df = first_per_group(
            packed_df,
            ["identity"],
            [F.col("row").dropFields(text_column).cast("string")],
        )
    return unpack_rows(
        packed_df.join(
            duplicates_df.filter("follows").hint("shuffle_hash"),
            "identity",
            "left_anti",
        )
    )


def _row_identity(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids and sorts by id, nulls last."""
    doc_id = F.col(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def _materialize_fingerprints(
    documents: DataFrame, shingle_size: int, id_column: str, text_column: str
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    simhash = fingerprint(F.col(text_column), shingle_size)
    return materialize(
        documents.select(
            _row_identity(id_column, text_column).alias("identity"),
            simhash.alias("fingerprint"),
        )
    )


def _with_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    return balanced_lookup(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, max_distance),
        ["fingerprint"],
        "identity",
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each fingerprint to the smallest identity in its group. Fingerprints are deduplicated before the search."""
    checkpoint = RollingCheckpoint(fingerprints_df.sparkSession)
    with scratch_scope():
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
        )
        components_df = connected_components(
            link_fingerprints(distinct_df, max_distance)
        ).toDF("fingerprint", "root")
        joined_df = distinct_df.join(components_df, "fingerprint", "left")
        members_df = checkpoint.store(
            joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )
    representatives_df = members_df.groupBy("root").agg(F.min("first").alias("leader"))
    return balanced_lookup(
        members_df, representatives_df, ["root"], "fingerprint"
    ).select("fingerprint", "leader")
