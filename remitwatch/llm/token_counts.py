"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens, most of which recur. Token counts for frequent pre-tokens are
broadcast in a fixed-size hash table. The rest are looked up in a cache in the Python worker and are only sent to the
tokenizer on a cache miss. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.batches import (
    WorkerSingleton,
    bounded_slices,
    texts_to_buffer,
    map_texts,
    read_tokenizer_file,
    segment_sums,
)
from remitwatch.llm.pretokens import open_splitter

SAMPLE_DOCUMENTS = 4096
# Each slot is 24 bytes, so the broadcast table takes 6 MB and each worker's cache 50 MB.
FREQUENT_TABLE_SLOTS = 1 << 18
CACHE_SLOTS = 1 << 21

SLOT_BYTES = 24
KEY_BYTES = SLOT_BYTES - 2
# Odd multipliers used to hash a key's three 64-bit words.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def with_token_counts(
    documents: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, without adding special tokens, truncating or padding.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece model. The lookup speeds up byte-level
    vocabularies; other tokenizers encode each text whole. Null text is treated as empty, duplicate rows are counted
    separately, and empty input gives empty output. About ``sample_documents`` rows are sampled to find the frequent
    pre-tokens. This only affects speed: counts are exact for texts of any length. Other columns pass through
    unchanged, regardless of their names.
    """
    vocabulary = read_tokenizer_file(tokenizer_file)
    text = F.make_valid_utf8(F.col(text_column))
    frequent_slots = build_frequent_pretoken_table(
        documents.select(text), vocabulary, sample_documents
    )
    counter = WorkerSingleton(
        documents.sparkSession, TokenCounter, vocabulary, frequent_slots
    )
    return documents.withColumn(
        "n_tokens", map_texts(text, lambda texts: counter.get().count(texts), "bigint")
    )


def build_frequent_pretoken_table(
    texts: DataFrame, vocabulary: bytes, sample_documents: int
) -> np.ndarray:
    """Return the slots of a ``TokenCountTable`` of a sample's most frequent pre-tokens, counted in a single task."""
    shared_splitter = WorkerSingleton(texts.sparkSession, open_splitter, vocabulary)

    def build_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, frequencies = shared_splitter.get(), Counter()
        for batch in batches:
            for row_slice in bounded_slices(pc.binary_length(batch[0])):
                pretokens = splitter.split(batch[0][row_slice])[0]
                counts = pretokens.filter(
                    pc.less_equal(pc.binary_length(pretokens), KEY_BYTES)
                ).value_counts()
                frequencies.update(
                    dict(
                        zip(
                            counts.field("values").to_pylist(),
                            counts.field("counts").to_pylist(),
                        )
                    )
                )
                if len(frequencies) > 2 * FREQUENT_TABLE_SLOTS:
                    frequencies = Counter(
                        dict(frequencies.most_common(FREQUENT_TABLE_SLOTS))
                    )
        top_pretokens = pa.array(
            [
                pretoken
                for pretoken, _ in frequencies.most_common(FREQUENT_TABLE_SLOTS // 2)
            ],
            pa.large_binary(),
        )
        table = TokenCountTable.empty(FREQUENT_TABLE_SLOTS)
        table.put(
            encode_table_keys(top_pretokens), np.array(splitter.measure(top_pretokens))
        )
        yield pa.record_batch({"slots": [table.slots.tobytes()]})

    sample = texts.sample(
        min(sample_documents / max(texts.count(), 1), 1.0), seed=0
    ).repartition(1)
    tables = sample.mapInArrow(build_table, "slots binary").collect()
    return (
        np.frombuffer(tables[0].slots, "<u8").reshape(-1, 3)
        if tables
        else TokenCountTable.empty(2).slots
    )


def encode_table_keys(pretokens: pa.Array) -> np.ndarray:
    """Encode each pre-token as a slot with no count: bytes, zero padding, length. Oversized ones become all zeros."""
    data, offsets = texts_to_buffer(pretokens)
    sizes = np.diff(offsets)
    sizes[sizes > KEY_BYTES] = 0
    padded = np.concatenate([data, np.zeros(SLOT_BYTES, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, SLOT_BYTES)[offsets[:-1]]
    keys *= np.tri(SLOT_BYTES, k=-1, dtype=np.uint8).take(sizes, axis=0)
    keys[:, KEY_BYTES] = sizes
    return keys.view("<u8")


class TokenCountTable:
    """A direct-mapped hash table from short pre-tokens to their token counts.

    Each slot stores the full pre-token, with its count in the last byte, so a hash collision causes a miss and never
    returns a wrong count.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def empty(cls, size: int) -> TokenCountTable:
        return cls(np.zeros((size, SLOT_BYTES // 8), "<u8"))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or zero on a miss."""
        first, second, third = (self.slots.take(self._places(keys), axis=0) ^ keys).T
        return np.where(first | second | (third << 8), 0, third >> 56).astype(np.int64)

    def put(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Store the keys that fit in a slot. If several of them hash to the same slot, keep the first."""
        valid_indices = np.flatnonzero(keys[:, -1])
        slot_indices, first_indices = np.unique(
            self._places(keys[valid_indices]), return_index=True
        )
        entries = keys[valid_indices[first_indices]]
        entries.view(np.uint8)[:, -1] = counts[valid_indices[first_indices]]
        self.slots[slot_indices] = entries

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys @ HASH_MULTIPLIERS) >> (65 - len(self.slots).bit_length())
        ).astype(np.intp)


class TokenCounter:
    """Per-worker state reused across tasks: the tokenizer, the broadcast table and a local cache."""

    def __init__(self, vocabulary: bytes, frequent_slots: np.ndarray):
        self._splitter = open_splitter(vocabulary)
        self._frequent = TokenCountTable(frequent_slots)
        self._cache = TokenCountTable.empty(CACHE_SLOTS)

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens, text_offsets, special_tokens = self._splitter.split(texts)
        keys = encode_table_keys(pretokens)
        counts = self._frequent.get(keys)

        table_misses = np.flatnonzero(counts == 0)
        counts[table_misses] = self._cache.get(keys[table_misses])

        cache_misses = table_misses[counts[table_misses] == 0]
        distinct = pretokens.take(cache_misses).dictionary_encode()
        counts[cache_misses] = np.array(self._splitter.measure(distinct.dictionary))[
            distinct.indices.to_numpy()
        ]
        self._cache.put(keys[cache_misses], counts[cache_misses])
        return pa.array(segment_sums(counts, text_offsets) + special_tokens)
