"""SentencePiece encoding with sampled segmentations (subword regularisation), and decoding.

Both run map-side, without a shuffle. The vocabulary is broadcast, and each task processes one slice of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitwatch.functions.randomness import lot
from remitwatch.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    bounded_slices,
    limit_arrow_batch_size,
    read_tokenizer_file,
)
from remitwatch.llm.gumbel_search import sample_without_replacement
from remitwatch.llm.piece_lattice import Lattice, PieceVocabulary

SAMPLES = 2
ALPHA = 0.5
SEED = 42

SEGMENTATION_SCHEMA = "sample int, ids array<int>, log_prob double, inclusion_score double, round_trip boolean"


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    num_samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = SEED,
    key_columns: tuple[str, ...] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Sample ``num_samples`` distinct segmentations of each text (all, if fewer exist), one per row with its key.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``; a larger
    ``alpha`` favours the best segmentation. ``sample`` is the 1-based sample number and ``ids`` holds the piece ids.
    ``log_prob`` is the log-probability of a single draw and ``inclusion_score`` that of being among the samples, so
    ``exp(log_prob - inclusion_score)`` is an unbiased importance weight. ``round_trip`` is true if the ids decode to
    the original text.

    Sampling is deterministic given the seed, key and text: duplicate rows get the same samples, and null is a valid
    key. A null or empty text has a single, empty segmentation. Texts are never truncated, but a token boundary is
    forced every 256 bytes within a longer unbroken span. Other columns are ignored, regardless of their names, and
    empty input returns no rows.
    """
    if num_samples < 1:
        raise ValueError("It takes at least one sample")
    limit_arrow_batch_size(documents.sparkSession)
    vocabulary = WorkerSingleton(
        documents.sparkSession, PieceVocabulary, read_tokenizer_file(model_file)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(pc.binary_length(batch["text"])):
                yield _encode_slice(
                    batch[row_slice], vocabulary.get(), num_samples, alpha
                )

    keyed_df = documents.select(
        F.struct(*key_columns).alias("key"),
        lot(seed, "segmentation", *key_columns).alias("lot"),
        F.make_valid_utf8(F.coalesce(text_column, F.lit(""))).alias("text"),
    )
    result_schema = StructType.fromDDL(SEGMENTATION_SCHEMA)
    return keyed_df.mapInArrow(
        encode, StructType([keyed_df.schema["key"], *result_schema])
    ).select("key.*", *result_schema.names)


def _encode_slice(
    batch: pa.RecordBatch, vocabulary: PieceVocabulary, num_samples: int, alpha: float
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    lattice = Lattice(vocabulary, [vocabulary.normalize(text) for text in texts], alpha)
    samples_by_row = sample_without_replacement(
        lattice, batch["lot"].to_numpy().view(np.uint64).tolist(), num_samples
    )

    records = [
        (row, number, *sample)
        for row, samples in enumerate(samples_by_row)
        for number, sample in enumerate(samples, 1)
    ]
    row_indices, sample_numbers, pieces, log_probs, inclusion_scores = zip(
        *records, strict=True
    )
    ids = pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, pieces))), np.concatenate(pieces)
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(pa.array(row_indices)),
            "sample": pa.array(sample_numbers, pa.int32()),
            "ids": ids,
            "log_prob": pa.array(log_probs),
            "inclusion_score": pa.array(inclusion_scores),
            "round_trip": pa.array(
                [
                    texts[row] == text
                    for row, text in zip(row_indices, vocabulary.decode(ids))
                ]
            ),
        }
    )


def decode_pieces(
    encoded_df: DataFrame, model_file: str, ids_column: Column | str = "ids"
) -> DataFrame:
    """Decode each row's piece ids into a ``text`` column.

    A null or empty list decodes to the empty string. Null, control and out-of-vocabulary ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD. All rows are preserved, including duplicates.
    """
    vocabulary = WorkerSingleton(
        encoded_df.sparkSession, PieceVocabulary, read_tokenizer_file(model_file)
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in bounded_slices(id_lists.value_lengths()):
                yield pa.array(
                    vocabulary.get().decode(id_lists[row_slice]), pa.string()
                )

    return encoded_df.withColumn("text", F.arrow_udf(decode, "string")(ids_column))
