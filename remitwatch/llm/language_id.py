"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. Fewer phrases mean lower
cross entropy under that language. Phrase counts are weighted by the bits needed to encode one phrase (a reference
offset and a length), so that references of different sizes are comparable.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.functions.randomness import bernoulli_trial
from remitwatch.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    texts_to_buffer,
    limit_arrow_batch_size,
    map_texts,
    segment_sums,
)
from remitwatch.llm.columns import filter_without_pushdown, with_struct_fields
from remitwatch.llm.languages import collect_languages
from remitwatch.llm.suffix_automaton import PADDING_BYTE, SuffixAutomaton
from remitwatch.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MIN_SCORE = 0.5

# Per-language limits on the training sample.
SAMPLE_DOCUMENTS = 512
REFERENCE_PASSAGES = 512
PASSAGE_CHARACTERS = 128

# Texts are split into blocks of this many bytes and parsed in parallel; phrases never cross a block boundary.
BLOCK_BYTES = 256
BITS_PER_BYTE = 8

SPACE_BYTE = ord(" ")
LETTER_OR_SPACE_TABLE = np.array(
    [
        byte if byte >= 0x80 or chr(byte).isalpha() else SPACE_BYTE
        for byte in range(256)
    ],
    np.uint8,
)


@scratch_scope()
def learn_references(
    labelled: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    reference_passages: int = REFERENCE_PASSAGES,
    text_column: str = "text",
    language_column: str = "lang",
) -> dict[str, str]:
    """Build a reference text for each language from a bounded, deterministic sample based only on text hashes.

    For each language, about ``sample_documents`` distinct texts are split into passages, and at most
    ``reference_passages`` distinct passages are kept. Duplicates therefore count once, and boilerplate shared across
    languages ranks last. Rows with a null language or no letters are ignored; empty input returns no references.
    """
    texts_df = labelled.select(
        F.col(language_column).alias("lang"), F.col(text_column).alias("text")
    )
    texts_df = texts_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).withColumn("lot", F.xxhash64("text"))
    sample_df = texts_df.filter(
        _sampling_condition(sample_documents, texts_df.select("lang", "lot").distinct())
    )

    passage_array = F.regexp_extract_all(
        "text", F.lit(rf"\p{{L}}.{{0,{PASSAGE_CHARACTERS - 1}}}"), 0
    )
    passages_df = materialize(
        sample_df.select("lang", F.explode(passage_array).alias("passage"))
        .groupBy("passage")
        .agg(F.collect_set("lang").alias("languages"))
        .select(
            "passage",
            F.size("languages").alias("sharers"),
            F.explode("languages").alias("lang"),
        )
        .withColumn("lot", F.xxhash64("lang", "passage"))
    )
    ranked_passages = F.sort_array(
        F.collect_list(F.struct("sharers", "lot", "passage"))
    )["passage"]
    candidates_by_language = passages_df.filter(
        _sampling_condition(2 * reference_passages, passages_df)
    ).groupBy("lang")
    return dict(
        sorted(
            candidates_by_language.agg(
                F.array_join(F.slice(ranked_passages, 1, reference_passages), " ")
            ).collect()
        )
    )


def _sampling_condition(sample_size: int, distinct_df: DataFrame) -> Column:
    """Build a filter on the ``lot`` hash that keeps about ``sample_size`` distinct rows per language without ranking."""
    fractions = {
        language: sample_size / count
        for language, count in collect_languages(distinct_df.groupBy("lang").count())
    }
    return bernoulli_trial(
        nested_literal(fractions, "map<string,double>")[F.col("lang")], F.col("lot")
    )


def identify_languages(
    documents_df: DataFrame, references: Mapping[str, str], text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the lowest encoding cost for the whole text, and its ``score``.

    The score is that language's probability relative to the other languages and a random-bytes baseline, so it is
    near 0 for text that matches no reference. Ties are broken by language name. The result is "und" with score 0 if
    the text is null or has no letters, or if there are no references. Duplicate rows are preserved, empty input gives
    empty output, and texts are never truncated. Other columns pass through regardless of their names.
    """
    return with_struct_fields(
        documents_df, _predict_language(documents_df, references, text_column)
    )


def filter_identified_documents(
    documents_df: DataFrame,
    references: Mapping[str, str],
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep, unchanged, the rows that ``identify_languages`` assigns a language with a score of at least ``min_score``.

    Without references, texts cannot be scored, so only those with no letters are dropped.
    """
    if not references:
        return documents_df.filter(F.col(text_column).rlike(r"\p{L}"))
    prediction = _predict_language(documents_df, references, text_column)
    return filter_without_pushdown(
        documents_df,
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score),
    )


def _predict_language(
    documents_df: DataFrame, references: Mapping[str, str], text_column: str
) -> Column:
    if not references:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    limit_arrow_batch_size(documents_df.sparkSession)
    parser = WorkerSingleton(documents_df.sparkSession, CrossParser, dict(references))
    text = F.make_valid_utf8(text_column)
    return map_texts(
        text,
        lambda texts: parser.get().identify(texts),
        "lang_pred string, score double",
    )


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad each text, collapse non-letter runs to one space, and return the byte buffer and offsets."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\x00-\x7F\pL\pM]+", " "
    )
    space = pa.scalar(" ", lowercased.type)
    data, offsets = texts_to_buffer(
        pc.binary_join_element_wise(space, space, lowercased)
    )
    data = LETTER_OR_SPACE_TABLE[data]
    is_repeated_space = np.concatenate(
        [[False], (data[1:] == SPACE_BYTE) & (data[:-1] == SPACE_BYTE)]
    )
    is_repeated_space[offsets[:-1]] = False
    return data[~is_repeated_space], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )


class CrossParser:
    """Cross-parsing language classifier with one suffix automaton per language."""

    def __init__(self, references: Mapping[str, str]):
        self._languages = sorted(references)
        texts = [
            normalize_texts(pa.array([references[name]]))[0].tobytes()
            for name in self._languages
        ]
        self._automata = [SuffixAutomaton(text) for text in texts]
        self._phrase_bits = np.log2([len(text) for text in texts]) + np.log2(
            BLOCK_BYTES
        )

    def count_phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase counts per text (row) and language (column), and each text's normalised length in bytes."""
        data, offsets = normalize_texts(texts)
        lengths = np.diff(offsets)
        padding = -lengths % BLOCK_BYTES
        blocks = (
            np.insert(data, np.repeat(offsets[1:], padding), PADDING_BYTE)
            .reshape(-1, BLOCK_BYTES)
            .T.copy()
        )
        block_offsets = lengths_to_offsets((lengths + padding) // BLOCK_BYTES)
        phrase_counts = [
            segment_sums(automaton.count_phrases(blocks), block_offsets)
            for automaton in self._automata
        ]
        return np.column_stack(phrase_counts), lengths

    def identify(self, texts: pa.Array) -> pa.StructArray:
        phrase_counts, lengths = self.count_phrases(texts)
        bits = phrase_counts * self._phrase_bits
        bits_with_baseline = np.column_stack([bits, BITS_PER_BYTE * lengths])
        scores = np.exp2(
            -np.logaddexp2.reduce(
                bits.min(axis=1, keepdims=True) - bits_with_baseline, axis=1
            )
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = pc.if_else(
            has_letter,
            pa.array(self._languages).take(bits.argmin(axis=1)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [predictions, pc.if_else(has_letter, scores, 0.0)], ["lang_pred", "score"]
        )
