"""Match questions to the vendors they mention.

A vendor is mentioned if one of its name tokens occurs anywhere in the text. Testing every token
against every text would be a cross join, and the token table is too large to broadcast. Instead, token
prefixes determine the offsets and lengths of candidate substrings, which are then equi-joined to the
tokens. The work per character is bounded by the number of distinct token lengths, regardless of how
many vendors share a prefix or a full name. A fixed-size bitmap filters out most non-matching prefixes
before any shuffle, and the remaining ones are deduplicated per passage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.functions.text import MIN_NAME_TOKEN_LENGTH, name_tokens
from remitwatch.operators.joins import lookup_join
from remitwatch.operators.ordering import first_per_group
from remitwatch.operators.vendor_reports import order_by_risk_desc
from remitwatch.sources.scratch import materialize

# Number of start offsets searched per passage. Chunking distributes a long text across tasks.
CHUNK_LENGTH = 256
# Size of the token prefix bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 14


def match_vendor_mentions(
    questions: DataFrame,
    key_cols: Sequence[str],
    vendors: DataFrame,
    severity_cols: Sequence[str],
) -> DataFrame:
    """Return each question's key with the ID, name and label of the highest-risk vendor mentioned in its ``content``."""
    risk_order = order_by_risk_desc(severity_cols)
    vendor_cols = ["vendor_id", "vendor_name", "risk_label"]
    vendor_tokens = vendors.select(
        *vendor_cols,
        *severity_cols,
        F.explode(name_tokens("vendor_name")).alias("token"),
    )
    tokens = materialize(first_per_group(vendor_tokens, ["token"], risk_order))

    mentions = lookup_join(
        _extract_candidate_substrings(questions, key_cols, tokens),
        tokens,
        ["token"],
        "inner",
    )
    top_mentions = first_per_group(mentions, key_cols, risk_order).select(
        *key_cols, *vendor_cols
    )
    return questions.select(*key_cols).join(top_mentions, list(key_cols), "left")


def _extract_candidate_substrings(
    questions: DataFrame, key_cols: Sequence[str], tokens: DataFrame
) -> DataFrame:
    """Extract every question substring that has the same prefix and length as some token."""
    prefixes = materialize(
        tokens.groupBy(
            F.substring("token", 1, MIN_NAME_TOKEN_LENGTH).alias("beginning")
        ).agg(F.collect_set(F.length("token")).alias("lengths"))
    )
    max_token_length = (
        prefixes.agg(F.max(F.array_max("lengths"))).first()[0] or MIN_NAME_TOKEN_LENGTH
    )
    passages = _chunk_questions(questions, key_cols, overlap=max_token_length - 1)
    passage_key = [*key_cols, "chunk_no"]
    passage = F.col("passage")
    start_offsets = F.sequence(
        F.lit(1), F.least(F.length(passage), F.lit(CHUNK_LENGTH))
    )

    def prefix_at(start: Column) -> Column:
        return passage.substr(start, F.lit(MIN_NAME_TOKEN_LENGTH))

    candidate_prefixes = F.array_distinct(
        F.filter(F.transform(start_offsets, prefix_at), _build_prefix_filter(prefixes))
    )
    passage_prefixes = passages.select(
        *passage_key, F.explode(candidate_prefixes).alias("beginning")
    )
    matched_prefixes = (
        lookup_join(passage_prefixes, prefixes, ["beginning"], "inner")
        .groupBy(*passage_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("beginning", "lengths"))).alias(
                "lengths_by_beginning"
            )
        )
    )
    return (
        passages.join(matched_prefixes, passage_key)
        .withColumn("start", F.explode(start_offsets))
        .withColumn(
            "length",
            F.explode(F.col("lengths_by_beginning")[prefix_at(F.col("start"))]),
        )
        .select(
            *key_cols, passage.substr(F.col("start"), F.col("length")).alias("token")
        )
    )


def _build_prefix_filter(prefixes: DataFrame) -> Callable[[Column], Column]:
    """Build a single-hash Bloom filter predicate over the prefixes, with few false positives and no false negatives."""

    def word_index(text: Column) -> Column:
        return F.pmod(F.shiftright(F.hash(text), 6), F.lit(BITMAP_WORDS))

    def bit_mask(text: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(text), F.lit(64))
        )

    prefix = F.col("beginning")
    words_by_index = dict(
        prefixes.groupBy(word_index(prefix)).agg(F.bit_or(bit_mask(prefix))).collect()
    )
    bitmap = nested_literal(
        [words_by_index.get(index, 0) for index in range(BITMAP_WORDS)], "array<bigint>"
    )
    return lambda text: bitmap[word_index(text)].bitwiseAND(bit_mask(text)) != 0


def _chunk_questions(
    questions: DataFrame, key_cols: Sequence[str], overlap: int
) -> DataFrame:
    """Split lowercased questions into overlapping passages so that tokens spanning a chunk boundary still match."""
    chunks = F.regexp_extract_all(
        F.lower("content"), F.lit(f"(?s).{{1,{CHUNK_LENGTH}}}"), 0
    )
    passage = F.array_join(
        F.slice("chunks", "chunk_no", 1 + math.ceil(overlap / CHUNK_LENGTH)), ""
    )
    return (
        questions.filter(F.col("content") != "")
        .select(*key_cols, chunks.alias("chunks"))
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(1), F.size("chunks"))))
        .select(*key_cols, "chunk_no", passage.alias("passage"))
    )
