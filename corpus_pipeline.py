"""Turn a raw corpus into training tokens: quality and language filtering, near deduplication, mixing and tokenization.

Every stage takes the Spark session, the previous stage's output and the data directory, and computes any statistics it
needs from its input documents alone. All stages but the last return input rows with the schema unchanged, regardless
of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.llm import language_id, quality
from remitwatch.llm.columns import pack_rows, unpack_rows, word_count
from remitwatch.llm.mixing import mix_sources, compute_source_rates
from remitwatch.llm.queries import PIECE_MODEL_FILE, SOURCE_WEIGHTS, read_corpus_table
from remitwatch.llm.sentence_pieces import encode_pieces
from remitwatch.llm.simhash import drop_near_duplicates
from remitwatch.session import ensure_min_parallelism
from remitwatch.sources.scratch import RollingCheckpoint, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive or non-prose texts. Exact duplicates are all kept or all dropped."""
    docs = ensure_min_parallelism(docs)
    return quality.keep_good_quality(docs, quality.learn_references(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages. Labels may be null."""
    return language_id.filter_identified_documents(
        docs, language_id.learn_references(docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source (including null) to its target word share. Repeated rows keep their id."""
    rates = compute_source_rates(docs, word_count(F.col("text")), SOURCE_WEIGHTS)
    return unpack_rows(
        mix_sources(
            pack_rows(docs, doc_id=F.col("doc_id"), source=F.col("source")), rates
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add sampled SentencePiece segmentations. Duplicate rows get identical samples, and null text yields no pieces."""
    return encode_pieces(docs, PIECE_MODEL_FILE)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
