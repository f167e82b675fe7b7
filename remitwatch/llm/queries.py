"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.llm import language_id
from remitwatch.llm.capture_index import build_capture_index, find_captures
from remitwatch.llm.columns import byte_count, word_count
from remitwatch.llm.mixing import mix_sources, compute_source_rates
from remitwatch.llm.neighbours import nearest_neighbours
from remitwatch.llm.sentence_pieces import encode_pieces
from remitwatch.llm.sharding import assign_shards
from remitwatch.llm.simhash import near_duplicate_groups
from remitwatch.llm.token_counts import with_token_counts
from remitwatch.llm.warc import read_records, write_warc
from remitwatch.session import ensure_min_parallelism
from remitwatch.sources.scratch import materialize, create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_EVERY, NEIGHBOURS = 20, 20
# The pages table has no timestamp, so use a fixed crawl time.
CRAWL_TIME = datetime(2024, 6, 30, tzinfo=UTC)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_document_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_BPE_FILE
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context window."""
    return with_token_counts(
        _read_document_texts(spark, data_dir), tokenizer_file
    ).select(
        "doc_id",
        byte_count(F.col("text")).alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds and holding one out to measure accuracy."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    ).eqNullSafe(HELD_OUT_FOLD)
    references = language_id.learn_references(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = language_id.identify_languages(
        _read_document_texts(spark, data_dir), references
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards whose row counts differ by at most one."""
    digests_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (byte_count(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(materialize(digests_df), "doc_id", SHARDS).select(
        *digests_df.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to their target weights and report the words sampled from each row, duplicates included."""
    documents = read_corpus_table(spark, data_dir, "documents")
    row_id = F.monotonically_increasing_id().alias("row_id")
    sizes_df = materialize(
        documents.select(
            row_id, "doc_id", "source", word_count(F.col("text")).alias("size")
        )
    )
    mixed_df = mix_sources(
        sizes_df,
        compute_source_rates(sizes_df, F.col("size"), SOURCE_WEIGHTS),
        keep_unused=True,
    )
    num_copies = F.coalesce(F.max("copy"), F.lit(0)).alias("copies")
    copy_counts_df = mixed_df.groupBy(
        "row_id", "doc_id", "size", "source_size", "target", "source", "rate"
    ).agg(num_copies)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, index them by URL, and read every record back through the index."""
    archive_dir = output_dir or create_scratch_folder(spark, "web-archive")
    pages = read_corpus_table(spark, data_dir, "pages")
    build_capture_index(write_warc(pages, archive_dir, CRAWL_TIME), archive_dir)
    records = read_records(find_captures(pages.select("url"), archive_dir), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL_FILE
) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document and check that each one round-trips."""
    return encode_pieces(_read_document_texts(spark, data_dir), model_file)
