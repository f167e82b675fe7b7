"""End-to-end tests for the corpus pipeline on a corpus that exercises every stage. The low-quality text is synthetic."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from remitwatch.llm.queries import PIECE_MODEL_FILE
from remitwatch.llm.sentence_pieces import SAMPLES, decode_pieces
from remitwatch.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_records, collect_sorted_tuples

LANGUAGES = ("north", "south")
CLEAN_DOCS = [
    (
        n,
        generate_text(LANGUAGES[n % 2], 150, n),
        LANGUAGES[n % 2],
        "books" if n < 6 else "web",
    )
    for n in range(60)
]
LOW_QUALITY_DOCS = [
    (100, None),
    (101, "too short"),
    (102, "buy now " * 50, "north"),
    (103, generate_text("north", 200, 103).upper()),
]
UNKNOWN_LANGUAGE_DOCS = [
    (200, "это совсем другой язык и его здесь никто не учил ни разу", None, "web")
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "north", "web"),
    (301, " ".join(split_words(CLEAN_DOCS[4][1].lower())), None),
    CLEAN_DOCS[2],
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    corpus_df = documents(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS
    )
    with_clashing_columns(corpus_df).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_each_filter_drops_only_its_target_documents(outputs):
    expected = (
        CLEAN_DOCS + UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS,
    )
    assert [ids(collect_sorted_tuples(df)) for df in outputs[:3]] == list(
        map(ids, expected)
    )


def test_mix_upsamples_small_source_and_downsamples_large_source(outputs):
    copy_counts = ids(collect_sorted_tuples(outputs[3]))
    assert [copy_counts[n] for n in range(6)] == [3] * 6
    assert {copy_counts[n] for n in range(6, 60)} == {
        0,
        1,
    } and copy_counts.total() == pytest.approx(60, abs=10)


def test_intermediate_stages_preserve_schema_and_row_values(spark, data_dir, outputs):
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for df in outputs[:-1]:
        assert df.dtypes == input_df.dtypes and set(collect_sorted_tuples(df)) <= set(
            collect_sorted_tuples(input_df)
        )


def test_run_tokenizes_mix_and_cleans_up_intermediate_outputs(spark, data_dir, outputs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    markers_before = set(checkpoint_dir.rglob("_SUCCESS"))
    result = corpus_pipeline.run(spark, data_dir)
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - markers_before) == 1

    assert collect_sorted_tuples(result) == collect_sorted_tuples(outputs[-1])
    decoded = collect_sorted_tuples(
        decode_pieces(result, PIECE_MODEL_FILE).select("doc_id", "text")
    )
    assert decoded == sorted(
        collect_sorted_tuples(outputs[3].select("doc_id", "text")) * SAMPLES
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_dir, name, stage):
    edge_case_rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in (*EDGE_CASE_TEXTS, generate_text("north", 30_000, 1))
    ]
    result = collect_records(
        stage(
            spark,
            with_clashing_columns(documents(spark, CLEAN_DOCS[:4] + edge_case_rows)),
            data_dir,
        )
    )
    if name == "sentencepiece":
        assert sum(
            row["sample"] == 1 and row["round_trip"] for row in result
        ) == 4 + len(edge_case_rows)
    else:
        assert_colliding_columns_preserved(result)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
