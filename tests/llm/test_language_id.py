"""Tests for cross parsing against a brute-force substring search, and for language ID on held-out documents."""

import statistics
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remitwatch.llm import language_id, queries
from remitwatch.llm.languages import MAX_LANGUAGES
from remitwatch.llm.suffix_automaton import PADDING_BYTE, SuffixAutomaton
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_records, collect_sorted_tuples


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        phrase_count, start = phrase_count + 1, stop
    return phrase_count


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text("abé", min_size=1, max_size=60),
    st.lists(st.text("abcé", max_size=20), min_size=1, max_size=5),
)
def test_automaton_phrase_counts_match_brute_force(reference, texts):
    columns = np.array(
        [list(text.encode().ljust(40, bytes([PADDING_BYTE]))) for text in texts],
        np.uint8,
    ).T
    phrase_counts = SuffixAutomaton(reference.encode()).count_phrases(columns)
    assert phrase_counts.tolist() == [
        brute_force_phrase_count(text.encode(), reference.encode()) for text in texts
    ]


def test_parses_every_block_of_long_text():
    reference = generate_text("north", 300, 1)
    text = generate_text("north", 900, 2)
    block_size = language_id.BLOCK_BYTES
    text_bytes, reference_bytes = (
        f" {' '.join(raw.lower().replace('.', '').split())} ".encode()
        for raw in (text, reference)
    )
    phrase_counts, lengths = language_id.CrossParser(
        {"north": reference}
    ).count_phrases(pa.array(["", text]))
    assert lengths.tolist() == [1, len(text_bytes)]
    assert phrase_counts[1, 0] == sum(
        brute_force_phrase_count(text_bytes[n : n + block_size], reference_bytes)
        for n in range(0, len(text_bytes), block_size)
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = collect_by_key(
        queries.predicted_languages(spark, medium_dir), "doc_id"
    )
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(medium_dir, "documents")
    }
    assert predictions.keys() == labels.keys()
    for doc_id, row in predictions.items():
        assert (
            row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= row["score"] <= 1
        )
    assert (
        statistics.fmean(
            row["lang_pred"] == labels[doc_id]
            for doc_id, row in predictions.items()
            if row["held_out"]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_text("north", 30, n),
            "secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "north",
        )
        for n in range(20)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row["lang_pred"]
        for row in collect_records(queries.predicted_languages(spark, str(tmp_path)))
    } == {"north"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(language, 80, n), language)
        for language in ("north", "south")
        for n in range(30)
    ]
    invalid_rows = [
        (None, None, "ghost"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
    ]
    return with_clashing_columns(
        documents(spark, [*rows, *rows[:1] * 50, (3, "ka", "tiny"), *invalid_rows])
    )


def test_references_are_bounded_and_independent_of_order_and_duplicates(labelled):
    references = language_id.learn_references(labelled, 10, 12)
    assert references.keys() == {"north", "south", "tiny"}
    assert all(
        len(text) <= 12 * (language_id.PASSAGE_CHARACTERS + 1)
        for text in references.values()
    )
    assert (
        language_id.learn_references(labelled.distinct().repartition(5), 10, 12)
        == references
    )


def test_identifies_and_filters_edge_case_texts(spark, labelled):
    references = language_id.learn_references(labelled)
    mostly_south = generate_text("north", 2000, 98) + generate_text(
        "south", 200_000, 99
    )
    texts = [
        None,
        "",
        "12 ?! 😀",
        "совсем другой язык",
        generate_text("north", 12, 99).upper(),
        mostly_south,
        mostly_south,
    ]
    df = with_clashing_columns(
        documents(spark, [(None, text, "wrong") for text in texts])
    )

    predictions = collect_records(
        language_id.identify_languages(df.withColumn("score", F.lit("old")), references)
    )
    assert [row["lang_pred"] for row in predictions[:3] + predictions[4:]] == [
        *["und"] * 3,
        "north",
        "south",
        "south",
    ]
    assert [row["score"] for row in predictions] == pytest.approx(
        [0, 0, 0, 0, 1, 1, 1], abs=1e-6
    )
    filtered_rows = collect_records(
        language_id.filter_identified_documents(df, references)
    )
    assert filtered_rows == collect_records(df)[4:]
    assert_colliding_columns_preserved(predictions + filtered_rows)


def test_breaks_ties_alphabetically_by_language(spark):
    identical_references = dict.fromkeys(["b", "a"], "one and the same text")
    (row,) = collect_records(
        language_id.identify_languages(
            documents(spark, [(1, "the same text")]), identical_references
        )
    )
    assert (row["lang_pred"], row["score"]) == ("a", pytest.approx(0.5))


def test_unlabelled_corpus_predicts_und_and_drops_only_texts_without_letters(spark):
    empty_df = documents(spark, [])
    unlabelled_df = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    assert (
        language_id.learn_references(empty_df)
        == language_id.learn_references(unlabelled_df)
        == {}
    )
    assert (
        collect_sorted_tuples(
            language_id.identify_languages(unlabelled_df, {}).select(
                "lang_pred", "score"
            )
        )
        == [("und", 0.0)] * 3
    )
    assert [
        row["doc_id"]
        for row in collect_records(
            language_id.filter_identified_documents(unlabelled_df, {})
        )
    ] == [1]
    assert language_id.identify_languages(empty_df, {"a": "text"}).isEmpty()


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="different values"):
        language_id.learn_references(
            documents(spark, [(n, "text", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )
