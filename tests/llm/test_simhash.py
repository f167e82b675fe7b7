"""Test SimHash grouping against pure-Python reference fingerprints and brute-force connected components."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from remitwatch.llm import hamming_balls, queries, simhash
from remitwatch.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    split_words,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import (
    get_executed_plan,
    collect_records,
    settings,
    collect_sorted_tuples,
)

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints: dict, max_distance: int):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
        <= max_distance
    ]
    return label_connected_components(fingerprints, edges)


def flip_bits(value, bits):
    return int.from_bytes(
        ((value & UINT64_MASK) ^ sum(1 << bit for bit in bits)).to_bytes(8), signed=True
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b C a B c a b c",
        generate_text("south", 70_000, 1),
    ]
    actual = collect_sorted_tuples(
        documents(spark, enumerate(texts)).select(
            "doc_id", simhash.fingerprint(F.col("text"))
        )
    )
    assert [fingerprint & UINT64_MASK for _, fingerprint in actual] == list(
        map(plain_fingerprint, texts)
    )


def test_query_matches_brute_force_components(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_parquet_rows(medium_dir, "documents")
    }
    components = brute_force_components(fingerprints, 3)
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert collect_sorted_tuples(queries.simhash_groups(spark, medium_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "bucket_variants"),
    [(0, 10**7), (2, 10**7), (3, 10**7), (4, 10**7), (3, 40)],
)
def test_meet_in_the_middle_search_preserves_components_without_false_edges(
    spark, distance, bucket_variants
):
    rng, values = random.Random(distance), {0, -1, 2**63 - 1, -(2**63)}
    for _ in range(60):
        value = flip_bits(rng.getrandbits(64), [])
        for _ in range(5):
            values.add(
                value := flip_bits(
                    value, rng.sample(range(64), rng.randint(1, distance + 1))
                )
            )
    dense_cluster = {
        flip_bits(12345, rng.sample(range(0, 64, 5), rng.randint(0, 4)))
        for _ in range(200)
    }
    values |= dense_cluster

    fingerprints_df = create_local_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = collect_sorted_tuples(
            hamming_balls.link_fingerprints(fingerprints_df, distance, bucket_variants)
        )
    assert all(0 < ((a ^ b) & UINT64_MASK).bit_count() <= distance for a, b in edges)
    assert label_connected_components(values, edges) == brute_force_components(
        {value: value for value in values}, distance
    )


@pytest.fixture
def copies(spark):
    long_text = generate_text("north", 8000, 1)
    unrelated_text = generate_text("north", 50, 2)
    edited_text = long_text.replace(".", "!", 8)
    assert (
        0
        < (plain_fingerprint(long_text) ^ plain_fingerprint(edited_text)).bit_count()
        <= 3
    )
    rows = [
        (5, long_text),
        (3, edited_text),
        (3, edited_text),
        (None, long_text),
        (7, None),
        (8, ""),
        (None, unrelated_text),
        (5, "its own text"),
    ]
    return with_clashing_columns(documents(spark, rows))


def test_assigns_groups_to_null_and_duplicate_rows(copies):
    groups = collect_sorted_tuples(
        simhash.near_duplicate_groups(copies).drop("fingerprint")
    )
    assert groups == [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
        (5, 3),
        (5, 5),
        (7, 7),
        (8, 7),
    ]


def test_deduplication_keeps_one_complete_row_per_group(copies):
    deduplicated = simhash.drop_near_duplicates(copies).toArrow()
    assert deduplicated.column_names == copies.columns
    assert [
        (row[0], len(split_words(row[1])))
        for row in collect_sorted_tuples(deduplicated)
    ] == [(None, 50), (3, 8000), (5, 3), (7, 0)]
    assert_colliding_columns_preserved(collect_records(deduplicated))


def test_deduplication_shuffles_texts_once(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            simhash.drop_near_duplicates(
                queries.read_corpus_table(spark, small_dir, "documents")
            )
        )
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_deduplication_avoids_sort_when_rows_are_distinct(spark, small_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_parquet_rows(small_dir, "documents")
    }
    deduplicated_df = simhash.drop_near_duplicates(
        queries.read_corpus_table(spark, small_dir, "documents")
    )
    assert "Sort" not in get_executed_plan(deduplicated_df)
    assert sorted(row["doc_id"] for row in collect_records(deduplicated_df)) == sorted(
        set(brute_force_components(fingerprints, 3).values())
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
