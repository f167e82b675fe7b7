"""Test consistent hashing: bounded loads, clockwise overflow, contiguous slots and minimal reassignment."""

from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import cycle, islice, takewhile
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitwatch.llm import queries
from remitwatch.llm.sharding import assign_shards, build_ring, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import collect_records, collect_sorted_tuples


def count_rows_per_shard(rows) -> Counter:
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == [*range(len(slots))] for slots in slots_by_shard.values()
    )
    return Counter({shard: len(slots) for shard, slots in slots_by_shard.items()})


def test_query_balances_all_documents_across_shards(spark, medium_dir):
    assignments = queries.document_shards(spark, medium_dir).toArrow()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(medium_dir, "documents")
    }
    expected = sorted(
        (doc_id, len(text) + 1, crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_tuples(assignments.drop_columns(["shard", "slot"])) == expected
    )
    loads = count_rows_per_shard(collect_records(assignments))
    assert (
        loads.keys() == set(range(16))
        and max(loads.values()) - min(loads.values()) <= 1
    )


def test_clockwise_overflow_skips_only_full_shards(spark):
    skewed_df = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key"), "id"
    )
    rows = collect_records(
        assign_shards(skewed_df, "key", 7, slack=0.1, virtual_nodes=4).withColumn(
            "hash", F.xxhash64("key")
        )
    )
    ring = build_ring(7, 4)
    loads = count_rows_per_shard(rows)
    capacity = 472
    assert max(loads.values()) == capacity > min(loads.values())
    for row in rows:
        probe_order = islice(
            cycle(node.shard for node in ring), bisect_left(ring, (row["hash"],)), None
        )
        assert all(
            loads[shard] == capacity
            for shard in takewhile(row["shard"].__ne__, probe_order)
        )


@pytest.mark.parametrize(("slack", "allowance"), [(0.25, 1.2), (0.0, 2.0)])
def test_adding_a_shard_reassigns_a_bounded_fraction_of_rows(spark, slack, allowance):
    before, after = (
        collect_sorted_tuples(
            assign_shards(spark.range(40_000), "id", n, slack).drop("slot")
        )
        for n in (16, 17)
    )
    assert len(set(after) - set(before)) < allowance * 40_000 / 17


def test_edge_case_assignment_is_independent_of_row_order(spark):
    df = documents(
        spark, [(doc_id, text) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS]
    )
    df = with_clashing_columns(df).withColumn("shard", F.lit("old"))
    assignments = assign_shards(df, "doc_id", 4).toArrow()
    assert sorted(count_rows_per_shard(collect_records(assignments)).values()) == [
        6,
        7,
        7,
        7,
    ]
    assert collect_sorted_tuples(
        assign_shards(df.repartition(5), "doc_id", 4)
    ) == collect_sorted_tuples(assignments)
    assert_colliding_columns_preserved(collect_records(assignments))


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert list(
        count_rows_per_shard(
            collect_records(assign_shards(spark.range(3), "id", 16))
        ).values()
    ) == [1, 1, 1]
    assert assign_shards(documents(spark, []), "doc_id", 16).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100), "id", 2), f"{tmp_path}/out", rows_per_file=20
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/shard=1/*.parquet")
    ]
    assert sum(sorted(slots_per_file), []) == [*range(50)]
