"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), in built-in functions.

Every shard owns many virtual nodes on a ring of 64-bit hashes. A row belongs to the first node clockwise from its
key's hash, and walks on from there while that node's shard is full. All rows of one arc take the same walk, so the
overflow is settled on one count per node, whatever the size of the table. A row then finds its place by two binary
searches in constant arrays, without a join or a window.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from hashlib import blake2b
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.llm.columns import count_below, pack_rows, unpack_rows
from remitwatch.operators.ordering import add_global_row_number

VIRTUAL_NODES = 512


class RingNode(NamedTuple):
    position: int
    replica: int
    shard: int


class SlotRange(NamedTuple):
    """Rows that are consecutive on the ring, from the one numbered ``first``, and go to consecutive slots."""

    first: int
    shard: int
    slot: int


def assign_shards(
    rows: DataFrame,
    key: str,
    shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, which numbers each shard's rows from 0 without gaps.

    No shard gets more than ``1 + slack`` times the mean number of rows, rounded up; without slack, counts are at most
    one apart. One more shard or a few more rows move only a small part of the rows, and the fewer the more slack
    there is. Null is a key like any other. Rows that share a key are ordered by their contents and overflow like any
    others, so a hot key breaks neither the balance nor a task. Repeated rows get a slot each; no rows give no rows.
    A row counts as one however long or empty its text is, and its other columns pass through whatever their names.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "It takes at least one shard and one virtual node, and no negative slack"
        )
    ring = build_ring(shards, virtual_nodes)
    placed = pack_rows(rows, position=F.xxhash64(key)).withColumn(
        "contents", F.xxhash64(F.col("row").cast("string"))
    )
    numbered = add_global_row_number(placed, ["position", "contents"], "number")

    arc = count_below(F.col("position"), [node.position for node in ring])
    arc_sizes = dict(numbered.groupBy(arc).count().collect())
    runs = redistribute_overflow(
        ring, arc_sizes, shard_capacities(sum(arc_sizes.values()), shards, slack)
    )

    table = nested_literal(
        [run._asdict() for run in runs], "array<struct<first:long,shard:int,slot:long>>"
    )
    found = numbered.withColumn(
        "run",
        F.get(table, count_below(F.col("number") + 1, [run.first for run in runs]) - 1),
    )
    slot = F.col("run.slot") + F.col("number") - F.col("run.first")
    return unpack_rows(
        found.withColumns({"shard": F.col("run.shard"), "slot": slot}), "shard", "slot"
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write one folder per shard, in files sorted by slot. A large shard is written by many tasks."""
    block = F.floor(F.col("slot") / rows_per_file)
    ordered = assigned.repartition("shard", block).sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def build_ring(shards: int, virtual_nodes: int) -> list[RingNode]:
    """All nodes clockwise. Where a node lies does not depend on the number of shards."""

    def position(shard: int, replica: int) -> int:
        return int.from_bytes(
            blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest(), signed=True
        )

    return sorted(
        RingNode(position(shard, n), n, shard)
        for shard in range(shards)
        for n in range(virtual_nodes)
    )


def shard_capacities(rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def redistribute_overflow(
    ring: Sequence[RingNode], arc_sizes: Mapping[int, int], capacity: Sequence[int]
) -> list[SlotRange]:
    """Let every arc's rows walk clockwise, all one node at a time, until each has found room.

    Arc ``n`` ends at node ``n``, and the last one wraps round to node 0. Shards serve their own arcs first, in the
    fixed order of their replicas, so it is mostly the same few arcs that overflow from one table to the next.
    """
    firsts = list(
        accumulate((arc_sizes.get(arc, 0) for arc in range(len(ring))), initial=1)
    )
    by_priority = sorted(
        arc_sizes, key=lambda arc: (ring[arc % len(ring)].replica, arc)
    )
    walking = deque((arc, firsts[arc], arc_sizes[arc]) for arc in by_priority)
    loads, runs = [0] * len(capacity), []
    while walking:
        node, first, size = walking.popleft()
        shard = ring[node % len(ring)].shard
        if taken := min(size, capacity[shard] - loads[shard]):
            runs.append(SlotRange(first, shard, loads[shard]))
            loads[shard] += taken
        if taken < size:
            walking.append((node + 1, first + taken, size - taken))
    return sorted(runs)
