"""A two-level index from URLs to the WARC records that captured them.

Captures are globally sorted by URL key, and each task writes its range as CDXJ lines in gzip blocks. A sparse
directory has one row per block, with its first key, last key and file location. A lookup routes each key to the
directory sections that may contain it, finds the matching blocks by binary search, and reads only those byte ranges.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import batched, chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.batches import map_rows
from remitwatch.llm.columns import count_below
from remitwatch.llm.member_files import MemberReader, MemberWriter
from remitwatch.llm.urls import url_key
from remitwatch.llm.warc import CAPTURE_SCHEMA
from remitwatch.operators.ordering import add_global_row_number
from remitwatch.session import get_shuffle_partitions
from remitwatch.sources.files import qualify_path
from remitwatch.sources.scratch import materialize

LINES_PER_BLOCK = 1000
BLOCKS_PER_FILE = 1 << 14
# A lookup splits the directory into at most this many sections. Only their key bounds are collected to the driver.
MAX_SECTIONS = 1 << 12
MAX_UNICODE_CHAR = "\U0010ffff"

BLOCK_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)


def build_capture_index(
    captures_df: DataFrame, folder: str, block_lines: int = LINES_PER_BLOCK
) -> None:
    """Write the blocks to ``folder/index`` and their directory to ``folder/directory``, which must not exist yet.

    Every capture is indexed, including duplicates and those without a URL. The captures of one URL may span multiple
    blocks and tasks. Empty input produces an empty directory.
    """
    index_path = qualify_path(captures_df.sparkSession, f"{folder}/index")

    def write_blocks(lines: Iterator[dict]) -> Iterator[dict]:
        blocks = batched(lines, block_lines)
        for first_block in blocks:
            writer, entries = MemberWriter(index_path, ".cdxj.gz"), []
            for block in chain([first_block], islice(blocks, BLOCKS_PER_FILE - 1)):
                offset, length = writer.append(
                    "".join(
                        f"{line['key']} {line['rest']}\n" for line in block
                    ).encode()
                )
                key_range = {"first_key": block[0]["key"], "last_key": block[-1]["key"]}
                entries.append(key_range | {"offset": offset, "length": length})
            file_name = writer.publish()
            yield from (entry | {"file": file_name} for entry in entries)

    payload = F.to_json(
        F.struct(*(name for name in captures_df.columns if name != "captured"))
    )
    lines_df = captures_df.select(
        url_key(F.col("url")).alias("key"),
        F.concat_ws(" ", "captured", payload).alias("rest"),
    )
    blocks_df = materialize(
        map_rows(lines_df.orderBy("key", "rest"), write_blocks, BLOCK_SCHEMA)
    )
    add_global_row_number(
        blocks_df, ["first_key", "last_key", "file", "offset"], "block"
    ).write.parquet(f"{folder}/directory")


def find_captures(
    urls_df: DataFrame, folder: str, by_prefix: bool = False, url_column: str = "url"
) -> DataFrame:
    """Return all captures matching the keys of the given URLs, each with the ``url_key`` used for the lookup.

    With ``by_prefix``, a key matches every key that starts with it, such as all pages of a host. Lookup keys are
    deduplicated, unknown URLs return no rows, and a null URL matches the captures without a URL.
    """
    spark = urls_df.sparkSession
    index_path = qualify_path(spark, f"{folder}/index")
    directory_df = spark.read.schema(f"{BLOCK_SCHEMA}, block long").parquet(
        f"{folder}/directory"
    )
    blocks_per_section = directory_df.count() // MAX_SECTIONS + 1
    directory_df = directory_df.withColumn(
        "section", F.floor((F.col("block") - 1) / blocks_per_section).cast("int")
    )
    section_bounds = sorted(
        directory_df.groupBy("section")
        .agg(F.min("first_key"), F.max("last_key"))
        .collect()
    )

    keys_df = urls_df.select(url_key(F.col(url_column)).alias("first_key")).distinct()
    ranges_df = keys_df.withColumn(
        "last_key", F.concat("first_key", F.lit(MAX_UNICODE_CHAR if by_prefix else ""))
    )
    probes_df = ranges_df.withColumn(
        "section", F.explode(_overlapping_sections(section_bounds))
    )

    combined_df = directory_df.unionByName(
        probes_df, allowMissingColumns=True
    ).repartition(get_shuffle_partitions(spark), "section")
    sorted_df = combined_df.sortWithinPartitions(
        "section", F.asc_nulls_last("block"), "first_key"
    )
    return map_rows(
        sorted_df,
        lambda rows: _search_sections(rows, index_path),
        f"url_key string, {CAPTURE_SCHEMA}",
    )


def _overlapping_sections(section_bounds: list[tuple[int, str, str]]) -> Column:
    start = count_below(
        F.col("first_key"), [last_key for _, _, last_key in section_bounds], "string"
    )
    stop = count_below(
        F.concat("last_key", F.lit("\0")),
        [first_key for _, first_key, _ in section_bounds],
        "string",
    )
    return F.when(start < stop, F.sequence(start, stop - 1))


def _search_sections(rows: Iterator[dict], index_path: str) -> Iterator[dict]:
    """Yield matching captures. Each section lists its directory entries, then sorted probes, so one block is cached."""
    with MemberReader(index_path) as reader:
        for _, section_rows in groupby(rows, itemgetter("section")):
            entries, cached_entry, lines = [], None, []
            for row in section_rows:
                if row["block"] is not None:
                    entries.append(row)
                    continue
                low, high = row["first_key"], row["last_key"]
                for entry in _find_overlapping(
                    entries, low, high, "first_key", "last_key"
                ):
                    if entry is not cached_entry:
                        block = reader.read(
                            entry["file"], entry["offset"], entry["length"]
                        ).decode()
                        cached_entry, lines = entry, [
                            line.split(" ", 2) for line in block.split("\n")[:-1]
                        ]
                    for _, captured, payload in _find_overlapping(
                        lines, low, high, 0, 0
                    ):
                        yield json.loads(payload) | {
                            "url_key": low,
                            "captured": captured,
                        }


def _find_overlapping(
    sorted_items: list,
    low: str,
    high: str,
    start_field: str | int,
    end_field: str | int,
) -> list:
    """Binary search for the items whose key range, ``start_field`` to ``end_field``, overlaps ``[low, high]``."""
    start = bisect_left(sorted_items, low, key=itemgetter(end_field))
    return sorted_items[
        start : bisect_right(sorted_items, high, key=itemgetter(start_field))
    ]
