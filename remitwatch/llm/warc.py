"""Write web pages to WARC 1.1 archives with payload deduplication, and read the records back.

Each record is a separate gzip member, so any WARC tool can stream the files and one range read fetches a record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.batches import map_rows
from remitwatch.llm.member_files import MemberReader, MemberWriter
from remitwatch.llm.urls import percent_encode_whitespace
from remitwatch.operators.joins import balanced_lookup, find_hot_keys, salted_join
from remitwatch.session import get_shuffle_partitions
from remitwatch.sources.files import qualify_path
from remitwatch.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
# Roll over to a new file when either limit is reached.
FILE_BYTES, FILE_RECORDS = 1 << 30, 1 << 17
# Files are split into byte ranges of this size. Records in the same range are read by one task, in offset order.
READ_SPAN_BYTES = 4 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so pages without a URL use this placeholder.
MISSING_URL_PLACEHOLDER = "urn:x-page:no-url"

CAPTURE_SCHEMA = (
    "url string, captured string, page_id long, record_type string, payload_digest string, "
    "file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each (``page_id``, ``url``, ``html``) row and return the captures, which locate each record.

    Archives are written to ``folder/warc`` and captures to ``folder/captures``, which must not already exist. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisit records that refer to it.

    Null HTML is written as an empty payload. A null id or URL is read back as null, and null ids sort first. Whitespace
    in URLs is percent-encoded. Duplicate rows produce duplicate records, and empty input produces no archives.
    Payloads are never truncated, even if they exceed ``file_bytes``. Other columns are ignored, regardless of name.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        "page_id",
        percent_encode_whitespace(F.col("url")).alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumns({"digest": F.sha1("payload"), "size": F.length("payload")})
    df = df.select(
        F.struct("page_id", "url", _record_id().alias("id")).alias("page"),
        "digest",
        "size",
        "payload",
    )

    digests = materialize(df.drop("payload"))
    dedup_candidates = digests.filter(F.col("size") >= min_revisit_bytes)
    originals = dedup_candidates.groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*").alias("holders")
    )
    duplicate_digests = materialize(
        originals.filter(F.col("holders") > 1).drop("holders")
    )
    (hot_keys,) = find_hot_keys(digests, ["digest"])
    is_revisit = F.col("original.id") != F.col("page.id")
    original = F.when(is_revisit, F.col("original"))
    payload = F.when(is_revisit, b"").otherwise(F.col("payload"))
    records = salted_join(df, duplicate_digests, hot_keys, "page").withColumns(
        {"original": original, "payload": payload}
    )

    warc_folder = qualify_path(spark, f"{folder}/warc")
    captured_utc = captured_at.astimezone(UTC)
    captures = map_rows(
        records,
        lambda partition: _write_files(
            partition, warc_folder, captured_utc, file_bytes
        ),
        CAPTURE_SCHEMA,
    )
    captures.write.parquet(f"{folder}/captures")
    return spark.read.schema(CAPTURE_SCHEMA).parquet(f"{folder}/captures")


def _record_id() -> Column:
    """Return a deterministic name-based UUID, so a revisit can reference its response regardless of write order."""
    md5_hex = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_files(
    records: Iterator[dict], folder: str, captured_at: datetime, file_bytes: int
) -> Iterator[dict]:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    for first_record in records:
        writer, captures = MemberWriter(folder, ".warc.gz"), []
        for record in chain([first_record], records):
            offset, length = writer.append(format_record(date=date, **record))
            record_type = "revisit" if record["original"] else "response"
            metadata = {
                "record_type": record_type,
                "payload_digest": record["digest"],
                "offset": offset,
                "length": length,
            }
            captures.append(record["page"] | metadata)
            if writer.size >= file_bytes or len(captures) >= FILE_RECORDS:
                break
        file_name = writer.publish()
        yield from (
            capture | {"file": file_name, "captured": timestamp} for capture in captures
        )


def format_record(
    page: dict, digest: str, size: int, payload: bytes, original: dict | None, date: str
) -> bytes:
    """Serialize a response record or, if ``original`` is set, a revisit record with HTTP headers but no payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["id"],
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [f"WARC/1.1\r\n{warc_header}\r\n".encode(), http_header, payload, b"\r\n\r\n"]
    )


def _target_uri(page: dict) -> str:
    return MISSING_URL_PLACEHOLDER if page["url"] is None else page["url"]


def parse_record(record: bytes) -> dict:
    """Parse a record into a row. A response's payload size and digest are validated against its headers."""
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    size = int(http_fields["content-length"])
    is_response = fields["warc-type"] == "response"
    if is_response and (hashlib.sha1(payload).hexdigest(), len(payload)) != (
        digest,
        size,
    ):
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id = fields.get("warc-page-id")
    refers_to = fields.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["warc-target-uri"] == MISSING_URL_PLACEHOLDER
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if is_response else None,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch the record for each capture with a range read.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For a revisit, ``payload`` is null until
    ``resolve_revisits`` fills it in, and ``refers_to`` is the page id of the original response.
    """
    warc_folder = qualify_path(captures.sparkSession, f"{folder}/warc")

    def read_partition(locations: Iterator[dict]) -> Iterator[dict]:
        with MemberReader(warc_folder) as reader:
            for location in locations:
                yield parse_record(
                    reader.read(
                        location["file"], location["offset"], location["length"]
                    )
                )

    # Captures are much smaller than their records, so set the partition count explicitly instead of sizing by bytes.
    num_partitions = get_shuffle_partitions(captures.sparkSession)
    offset_bucket = F.floor(F.col("offset") / READ_SPAN_BYTES)
    locations = captures.select("file", "offset", "length").repartition(
        num_partitions, "file", offset_bucket
    )
    return map_rows(
        locations.sortWithinPartitions("file", "offset"), read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, folder: str) -> DataFrame:
    """Fill in each revisit's payload from its original response, reading each response only once."""
    records = materialize(records)
    captures = records.sparkSession.read.schema(CAPTURE_SCHEMA).parquet(
        f"{folder}/captures"
    )
    revisit_digests = (
        records.filter(F.col("record_type") == "revisit")
        .select("payload_digest")
        .distinct()
    )
    responses = captures.filter(F.col("record_type") == "response").dropDuplicates(
        ["payload_digest"]
    )
    originals = read_records(
        responses.join(revisit_digests, "payload_digest", "left_semi"), folder
    )
    payloads = originals.select("payload_digest", F.col("payload").alias("stored"))
    joined = balanced_lookup(records, payloads, ["payload_digest"], "page_id")
    return joined.withColumn("payload", F.coalesce("payload", "stored")).select(
        records.columns
    )
