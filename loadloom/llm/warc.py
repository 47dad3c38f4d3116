"""Write and read WARC archives with deduplicated payloads, and resolve their revisit records."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import islice
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from loadloom.llm.batches import BLOCK_BYTES, arrow_schema, iter_rows
from loadloom.llm.rows import (
    join_groups,
    filter_by_decisions,
    min_row_by,
    text_or_empty,
)
from loadloom.llm.tables import materialize_with_row_ids, materialize
from loadloom.llm.warc_records import (
    decode_records,
    encode_record,
    build_http_headers,
    extract_payload,
)
from loadloom.sources.folders import Folder

RECORDS_SCHEMA = (
    "archive STRING, record_id STRING, record_type STRING, page_id BIGINT, url STRING, date STRING, "
    "stated_digest STRING, payload_bytes BIGINT, payload_digest STRING, payload BINARY"
)

# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MAX_CONCURRENT_RENAMES = 32

# Staging directory prefix, commit marker and publish marker. Readers skip these underscore-prefixed names.
_ATTEMPT = "_attempt-"
_WRITTEN = "_written.json"
_PUBLISHED = "_published.json"


def _record_id(date: str, record_type: str, *key_cols: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference a response written by another task."""
    md5_hex = md5(to_json(struct(lit(date), lit(record_type), *key_cols)))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _plan_records(pages: DataFrame, date: str, min_bytes: int) -> DataFrame:
    """Return one row per WARC record. Only headers are shuffled by digest, since revisits need no payload."""
    payload = text_or_empty("html").cast("binary")
    row_key = struct(
        "page_id", xxhash64("url", isnull("url"), payload).alias("content")
    )
    pages = pages.select(
        "page_id",
        "url",
        row_key.alias("row_key"),
        sha2(payload, 256).alias("digest"),
        octet_length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    headers = materialize_with_row_ids(
        pages.filter(col("payload_bytes") >= min_bytes).drop("payload")
    )
    digest_groups = headers.groupBy("digest").agg(
        count("*").alias("group_size"),
        min_row_by("page_id", "row_key", "serial").alias("original"),
    )
    duplicates = join_groups(
        headers, digest_groups.filter("group_size > 1"), ["digest"]
    )
    duplicates = duplicates.withColumn("kept", col("serial") == col("original.serial"))

    responses = filter_by_decisions(pages, duplicates, col("row_key"))
    responses = responses.withColumn(
        "record_id", _record_id(date, "response", "row_key")
    )
    revisits = duplicates.filter("NOT kept").select(
        *pages.drop("payload").columns,
        _record_id(date, "revisit", "row_key", "serial").alias("record_id"),
        _record_id(date, "response", "original.row_key").alias("refers_to"),
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("row_key")


def _encode_page(row: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=punctuation),
        "WARC-Page-ID": row["page_id"],
        "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
        "WARC-Refers-To": row["refers_to"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, build_http_headers(row["payload_bytes"]) + (row["payload"] or b"")
    )


def _build_archive(members: list[bytes], date: str) -> pa.RecordBatch:
    """Build an archive without its trailing NUL byte, which Spark's text writer appends as the line separator."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_OID, hashlib.sha256(members[0]).hexdigest()).urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = gzip.compress(
        encode_record(
            fields, b"software: loadloom\r\nformat: WARC File Format 1.1\r\n"
        ),
        mtime=0,
    )
    # A gzip member ends with the high byte of its uncompressed size. If nonzero (16 MiB+), append an empty member.
    last_member = (
        members[-1]
        if members[-1].endswith(b"\0")
        else members[-1] + gzip.compress(b"", mtime=0)
    )
    return pa.record_batch(
        {"content": [b"".join((warcinfo, *members[:-1], last_member[:-1]))]}
    )


def _rename_committed_files(folder: Folder) -> None:
    """Move committed files to their final paths concurrently. Files moved by an interrupted run are skipped."""
    attempt_dir = folder.read_record(_WRITTEN)["attempt"]

    def rename_file(name: str) -> None:
        folder.rename(f"{attempt_dir}/{name}", name.removesuffix(".txt") + ".warc.gz")

    file_names = (
        entry.name
        for entry in folder.entries(attempt_dir)
        if entry.name.endswith(".txt")
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        while batch := list(islice(file_names, 100 * MAX_CONCURRENT_RENAMES)):
            list(pool.map(rename_file, batch))
    folder.write_record(_PUBLISHED, {"attempt": attempt_dir})


def write_archives(
    pages: DataFrame,
    path: str,
    min_bytes: int = 100,
    written_at: datetime | None = None,
    archive_bytes: int = 64 << 20,
    compression_level: int = 3,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``*.warc.gz`` files into the new folder ``path``.

    Payloads of at least ``min_bytes`` are deduplicated: the page with the smallest ``page_id`` becomes a response
    and the others become revisits of it. Each record gets new headers and is a separate gzip member, compressed at
    ``compression_level``. Files roll over at ``archive_bytes``. Spark commits them, so task retries leave no extras.
    To resume an interrupted run, call this again with the same path; the folder cannot be read until it completes.

    Null html is treated as empty, and payloads are never truncated. A null url becomes ``about:blank``, and characters
    not allowed in a header are percent-encoded. Null ids sort last. Among duplicate rows, one becomes the response.
    Empty input produces no records. Other columns are ignored, regardless of their names.
    """
    date = (
        (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, buffered_bytes = [], 0
        for row in iter_rows(batches):
            members.append(
                gzip.compress(_encode_page(row, date), compression_level, mtime=0)
            )
            buffered_bytes += len(members[-1])
            if buffered_bytes >= archive_bytes:
                yield _build_archive(members, date)
                members, buffered_bytes = [], 0
        if members:
            yield _build_archive(members, date)

    folder = Folder(pages.sparkSession, path)
    if folder.exists(_PUBLISHED):
        raise FileExistsError(f"{folder.path} holds finished archives")
    if not folder.exists(_WRITTEN):
        if any(not name.startswith((_ATTEMPT, _WRITTEN)) for name in folder.children()):
            raise FileExistsError(f"{folder.path} holds other files")
        attempt_dir = f"{_ATTEMPT}{uuid.uuid4().hex}"
        archives = _plan_records(pages, date, min_bytes).mapInArrow(
            encode_partition, "content BINARY"
        )
        writer = archives.select(col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(f"{folder.path}/{attempt_dir}", compression="none", lineSep="\0")
        folder.write_record(_WRITTEN, {"attempt": attempt_dir})
    _rename_committed_files(folder)


def _decode_archive(path: str, content: bytes, payloads: bool) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        for fields, block in decode_records(
            gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
        ):
            payload = extract_payload(fields, block)
            yield {
                "archive": path,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "page_id": (
                    int(fields["warc-page-id"]) if "warc-page-id" in fields else None
                ),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "stated_digest": fields.get("warc-payload-digest"),
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha256(payload).hexdigest(),
                "payload": payload if payloads else None,
            }
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{path} is damaged: {error}") from error


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all records from the plain or gzipped WARC files in ``path`` into a DataFrame with ``RECORDS_SCHEMA``.

    ``stated_digest`` comes from the header; ``payload_bytes`` and ``payload_digest`` are computed from the payload.
    If ``payloads`` is false, the ``payload`` column is null. Each task holds one compressed file in memory at a time.
    A corrupt file raises an error.
    """
    schema = arrow_schema(RECORDS_SCHEMA)
    folder = Folder(spark, path)
    if folder.exists(_WRITTEN) and not folder.exists(_PUBLISHED):
        raise FileNotFoundError(
            f"the archives in {folder.path} are not finished; call write_archives again"
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for file in iter_rows(batches, at_once=1):
            for record in _decode_archive(file["path"], file["content"], payloads):
                records.append(record)
                buffered_bytes += record["payload_bytes"] + 1024
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(decode_partition, RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit in ``records`` to the response that stores its payload, on ``stated_digest``.

    Returns one row per response or revisit with ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full
    payload), ``record_type``, ``refers_to`` and ``refers_to_record`` (the matched response's ids; null for responses),
    ``url`` and ``record_id``. If several responses match, the one with the smallest ``page_id`` is used. Unmatched
    revisits are kept, with nulls in the columns that come from the response.
    """
    pages = records.filter("record_type IN ('response', 'revisit')").drop("payload")
    headers = materialize(
        pages.withColumn("stated_digest", text_or_empty("stated_digest"))
    )
    is_revisit = col("record_type") == "revisit"
    payload_cols = ("payload_bytes", "payload_digest")
    original = min_row_by(
        "page_id",
        "record_id",
        *payload_cols,
        where=~is_revisit & (col("stated_digest") != ""),
    )
    originals = headers.groupBy("stated_digest").agg(
        count_if(is_revisit).alias("group_size"), original.alias("original")
    )
    revisits = join_groups(
        headers.filter(is_revisit),
        originals.filter("group_size > 0"),
        ["stated_digest"],
    )
    revisits = revisits.withColumns(
        {name: col("original")[name] for name in payload_cols}
    )
    return revisits.unionByName(
        headers.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        *payload_cols,
        "record_type",
        col("original.page_id").alias("refers_to"),
        col("original.record_id").alias("refers_to_record"),
        "url",
        "record_id",
    )
