"""Write web pages as WARC 1.1 archives with deduplicated payloads, and read such archives back.

Every record is a separate gzip member, so it can be fetched by offset and length. Tasks stream to and
from any store that Arrow's file systems support. The manifest returned by the writer is the source of truth
for which files are valid: an executor lost mid-write leaves an orphan file that the manifest does not list.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payroute.llm.text import utf8
from payroute.runtime import (
    resolve_hadoop_path,
    get_shared_folder,
    get_shuffle_partitions,
    staged,
)

MANIFEST_SCHEMA = "archive string, n_records bigint, n_bytes bigint"
RECORD_SCHEMA = """page_id bigint, url string, captured_at timestamp, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint"""

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
PLACEHOLDER_URL = "about:blank"
PAGE_URN_PREFIX = "<urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_WBITS = 31
BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str | None = None,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 128 << 20,
) -> DataFrame:
    """Write a record per row of ``page_id, url, html``, and return the manifest: ``archive, n_records, n_bytes``.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id becomes the response
    record and the others become revisit records. Files of about ``archive_bytes`` go to a new subdirectory of
    ``output_dir`` (by default the cluster's shared folder), so nothing is ever overwritten.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty URL becomes
    ``about:blank``, characters not allowed in a URI are percent-encoded, and a null ``captured_at`` becomes the
    Unix epoch. Duplicate rows produce duplicate records. A row without an id is always a response. Other columns
    are ignored, and empty input writes no files.
    """
    file_system, root = resolve_hadoop_path(
        pages.sparkSession, output_dir or get_shared_folder(pages.sparkSession)
    )
    target_dir = f"{file_system.makeQualified(root).toUri().toASCIIString()}/warc-{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        members = (
            zlib.compress(
                format_record(*(value.as_py() for value in row)), 4, GZIP_WBITS
            )
            for row in rows
        )
        for first_member in members:
            archive = f"{target_dir}/{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            n_bytes = 0
            arrow_fs, path = fs.FileSystem.from_uri(archive)
            arrow_fs.create_dir(posixpath.dirname(path))
            with arrow_fs.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as file:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [archive], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    micros = (
        lit(0)
        if captured_at is None
        else zeroifnull(unix_micros(captured_at.cast("timestamp")))
    )
    captures = pages.select(
        col("page_id").cast("bigint"), utf8("url"), micros.alias("micros"), utf8("html")
    )
    records = captures.join(
        _find_revisits(captures, min_revisit_bytes), "page_id", "left"
    )
    return staged(records.mapInArrow(write_partition, MANIFEST_SCHEMA))


def read_archives(manifest: DataFrame) -> DataFrame:
    """Return one row per record, with the ``RECORD_SCHEMA`` columns and ``payload``, which is null for a revisit.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full payload, even for a revisit.
    A truncated file, or a payload that does not match its digest, raises an error.
    """
    schema = StructType.fromDDL(f"{RECORD_SCHEMA}, payload binary")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            for record in iter_records(archive):
                pending.append(record)
                n_bytes += 1000 + len(record["payload"] or b"")
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                    pending, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return repartition_archives(manifest).mapInArrow(read_partition, schema)


def repartition_archives(manifest: DataFrame) -> DataFrame:
    """Repartition the archive paths across the cluster.

    The partition count is explicit because Spark sees only short strings, not the size of the files.
    """
    return manifest.select("archive").repartition(
        get_shuffle_partitions(manifest.sparkSession), "archive"
    )


def format_record(
    page_id: int | None,
    url: bytes,
    micros: int,
    payload: bytes,
    refers_to: int | None,
    original_digest: bytes | None,
) -> bytes:
    """Serialize a WARC response record, or a revisit record that keeps only the HTTP headers."""
    digest = hashlib.sha1(payload).digest()
    is_revisit = (
        refers_to is not None and hashlib.sha256(payload).digest() == original_digest
    )
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"{PAGE_URN_PREFIX}{page_id}>"
        ),
        "WARC-Date": (EPOCH + timedelta(microseconds=micros))
        .isoformat()
        .replace("+00:00", "Z"),
        "WARC-Target-URI": quote(url, safe=punctuation) or PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"{PAGE_URN_PREFIX}{refers_to}>",
        }
    else:
        block += payload
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR


def iter_records(archive: str) -> Iterator[dict]:
    """Yield an archive's response and revisit records in file order, holding one in memory at a time."""
    arrow_fs, path = fs.FileSystem.from_uri(archive)
    with arrow_fs.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file:
        for offset, length, content in _gzip_members(file, archive):
            warc_headers, body = _parse_headers(content)
            if warc_headers["warc-type"] not in ("response", "revisit"):
                continue
            http_headers, payload = _parse_headers(
                body[: int(warc_headers["content-length"])]
            )
            digest = base64.b32decode(
                warc_headers["warc-payload-digest"].removeprefix("sha1:")
            )
            is_revisit = warc_headers["warc-type"] == "revisit"
            if not is_revisit and hashlib.sha1(payload).digest() != digest:
                raise ValueError(
                    f"the record at byte {offset} of {archive} does not match its digest"
                )
            yield {
                "page_id": _parse_page_id(warc_headers["warc-record-id"]),
                "url": warc_headers["warc-target-uri"],
                "captured_at": datetime.fromisoformat(warc_headers["warc-date"]),
                "record_type": warc_headers["warc-type"],
                "refers_to": _parse_page_id(warc_headers.get("warc-refers-to", "")),
                "payload_bytes": (
                    int(http_headers["content-length"]) if is_revisit else len(payload)
                ),
                "payload_digest": digest.hex(),
                "archive": archive,
                "offset": offset,
                "length": length,
                "payload": None if is_revisit else payload,
            }


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, refers_to, digest`` for the pages to be written as revisits.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    candidates = captures.where(
        col("page_id").isNotNull() & (F.length("html") >= min_bytes)
    )
    digests = staged(
        candidates.selectExpr("page_id", "unhex(sha2(html, 256)) AS digest")
    )
    id_ranges = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")
    )
    revisits = digests.join(
        staged(id_ranges.where("first < refers_to")), "digest"
    ).where("page_id < refers_to")
    deduplicated = revisits.groupBy("page_id").agg(
        F.max(struct("refers_to", "digest")).alias("original")
    )
    return staged(deduplicated.select("page_id", "original.*"))


def _gzip_members(
    file: pa.NativeFile, archive: str
) -> Iterator[tuple[int, int, bytes]]:
    offset, pending = 0, b""
    while pending := pending or file.read(1 << 14):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or file.read(1 << 14)):
                raise ValueError(f"{archive} ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(pending))
            length = length + len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body. Skip the start line."""
    header_block, _, body = message.partition(HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_page_id(record_id: str) -> int | None:
    return (
        int(record_id[len(PAGE_URN_PREFIX) : -1])
        if record_id.startswith(PAGE_URN_PREFIX)
        else None
    )
