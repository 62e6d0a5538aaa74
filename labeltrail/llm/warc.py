"""Read and write web pages as WARC 1.1 archives (ISO 28500).

Each record is a separate gzip member, so it can be fetched by offset. Tasks write to unique random
file names, and an archive is committed only once it appears in the returned manifest, so orphaned
files from failed or retried tasks are never read.
"""

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labeltrail.functions.rows import alias_columns
from labeltrail.operators.joins import lookup
from labeltrail.operators.skew import get_shuffle_partitions
from labeltrail.sources.files import Folder
from labeltrail.sources.scratch import stage

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Smaller payloads are not deduplicated because the revisit headers would take more space than they do.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30

# WARC requires a date and a target URI in every response and revisit record.
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1)
DEFAULT_URL = "about:blank"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_LEVEL = 4
_READ_BYTES = 2**16
_BATCH_BYTES = 2**23


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _build_capture_headers(
    capture: dict, header_names: tuple[str, str, str, str]
) -> dict[str, object]:
    """Map the given header names to a capture's record id, URL, date and page id."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(capture.values())))
    url = quote(capture["url"] or DEFAULT_URL, safe=string.punctuation)
    values = (
        f"<{record_id.urn}>",
        url,
        f"{(capture['captured_at'] or DEFAULT_CAPTURE_TIME).isoformat()}Z",
        capture["page_id"],
    )
    return {
        name: value
        for name, value in zip(header_names, values, strict=True)
        if value is not None
    }


def _serialise_record(page: dict) -> bytes:
    capture = page["capture"]
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + _HEADER_TERMINATOR + page["payload"]
    headers = {"WARC-Type": REVISIT if original else RESPONSE}
    headers |= _build_capture_headers(
        capture, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "WARC-Page-ID")
    )
    if original:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "WARC-Refers-To-Page-ID",
        )
        headers |= {"WARC-Profile": REVISIT_PROFILE} | _build_capture_headers(
            original, header_names
        )
    headers |= {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(capture['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        warc_header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _GZIP_LEVEL,
        mtime=0,
    )


def _write(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialise_record(page.as_py())
        for batch in batches
        for page in batch.to_struct_array()
    )
    for first_record in records:
        fs, path = _resolve_file_system(folder)
        fs.create_dir(path)
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=_READ_BYTES
        ) as archive:
            for record in chain([first_record], records):
                archive.write(record)
                record_count += 1
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "archive": [f"{folder.rstrip('/')}/{file_name}"],
                "records": [record_count],
            }
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` and return a manifest of each ``archive`` and its record count.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the largest
    id is written as the response and the others as revisits. Null ids sort lowest, and rows tied for
    the largest id are all written as responses.

    Only ``page_id``, ``url`` and ``html`` are used from ``pages``. Null html is treated as empty, a
    missing url defaults to ``DEFAULT_URL`` and a missing timestamp to ``DEFAULT_CAPTURE_TIME``.
    Timestamps are interpreted as UTC. Empty input produces no archives.
    ``folder`` must be accessible to executors through PyArrow.
    """
    payload = coalesce("html", lit("")).cast("binary")
    capture_time = (lit(None) if captured_at is None else captured_at).cast(
        "timestamp_ntz"
    )
    capture = alias_columns(
        page_id=col("page_id").cast("bigint"),
        url=col("url"),
        captured_at=capture_time,
        sha1=sha1(payload),
    )
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    content_hash = when(
        F.length(payload) >= MIN_REVISIT_BYTES, unhex(sha2(payload, 256))
    )
    hashed_pages = pages.select(
        *alias_columns(capture=struct(*capture), payload=payload, content=content_hash)
    )
    by_hash = hashed_pages.where(isnotnull("content")).groupBy("content")
    originals = stage(
        by_hash.agg(*alias_columns(original=F.max("capture"), copies=count("*"))).where(
            "copies > 1"
        )
    )
    is_revisit = isnotnull("original") & ~equal_null(
        "original.page_id", "capture.page_id"
    )
    records = lookup(
        hashed_pages, originals, ["content"], "left", scatter_nulls_by=["capture"]
    ).select(
        "capture",
        F.length("payload").alias("payload_bytes"),
        when(is_revisit, col("original")).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    write_partition = partial(
        _write,
        folder=Folder(pages.sparkSession, str(folder)).uri(),
        archive_bytes=archive_bytes,
    )
    return stage(records.mapInArrow(write_partition, "archive string, records bigint"))


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def parse_record(record: bytes) -> dict[str, object] | None:
    """Parse a response or revisit record, returning ``None`` for other record types.

    Raises ``ValueError`` if a response payload does not match its SHA-1 digest.
    """
    headers, body = _split_headers(record)
    if headers["warc-type"] not in (RESPONSE, REVISIT):
        return None
    http_headers, payload = _split_headers(body[: int(headers["content-length"])])
    algorithm, _, encoded_digest = headers.get("warc-payload-digest", "").partition(":")
    size = http_headers.get("content-length")
    digest = base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    if headers["warc-type"] == RESPONSE:
        expected_digest = digest
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not match its digest"
            )
    int_fields = {
        "page_id": headers.get("warc-page-id"),
        "refers_to": headers.get("warc-refers-to-page-id"),
        "payload_bytes": size,
    }
    return {
        name: int(value) for name, value in int_fields.items() if value is not None
    } | {
        "url": headers["warc-target-uri"],
        "captured_at": datetime.fromisoformat(headers["warc-date"].removesuffix("Z")),
        "record_type": headers["warc-type"],
        "payload_digest": digest,
        "payload": payload,
    }


def _read_archive_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        fs, path = _resolve_file_system(archive)
        rows, buffered_bytes = [], 0
        with fs.open_input_stream(path, compression=None) as stream:
            for offset, length, record in _iter_gzip_members(stream):
                if fields := parse_record(record):
                    rows.append(
                        fields
                        | {"archive": archive, "offset": offset, "length": length}
                    )
                    buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Stream the response and revisit records of each listed ``archive`` into a DataFrame with ``RECORD_SCHEMA``.

    A revisit has an empty ``payload`` but reports the original's size and digest. A corrupt archive fails the job.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    repartitioned = archives.select("archive").repartitionByRange(
        get_shuffle_partitions(archives.sparkSession), "archive"
    )
    return repartitioned.mapInArrow(
        partial(_read_archive_batches, schema=schema),
        from_arrow_schema(schema, prefer_timestamp_ntz=True),
    )
