"""Web archives (WARC 1.1, ISO 28500): write pages as records and read them back by byte range.

Each record is a separate gzip member. A payload is stored once, in a *response* record; other
pages with the same payload get a *revisit* record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultcast.llm.arrays import (
    CHUNK_BYTES,
    Batches,
    column_to_numpy,
    slice_by_weight,
    rebatch_by_text_bytes,
)
from faultcast.llm.files import StorageDirectory, GzipMemberReader, GzipMemberWriter
from faultcast.llm.frames import aggregate_by_key, sanitize_text
from faultcast.sources.workspace import Location, materialize

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_MAX_BROADCAST_BYTES = 32 << 20
# Records within the same 2 ** n bytes of a file are read by one task, in order.
_LOCALITY_BITS = 18

_LOCATION_COLUMNS = ["file", "offset", "length"]
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload_bytes": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: Location,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    bytes_per_file: int = 1 << 30,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` into a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated, with the lowest id as the response.
    Returns the captures: ``page_id``, ``url``, ``payload_bytes``, and the file, offset and length
    of the ``record`` and of the ``response`` that stores its payload. Spark commits the captures to
    ``folder/captures``, so orphan files left in ``folder/warc`` by failed tasks are never read.

    Null html is treated as empty, a null or empty url becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Duplicate rows each get a record, and a row with a null id is
    always a response. Long pages are not split, other columns are ignored, and empty input writes
    no archives.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    (folder / "warc").make_folder()
    warc_dir = StorageDirectory((folder / "warc").uri())

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks = rebatch_by_text_bytes(batches)
        for first_chunk in chunks:
            with GzipMemberWriter(warc_dir, ".warc.gz") as archive:
                for chunk in chain([first_chunk], chunks):
                    captures = [
                        _append_record(archive, page, date)
                        for page in chunk.to_pylist()
                    ]
                    yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)
                    if archive.size >= bytes_per_file:
                        break

    pages_with_originals = _with_originals(pages, min_revisit_bytes)
    captures_path = (folder / "captures").path
    pages_with_originals.mapInArrow(
        write_partition, from_arrow_schema(_CAPTURE_SCHEMA)
    ).write.parquet(captures_path)
    return _with_responses(pages.sparkSession.read.parquet(captures_path))


def read_records(captures: DataFrame, folder: Location) -> DataFrame:
    """Read and parse each capture's record, resolving revisits to their response payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``,
    ``refers_to``, ``url`` and the ``payload``, all from the archives. A payload that does not match
    its record's digest raises an error.
    """
    warc_dir = StorageDirectory((folder / "warc").uri())

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        with closing(GzipMemberReader(warc_dir)) as record_reader, closing(
            GzipMemberReader(warc_dir)
        ) as response_reader:
            for batch in batches:
                for chunk in slice_by_weight(
                    column_to_numpy(batch, "payload_bytes"), CHUNK_BYTES
                ):
                    rows = [
                        _read_record(record_reader, response_reader, row)
                        for row in batch[chunk].to_pylist()
                    ]
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    offset_bucket = F.shiftright("record.offset", _LOCALITY_BITS)
    return (
        captures.select("record", "response", "payload_bytes")
        .repartition("record.file", offset_bucket)
        .sortWithinPartitions("record.file", "record.offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def target_uri(url: Column) -> Column:
    """Return the URL a page is archived under, defaulting to ``about:blank``."""
    return F.coalesce(
        F.nullif(F.trim(sanitize_text(url)), F.lit("")), F.lit("about:blank")
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page to revisits. Duplicate detection shuffles digests, not payloads."""
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        target_uri(F.col("url")).alias("url"),
        sanitize_text("html").cast("binary").alias("text"),
    ).withColumn("content", F.unhex(F.sha2("text", 256)))
    is_eligible = F.col("page_id").isNotNull() & (
        F.octet_length("text") >= min_revisit_bytes
    )
    digests = materialize(hashed_pages.where(is_eligible).drop("text"))
    first_page = F.min(F.struct("page_id", "url")).alias("original")
    max_page_id = F.max("page_id").alias("last")
    originals = aggregate_by_key(digests, "content", first_page, max_page_id).where(
        "original.page_id < last"
    )
    revisits = materialize(
        digests.join(originals, "content")
        .where("page_id > original.page_id")
        .select("page_id", "content", "original")
        .distinct()
    )
    estimated_bytes = (
        revisits.agg(F.sum(F.octet_length("original.url") + 100)).first()[0] or 0
    )
    revisits = (
        F.broadcast(revisits) if estimated_bytes <= _MAX_BROADCAST_BYTES else revisits
    )
    return hashed_pages.join(revisits, ["page_id", "content"], "left")


def _with_responses(captures: DataFrame) -> DataFrame:
    location = F.struct(*_LOCATION_COLUMNS)
    base_columns = ["page_id", "url", "payload_bytes", location.alias("record")]
    responses = captures.where("original_id is null")
    response_locations = aggregate_by_key(responses, "record_id", F.min(location)).toDF(
        "original_id", "response"
    )
    revisits = captures.join(response_locations, "original_id").select(
        *base_columns, "response"
    )
    return responses.select(*base_columns, location.alias("response")).union(revisits)


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _append_record(archive: GzipMemberWriter, page: dict, date: str) -> dict:
    def format_record_id(page_id: int | None) -> str:
        return (
            f"<urn:page:{page['content'].hex()}:{'' if page_id is None else page_id}>"
        )

    payload, original = page["text"], page["original"]
    block = _HTTP_HEADER % len(payload) + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": format_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": format_record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    offset, length = archive.append(header.encode() + _BLANK_LINE + block + _BLANK_LINE)
    return {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_id": fields["WARC-Record-ID"],
        "original_id": fields.get("WARC-Refers-To"),
        "payload_bytes": len(payload),
        "file": archive.name,
        "offset": offset,
        "length": length,
    }


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC header fields and the payload after its HTTP header."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]


def _parse_page_id(record_id: str) -> int | None:
    page_id = record_id.rstrip(">").rpartition(":")[2]
    return int(page_id) if page_id else None


def _read_record(
    record_reader: GzipMemberReader, response_reader: GzipMemberReader, capture: dict
) -> dict:
    fields, payload = _parse_record(record_reader.read(*capture["record"].values()))
    if fields["WARC-Type"] == "revisit":
        _, payload = _parse_record(response_reader.read(*capture["response"].values()))
    digest = _sha1_base32(payload)
    if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields.get("WARC-Refers-To", "")),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
    }
