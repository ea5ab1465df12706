"""Read and write WARC 1.1 web archives, with an index for random access to records.

An archive is a folder. ``records`` holds the ``.warc.gz`` files, in which each record is a separate
gzip member. ``index`` is a Parquet table with every record's file, offset, length, URL and digest.
Readers filter the index first, and then fetch only the matching byte ranges.

Each task attempt writes uniquely named files, and Spark commits the index rows of only one attempt.
Orphaned files from a lost executor are therefore never read.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.frames import with_salt
from riskloom.llm.text import null_to_empty
from riskloom.llm.workers import (
    Batches,
    create_file,
    map_batches,
    open_file,
    rebatch_by_text_size,
)
from riskloom.session import get_parallelism
from riskloom.sources.folders import Folder

FILE_BYTES = 2**30
MAX_GAP_BYTES = 2**18
MAX_READ_BYTES = 2**22

PAYLOAD_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

_GZIP_WBITS = zlib.MAX_WBITS | 16
_ENTRIES_PER_BATCH = 10_000
_DOUBLE_CRLF = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record is unreadable or does not match its index entry."""


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` and return the new index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    a ``response``, and its duplicates are ``revisit`` records that refer to it and omit the payload.

    Null ``html`` becomes an empty payload, and payloads are never truncated. A null URL stays null
    in the index and becomes ``about:blank`` in the record. Rows that tie for the smallest id are all
    responses. Rows with a null id are also responses, but are never referenced. Other columns are
    ignored, and empty input produces an empty archive. Fails if ``path`` already has an index.
    """
    folder = Folder(pages.sparkSession, path)
    entries = map_batches(
        _mark_revisits(pages, min_revisit_bytes),
        _write_files,
        from_arrow_schema(_INDEX_SCHEMA),
        folder_uri=(folder / "records").uri,
        date=f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    folder.write_table("index", entries)
    return read_index(pages.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: one row per record with its metadata, ``file``, ``offset`` and ``length``."""
    return Folder(spark, path).read_table("index")


def read_records(
    selection: DataFrame, path: str, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read, parse and verify the records for the index rows in ``selection``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload for both record types.
    A revisit's ``payload`` is null; use ``resolve_revisits`` to find the responses that store it.
    Records at most ``max_gap_bytes`` apart are fetched in one read.
    """
    spark = selection.sparkSession
    sorted_entries = (
        selection.select("file", "offset", "length", "url", "payload_digest")
        .repartitionByRange(get_parallelism(spark), "file", "offset")
        .sortWithinPartitions("file", "offset")
    )
    return map_batches(
        sorted_entries,
        _read_files,
        from_arrow_schema(_RECORD_SCHEMA),
        folder_uri=(Folder(spark, path) / "records").uri,
        max_gap_bytes=max_gap_bytes,
    )


def resolve_revisits(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ``index`` rows for the responses referenced by revisits in ``selection``."""
    join_keys = selection.select(
        F.col("refers_to").alias("page_id"), "payload_digest"
    ).distinct()
    return index.join(join_keys, ["page_id", "payload_digest"], "left_semi")


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int, max_read_bytes: int = MAX_READ_BYTES
) -> Iterator[list[dict]]:
    """Group one file's index entries into range reads. Entries must be sorted by offset."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap_bytes
            or _end_offset(entry) - group[0]["offset"] > max_read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload digest and, for revisits, the id and URL of the ``original``."""
    payload = null_to_empty("html").cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    salted = with_salt(hashed, "page_id")
    per_salt = (
        salted.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("payload_digest", "salt")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.max("page_id").alias("last_id"),
        )
    )
    duplicate_groups = per_salt.withColumn(
        "first", F.min("first").over(Window.partitionBy("payload_digest"))
    ).where("last_id > first.page_id")
    original = F.when(F.col("page_id") > F.col("first.page_id"), F.col("first"))
    return salted.join(duplicate_groups, ["payload_digest", "salt"], "left").select(
        *hashed.columns, original.alias("original")
    )


def _write_files(
    batches: Batches, folder_uri: str, date: str, file_bytes: int
) -> Batches:
    pages = (
        page
        for batch in rebatch_by_text_size(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        name, entries = f"{uuid.uuid4().hex}.warc.gz", []
        with create_file(folder_uri, name) as file:
            offset = file.write(_build_warcinfo_record(name, date))
            for page in chain([first_page], pages):
                length = file.write(_build_page_record(page, date))
                entries.append(
                    dict(_page_metadata(page), file=name, offset=offset, length=length)
                )
                offset += length
                if len(entries) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
                if offset >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _page_metadata(page: dict) -> dict:
    original = page["original"]
    return {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": "revisit" if original else "response",
        "refers_to": original["page_id"] if original else None,
        "payload_bytes": len(page["payload"]),
        "payload_digest": page["payload_digest"],
    }


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        headers, b"software: riskloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload_digest = page["payload_digest"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": PAYLOAD_TYPE,
        "Content-Length": len(page["payload"]),
    }
    http_header_bytes = _serialise_headers("HTTP/1.1 200 OK", http_headers)
    if not original:
        return _serialise_record(headers, http_header_bytes + page["payload"])
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, payload_digest),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialise_record(headers | revisit_headers, http_header_bytes)


def _record_id(page: dict, payload_digest: str) -> str:
    """Return a deterministic id, so revisits can derive it without reading the original record."""
    name = f"{page['page_id']} {payload_digest} {_escape_target_uri(page['url'])}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so the URL is safe to use in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _serialise_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _serialise_record(headers: dict, block: bytes) -> bytes:
    header_bytes = _serialise_headers(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(header_bytes + block + _DOUBLE_CRLF) + compressor.flush()


def _read_files(batches: Batches, folder_uri: str, max_gap_bytes: int) -> Batches:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, file_entries in groupby(entries, itemgetter("file")):
        with open_file(folder_uri, name) as file:
            for group in coalesce_ranges(file_entries, max_gap_bytes):
                base = group[0]["offset"]
                data = file.read_at(_end_offset(group[-1]) - base, base)
                records = [
                    _parse_record(data[e["offset"] - base : _end_offset(e) - base], e)
                    for e in group
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(gzip_member: bytes, entry: dict) -> dict:
    location = f"{entry['file']} at offset {entry['offset']}"
    try:
        headers, body = _split_headers_and_body(
            zlib.decompress(gzip_member, _GZIP_WBITS)
        )
        http_headers, payload = _split_headers_and_body(
            body[: int(headers["Content-Length"])]
        )
        header_digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    except (zlib.error, KeyError, ValueError) as error:
        raise CorruptRecordError(f"No readable record in {location}") from error
    is_response = headers["WARC-Type"] == "response"
    payload_digest = (
        hashlib.sha256(payload).hexdigest() if is_response else header_digest
    )
    if not payload_digest == header_digest == entry["payload_digest"]:
        raise CorruptRecordError(
            f"The record in {location} does not have the indexed digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": entry["url"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": payload_digest,
        "payload": payload if is_response else None,
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_DOUBLE_CRLF)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
