"""Tests for writing WARC archives and reading records through their index."""

import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, PythonException

from riskloom.llm.warc import (
    coalesce_ranges,
    resolve_revisits,
    read_records,
    write_archive,
)
from tests.llm import corpora

PAGE_SCHEMA = "page_id bigint, url string, html string"
RESULT_COLUMNS = (
    "page_id",
    "url",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "payload",
)

# These pages are synthetic test data, including the injected headers.
LARGE, SMALL = "é" * 50, "x" * 99
INJECTED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
ROWS = [
    *[(10 + n, f"http://example.com/{n}", LARGE) for n in range(30)],
    (0, "http://example.com/ü first\r\nWARC-Type: revisit", LARGE),
    (0, None, LARGE),
    (None, "http://example.com/anonymous", LARGE),
    (1, "", SMALL),
    (2, None, SMALL),
    (3, None, None),
    (4, None, ""),
    (5, None, INJECTED_WARC_HEADER),
    (6, None, corpora.generate_text(1, 1_000_000)),
]


def expected(page_id, url, html) -> tuple:
    payload = (html or "").encode()
    size_and_digest = len(payload), hashlib.sha256(payload).hexdigest()
    if html == LARGE and page_id:
        return page_id, url, "revisit", 0, *size_and_digest, None
    return page_id, url, "response", None, *size_and_digest, payload


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "web archive"


@pytest.fixture
def index(table, folder):
    pages_df = corpora.with_conflicting_columns(table(ROWS, PAGE_SCHEMA))
    return write_archive(pages_df, str(folder), file_bytes=3000)


def test_all_pages_round_trip(index, folder):
    (folder / "records" / "left-by-a-lost-executor.warc.gz").write_bytes(b"half a rec")
    actual = corpora.collect_multiset(read_records(index, str(folder)), *RESULT_COLUMNS)
    assert actual == Counter(expected(*row) for row in ROWS)


def test_reads_filtered_records_and_resolves_revisits(index, folder):
    filtered_df = index.where("url LIKE '%/2_' OR page_id = 5")
    records_df = read_records(filtered_df, str(folder), max_gap_bytes=0)
    assert sorted(row.page_id for row in records_df.collect()) == [5, *range(30, 40)]
    responses_df = read_records(resolve_revisits(filtered_df, index), str(folder))
    assert set(corpora.collect_multiset(responses_df, "page_id", "payload")) == {
        (0, LARGE.encode())
    }


def test_files_parse_as_standard_warc_without_index(index, folder):
    headers = []
    files = list((folder / "records").iterdir())
    for file in files:
        data = gzip.decompress(file.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            length = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[length : length + 4] == b"\r\n\r\n"
            )
            data = data[length + 4 :]
    type_counts = Counter(header["WARC-Type"] for header in headers)
    assert (
        type_counts == {"warcinfo": len(files), "revisit": 30, "response": 9}
        and len(files) > 1
    )
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"] for header in headers if "WARC-Refers-To" in header
    } < response_ids


def test_invalid_offset_raises_corrupt_record_error(index, folder):
    shifted_df = index.withColumn("offset", index["offset"] + 1)
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(shifted_df, str(folder)).collect()


def test_coalesce_ranges_respects_gap_and_size_limits():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = coalesce_ranges(entries, max_gap_bytes=5, max_read_bytes=40)
    offsets = [[entry["offset"] for entry in group] for group in groups]
    assert offsets == [[0, 10, 25], [41, 51, 61, 71], [81]]


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(table, folder):
    assert (
        read_records(
            write_archive(table([], PAGE_SCHEMA), str(folder)), str(folder)
        ).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archive(table([], PAGE_SCHEMA), str(folder))
