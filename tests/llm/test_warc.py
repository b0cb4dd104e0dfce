"""Tests for reading and writing WARC files. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from footfall.llm import queries, warc
from footfall.llm.warc import archive_pages, page_index
from footfall.llm.warc_files import read_chunks, write_chunks
from footfall.scratch import materialize
from tests.llm.support import generate_text, sample_rows
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    get_sample_folder,
    table,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_index_row(page_id, html, record_type="response", refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def make_external_warc_record(payload, digest_of=None):
    digest = base64.b32encode(hashlib.sha1(digest_of or payload).digest()).decode()
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: two\r\n lines\r\n"
    return (
        f"{header}WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        + payload
    )


def test_revisit_records_and_edge_cases_round_trip(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 9
    cases = [
        (7, at_threshold, "revisit", 3),
        (3, at_threshold, "response", None),
        (3, at_threshold, "revisit", 3),
        (None, at_threshold, "revisit", 3),
        *(
            (page_id, html, "response", None)
            for page_id, html in enumerate(
                [below_threshold, below_threshold, None, ""], start=10
            )
        ),
        (13, "", "response", None),
        (None, embedded_headers, "response", None),
        *(
            (page_id, generate_text(1, 300), "revisit", -1)
            for page_id in range(100, 200)
        ),
        (-1, generate_text(1, 300), "response", None),
    ]
    urls = {7: None, 10: "http://a.org/a b\r\nWARC-Type: x"}
    pages = table(
        spark,
        [(case[0], urls.get(case[0], "http://a.org/é"), case[1]) for case in cases],
        PAGES_SCHEMA,
    )
    conflicting_columns = dict.fromkeys(
        ["payload", "digest", "identity", "record_id"], lit("mine")
    )
    folder = str(tmp_path / "my archives")
    archive_pages(pages.withColumns(conflicting_columns), folder, chunk_bytes=64)

    index = page_index(read_chunks(spark, folder, chunk_bytes=50))
    assert Counter(collect_sorted_rows(index, *INDEX_COLUMNS)) == Counter(
        make_index_row(*case) for case in cases
    )
    assert index.select("record_id").distinct().count() == len(cases)
    written_urls = {row.url for row in index.collect()}
    assert written_urls == {
        "about:blank",
        "http://a.org/a%20b%0D%0AWARC-Type:%20x",
        "http://a.org/é",
    }
    with pytest.raises(FileExistsError):
        archive_pages(pages, folder)


def test_skewed_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    html = generate_text(1, 40)
    pages = table(
        spark,
        [(1, "http://a.org", html)] * 8001 + [(2, None, "short")] * 1500,
        PAGES_SCHEMA,
    )
    records_per_file = collect_sorted_rows(
        archive_pages(pages, str(tmp_path / "hot")), "records"
    )
    assert max(records_per_file) < (5000,)
    index = page_index(read_chunks(spark, str(tmp_path / "hot")))
    expected = {
        make_index_row(1, html): 1,
        make_index_row(1, html, "revisit", 1): 8000,
        make_index_row(2, "short"): 1500,
    }
    assert Counter(collect_sorted_rows(index, *INDEX_COLUMNS)) == expected
    assert index.select("record_id").distinct().count() == 9501


def test_payloads_reach_writer_without_shuffle_or_sort(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc, "write_ordered_chunks", lambda chunks, *_: get_physical_plan(chunks)
    )
    pages = materialize(
        table(
            spark,
            [(page_id, None, generate_text(page_id % 3, 40)) for page_id in range(9)],
            PAGES_SCHEMA,
        )
    )
    assert not re.search(r"\b(Exchange|Sort)\b", archive_pages(pages, str(tmp_path)))


def test_large_payload_is_chunked_with_running_digests(spark, tmp_path):
    payloads = [generate_text(seed, 40_000) for seed in range(12)]
    pages = table(
        spark,
        [(page_id, "http://a.org", html) for page_id, html in enumerate(payloads)],
        PAGES_SCHEMA,
    )
    assert (
        archive_pages(
            pages, str(tmp_path / "first"), chunk_bytes=10_000, archive_bytes=1
        ).count()
        == 12
    )
    for path in (tmp_path / "first").iterdir():
        decompressor = zlib.decompressobj(wbits=31)
        header, block = decompressor.decompress(path.read_bytes()).split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        assert decompressor.eof and not decompressor.unused_data

    write_chunks(
        read_chunks(spark, str(tmp_path / "first"), 7000).repartition(5),
        str(tmp_path / "copy"),
    )
    chunks = (
        read_chunks(spark, str(tmp_path / "copy"), 65_536)
        .filter("headers['X-Page-ID'] = '0'")
        .orderBy("chunk_no")
    )
    reassembled = b""
    for chunk in chunks.collect():
        reassembled += chunk.data
        assert len(chunk.data) <= 65_536 and chunk.is_last == (
            reassembled == payloads[0].encode()
        )
        assert (chunk.bytes_so_far, chunk.sha256_so_far) == (
            len(reassembled),
            hashlib.sha256(reassembled).hexdigest(),
        )
    assert reassembled == payloads[0].encode()


def test_reads_archives_written_by_other_tools(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(make_external_warc_record(b"\xff\x00data"))
    [chunk] = read_chunks(spark, str(tmp_path)).collect()
    assert (chunk.data, chunk.http_head, chunk.headers["Note"]) == (
        b"\xff\x00data",
        b"",
        "two lines",
    )


@pytest.mark.parametrize(
    "content",
    [
        make_external_warc_record(b"data")[:-1],
        make_external_warc_record(b"data", digest_of=b"x"),
        b"junk",
    ],
)
def test_corrupt_archive_raises_on_read(spark, tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        read_chunks(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        archive_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path / "none")).collect()
        == []
    )
    assert page_index(read_chunks(spark, str(tmp_path / "none"))).collect() == []


def test_archived_pages_query_round_trips_every_page(spark):
    expected = [make_index_row(*row) for row in sample_rows("pages", "page_id", "html")]
    assert (
        collect_sorted_rows(queries.archived_pages(spark, get_sample_folder("sf0.001")))
        == expected
    )
