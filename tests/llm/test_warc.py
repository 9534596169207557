"""Derived archive records, from responses made up for these tests."""

from __future__ import annotations

import gzip
import json
import time
import zlib

import pytest

from caseflow.llm import warc

PAGE = "<head><title>Its &amp; title</title></head><body><script>no</script><p>Fish &amp; chips<br>now é <a href='/x?a=1&amp;b=2'>here</a> 3 < 4"


def response(body: bytes, *http: str, kind: str = "text/html; charset=utf-8", warc_type: str = "response") -> bytes:
    http_block = "\r\n".join(["HTTP/1.1 200 OK", f"Content-Type: {kind}", *http]).encode() + b"\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: {len(http_block)}\r\n\r\n"
    return head.encode() + http_block + b"\r\n\r\n"


def test_both_records_refer_to_their_source_and_keep_all_headers():
    metadata, conversion = warc.derived(response(PAGE.encode(), "Set-Cookie: a=1", "Set-Cookie: b=2"))
    assert metadata["refers_to"] == conversion["refers_to"] == "<urn:a>"
    assert metadata["payload_digest"] == conversion["payload_digest"] == warc.digest(PAGE.encode())
    assert conversion["content"].decode() == "Fish & chips\nnow é here 3 < 4"
    found = json.loads(metadata["content"])
    assert [value for name, value in found["http_headers"] if name == "set-cookie"] == ["a=1", "b=2"]
    assert (found["title"], found["links"]) == ("Its & title", ["/x?a=1&b=2"])
    assert ["warc-target-uri", "http://a.example/"] in found["warc_headers"]


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (gzip.compress(PAGE.encode()), ["Content-Encoding: gzip"]),
        (zlib.compress(PAGE.encode()), ["Content-Encoding: deflate"]),
        (b"5;x=y\r\n" + PAGE.encode()[:5] + b"\r\n%x\r\n" % (len(PAGE.encode()) - 5) + PAGE.encode()[5:] + b"\r\n0\r\n\r\n", ["Transfer-Encoding: chunked"]),
    ],
)
def test_encoded_bodies_are_unpacked(body, headers):
    _, conversion = warc.derived(response(body, *headers))
    assert conversion["content"].decode() == "Fish & chips\nnow é here 3 < 4"


def test_only_pages_and_texts_are_converted():
    assert [row["warc_type"] for row in warc.derived(response(b"\x89PNG\r\n", kind="image/png"))] == ["metadata"]
    assert [row["warc_type"] for row in warc.derived(response(b"x", "Content-Encoding: br"))] == ["metadata"]
    assert warc.derived(response(b"a <b", kind="text/plain"))[1]["content"] == b"a <b"
    assert warc.derived(b"") == warc.derived(response(b"", warc_type="request")) == []


def test_broken_markup_takes_no_longer_than_its_length():
    start = time.process_time()
    for piece in (b"<!-- ", b"<", b"<a href='", b"<div>", b"</"):
        warc.derived(response(piece * (500_000 // len(piece))))
        warc.derived(response(piece * (500_000 // len(piece)) + b">"))
    assert time.process_time() - start < 30


def test_table_of_records(spark):
    page, other = response(PAGE.encode()), response(b"", kind="image/png")
    rows = spark.createDataFrame([(page, "clash"), (page, None), (other, None), (None, None), (bytearray(b"junk"), None)], "record binary, content string")
    found = warc.derive_records(rows).collect()
    assert sorted(row.warc_type for row in found) == ["conversion"] * 2 + ["metadata"] * 3
    assert warc.derive_records(rows.where("record is null")).isEmpty()
