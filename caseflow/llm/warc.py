"""Derive metadata and plain-text records from WARC response records."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

RECORD_SCHEMA = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
    "content_type string, payload_digest string, block_digest string, content binary"
)
HIDDEN = {"script", "style", "head", "noscript", "template"}
BREAKS = set("br p div li ul ol tr table h1 h2 h3 h4 h5 h6 article section nav header footer blockquote pre".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
CHARSET = re.compile(r"charset=\"?([\w-]+)", re.IGNORECASE)
LONGEST = 64 << 20  # bytes that a body may unpack to
OPEN = re.compile(r"<[A-Za-z/!?]")
Headers = list[tuple[str, str]]


def digest(block: bytes) -> str:
    """A labelled digest as WARC headers carry it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_headers(block: bytes) -> tuple[str, Headers, bytes]:
    """First line, all headers in order (names in lower case) and what follows the blank line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers: Headers = []
    for line in lines:
        if line[:1] in (" ", "\t") and headers:  # goes on with the header before
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip().lower(), value.strip()))
    return first, headers, rest


def header(headers: Headers, name: str) -> str | None:
    """The last value of a header."""
    return next((value for key, value in reversed(headers) if key == name), None)


def unchunked(body: bytes) -> bytes:
    """The body without its chunk sizes; what doesn't follow the format is kept as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body if not parts else b"".join(parts)
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def decoded_body(body: bytes, headers: Headers) -> bytes | None:
    """The page itself, without transfer and content encoding; None if an encoding is unknown or broken."""
    if "chunked" in (header(headers, "transfer-encoding") or "").lower():
        body = unchunked(body)
    for coding in reversed((header(headers, "content-encoding") or "").lower().split(",")):
        coding = coding.strip()
        if coding in ("gzip", "x-gzip", "deflate"):
            for window in (47, -15):  # with a gzip or zlib header, or without any
                try:
                    body = zlib.decompressobj(window).decompress(body, LONGEST)
                    break
                except zlib.error:
                    continue
            else:
                return None
        elif coding not in ("", "identity"):
            return None
    return body


def decoded_text(body: bytes, content_type: str) -> str:
    found = CHARSET.search(content_type)
    try:
        return body.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


class Page(HTMLParser):
    """Collects title, links and visible text in one pass."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.links: list[str] = []
        self.titles: list[str] = []
        self.shown: list[str] = []
        self.hidden: list[str] = []
        self.in_title = False
        # The parser would look for the end of each open tag again and again, so it gets no text without one.
        last = html.rfind(">") + 1
        self.feed(html[:last])
        self.close()
        if self.in_title or not self.hidden:
            self.handle_data(unescape(OPEN.split(html[last:], maxsplit=1)[0]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += [value for name, value in attrs if name == "href" and value is not None]
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "body":
            self.hidden.clear()  # a head may be left open
        self.in_title = tag == "title" and not self.titles
        self.shown.append("\n" if tag in BREAKS else " ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in VOID and tag in self.hidden:
            self.hidden.remove(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        self.in_title = False
        self.shown.append("\n" if tag in BREAKS else " ")

    def handle_data(self, data: str) -> None:
        if self.in_title:
            self.titles.append(data)
        elif not self.hidden:
            self.shown.append(data)

    def text(self) -> str:
        """One line for each block, without empty lines."""
        lines = (" ".join(line.split()) for line in "".join(self.shown).split("\n"))
        return "\n".join(line for line in lines if line)


def derived(record: bytes) -> list[dict]:
    """The metadata record of one response, and the conversion record if it is a page or text; nothing for other records."""
    _, headers, block = split_headers(record)
    source = header(headers, "warc-record-id")
    if header(headers, "warc-type") != "response" or source is None:
        return []
    length = header(headers, "content-length") or ""
    status, http, body = split_headers(block[: int(length)] if length.isdigit() else block.removesuffix(b"\r\n\r\n"))
    content_type = header(http, "content-type") or ""
    kind = content_type.split(";")[0].strip().lower()
    page = decoded_body(body, http) if kind in ("text/html", "application/xhtml+xml") or kind.startswith("text/") else None
    title, links, text = None, [], None
    if page is not None:
        text = decoded_text(page, content_type)
        if "html" in kind:
            found = Page(text)
            title, links, text = " ".join("".join(found.titles).split()) or None, found.links, found.text()
    metadata = {"warc_headers": headers, "http_status": status, "http_headers": http, "title": title, "links": links}
    contents = [("metadata", "application/json", json.dumps(metadata, ensure_ascii=False).encode("utf-8", "replace"))]
    if text is not None:
        contents.append(("conversion", "text/plain", text.encode("utf-8", "replace")))
    return [
        {
            # Named after its source, so that a repeated run gives the same records.
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>",
            "warc_type": kind, "refers_to": source, "target_uri": header(headers, "warc-target-uri"), "warc_date": header(headers, "warc-date"),
            "content_type": content_kind, "payload_digest": header(headers, "warc-payload-digest") or digest(body), "block_digest": digest(content), "content": content,
        }
        for kind, content_kind, content in contents
    ]


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and, for pages and texts, a conversion record for each response in the column `record` (binary).

    Both refer to the response's WARC-Record-ID, and keep its target, date and payload digest
    (worked out from the body where the header is absent). The metadata is JSON with all headers
    of the source as pairs, in order and with repeated ones, the page's title and its links.
    Chunked and compressed bodies are unpacked first; one in an unknown encoding has no conversion
    record. Records of other types, nulls and records without an id give nothing; repeated
    responses give repeated records. Other columns are ignored.
    """
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.binary() if name == "content" else pa.string()) for name in names])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = [row for record in batch["record"].slice(start, 256) for row in derived(record.as_py() or b"")]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return responses.select("record").mapInArrow(run, RECORD_SCHEMA)
