"""Metadata and plain-text records derived from WARC responses.

Every HTTP response record gives two records. The conversion record holds the
page's plain text. The metadata record holds the status, the source's headers,
its digests, the page's title and links. Both name the response in
``WARC-Refers-To`` and keep its target address and date, and the metadata
record also names the conversion in ``WARC-Concurrent-To``. Record ids follow
from the response's id, so reruns give the same records.

Records that are null, empty, malformed or not responses give no rows. A page
without text gives an empty conversion record. Chunked and compressed
payloads are read as the pages that they hold. Repeated responses are
converted each time.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(r"<(?:/?(?:p|div|article|section|h[1-6]|li|ul|ol|tr|table|nav|header|footer|title|blockquote|pre)|br|hr)\b[^>]*>", re.I)
_TAGS = re.compile(r"<[/!?a-zA-Z][^>]*>")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE, _TITLE_END = re.compile(r"<title[^>]*>", re.I), re.compile(r"</title", re.I)
_ANCHOR, _HREF = re.compile(r"<a\s", re.I), re.compile(r"href\s*=\s*[\"']?([^\"'\s>]+)", re.I)
_CHUNK = re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r?\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

_COLUMNS = "record_type string, record_id string, refers_to string, target_uri string, date string, payload_digest string, content string, record binary"


def _closed(page: str) -> tuple[str, str]:
    """The part of a page in which every tag ends, and the rest.

    Tags are only looked for in the first part, as a search for the end of
    each open tag would read the rest again and again.
    """
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def _links(page: str) -> Iterator[str]:
    """Targets of the links in a page, tag by tag."""
    closed, rest = _closed(page)
    for tag in chain((t[0] for t in _TAGS.finditer(closed)), [rest]):
        at = 0
        while (anchor := _ANCHOR.search(tag, at)) and (link := _HREF.search(tag, anchor.end())):
            yield link[1]
            at = link.end()


def _title(page: str) -> str | None:
    start = _TITLE.search(_closed(page)[0])
    end = start and _TITLE_END.search(page, start.end())
    return page[start.end() : end.start()] if end else None


def _decoded(payload: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The payload without chunks and compression. One that isn't what its headers say is left as it is."""
    codings = {k.lower(): v.lower() for k, v in headers}
    if "chunked" in codings.get("transfer-encoding", ""):
        at, parts = 0, []
        while (size := _CHUNK.match(payload, at)) and int(size[1], 16):
            at = size.end() + int(size[1], 16)
            parts.append(payload[size.end() : at])
        payload = b"".join(parts) if size else payload
    if codings.get("content-encoding", "") in ("gzip", "x-gzip", "deflate"):
        for header in (47, -15):  # gzip or zlib, or no header at all
            with suppress(zlib.error):
                return zlib.decompressobj(header).decompress(payload)
    return payload


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block."""
    closed, rest = _closed(_HIDDEN.sub(" ", page))
    text = _TAGS.sub("", _BREAKS.sub("\n", closed)) + rest
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def _head(lines: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and headers; a line that begins with white space goes on with the one before."""
    first, *rest = re.sub(r"\r?\n[ \t]+", " ", lines.decode("utf-8", "replace")).splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in rest) if colon]


def _split(block: bytes) -> tuple[bytes, bytes]:
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.start()], block[end.end() :]) if end else (block, b"")


def _digest(content: bytes) -> str:
    return "sha256:" + hashlib.sha256(content).hexdigest()


def _record(kind: str, name: str, headers: list[tuple[str, str]], content: bytes, content_type: str) -> bytes:
    headers = [("WARC-Type", kind), ("WARC-Record-ID", name), *headers, ("WARC-Block-Digest", _digest(content))]
    headers += [("Content-Type", content_type), ("Content-Length", str(len(content)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers), "\r\n"]).encode() + content + b"\r\n\r\n"


def derive(response: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response record."""
    head, block = _split(response or b"")
    version, headers = _head(head)
    source = {k.lower(): v for k, v in headers}
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    length = source.get("content-length", "")
    http, payload = _split(block[: int(length)] if length.isdigit() else block)
    status, http_headers = _head(http)
    kind = next((v for k, v in http_headers if k.lower() == "content-type"), "")
    charset, body = _CHARSET.search(kind), _decoded(payload, http_headers)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that nobody knows
        page = body.decode("utf-8", "replace")
    refers_to, target, date = source["warc-record-id"], source.get("warc-target-uri", ""), source.get("warc-date", "")
    names = {k: f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{refers_to} {k}')}>" for k in ("metadata", "conversion")}
    payload_digest = source.get("warc-payload-digest") or _digest(payload)
    shared = [("WARC-Refers-To", refers_to), ("WARC-Target-URI", target), ("WARC-Date", date)]

    title = _title(page)
    fields = [("http-status", status), ("source-payload-digest", payload_digest)]
    fields += [("source-block-digest", source["warc-block-digest"])] if "warc-block-digest" in source else []
    fields += [(f"http-header-{k.lower()}", v) for k, v in http_headers]
    fields += [("title", " ".join(html.unescape(_TAGS.sub("", title)).split()))] if title is not None else []
    fields += [("outlink", html.unescape(x)) for x in _links(_HIDDEN.sub(" ", page))]
    contents = {"metadata": "".join(f"{k}: {v}\r\n" for k, v in fields), "conversion": plain_text(page)}
    kinds = {"metadata": "application/warc-fields", "conversion": "text/plain; charset=utf-8"}
    linked = {"metadata": [("WARC-Concurrent-To", names["conversion"])], "conversion": [("WARC-Source-Payload-Digest", payload_digest)]}
    return [
        (k, names[k], refers_to, target, date, payload_digest, text, _record(k, names[k], shared + linked[k], text.encode("utf-8", "replace"), kinds[k]))
        for k, text in contents.items()
    ]


def derivatives(responses: DataFrame, key: str) -> DataFrame:
    """Derived records of the WARC responses in ``response``, each with the ``key`` of its row.

    ``record`` is the whole derived record, ready to be appended to a WARC file.
    """

    def derived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", *(c.split()[0] for c in _COLUMNS.split(", "))]
        for rows in batches:
            found = [(k, *r) for k, response in zip(rows["key"], rows["response"], strict=True) for r in derive(response)]
            yield pd.DataFrame(found, columns=names)

    kind = dict(responses.dtypes)[key]
    rows = responses.select(F.col(key).alias("key"), F.col("response").cast("binary").alias("response"))
    return rows.mapInPandas(derived, f"key {kind}, {_COLUMNS}").withColumnRenamed("key", key)
