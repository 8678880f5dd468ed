"""Broken, compressed and repeated responses. All pages are made up for the tests."""

import gzip
import time
import zlib

import pytest

from demandcast.llm import warc

HEAD = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
PAGE = "<title>Été</title><p>One<a href=x>two</a>" * 50


def texts(headers, payload):
    return {r[0]: r[6] for r in warc.derive(HEAD + headers + b"\r\n" + payload)}


def chunked(payload, size):
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x;name=value\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


@pytest.mark.parametrize("coding", ["gzip", "deflate", "raw deflate", "none"])
def test_transferred_pages_read_as_they_were(coding):
    raw = zlib.compressobj(wbits=-15)
    packed = {"gzip": gzip.compress, "deflate": zlib.compress, "raw deflate": lambda x: raw.compress(x) + raw.flush(), "none": bytes}[coding](PAGE.encode())
    header = b"" if coding == "none" else b"Content-Encoding: " + coding.split()[-1].encode() + b"\r\n"
    plain = texts(b"", PAGE.encode())["conversion"]
    assert plain.startswith("Été\nOnetwo\nÉté")
    assert texts(header, packed)["conversion"] == plain
    assert texts(header + b"Transfer-Encoding: chunked\r\n", chunked(packed, 70))["conversion"] == plain


def test_pages_that_belie_their_headers_are_read_as_they_are():
    headers = b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
    assert texts(headers, PAGE.encode()).keys() == {"metadata", "conversion"}
    assert texts(headers, PAGE.encode())["conversion"] == texts(b"", PAGE.encode())["conversion"]


@pytest.mark.parametrize("tag", ["<a", "<a href ", "<title>", "<p ", "</script", "<!--"])
def test_a_megabyte_of_open_tags_takes_seconds(tag):
    began = time.process_time()
    for end in ("", ">"):
        assert len(texts(b"", (tag * (1_000_000 // len(tag)) + end).encode())) == 2
    assert time.process_time() - began < 20


def test_repeated_responses_and_empty_tables(spark):
    rows = spark.createDataFrame([(i, HEAD + b"\r\n" + PAGE.encode(), "x") for i in (1, 1, 2)], "id int, response binary, record string")
    found = warc.derivatives(rows, "id").collect()
    assert sorted(r["id"] for r in found) == [1, 1, 1, 1, 2, 2] and len({r["content"] for r in found}) == 2
    assert warc.derivatives(rows.limit(0), "id").count() == 0
