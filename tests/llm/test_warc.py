from __future__ import annotations

import gzip
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan

from shopmarts.llm import queries, warc
from tests.llm.conftest import table

PAGE = "page_id long, url string, html string"


def plain(rows, least=0):
    first = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= least:
            first[html or ""] = min(i, first.get(html or "", i))
    out = []
    for i, _, html in rows:
        body = (html or "").encode()
        source = first.get(html or "") if i is not None and len(body) >= least else None
        again = source is not None and source != i
        out.append((i, len(body), warc.digest(body), "revisit" if again else "response", source if again else None))
    return sorted(out, key=str)


def test_whole_table(spark, small):
    rows = [tuple(r) for r in table(spark, small, "pages").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, queries.archive_round_trip(spark, small).collect()), key=str) == plain(rows)


def test_odd_pages(spark):
    # Made-up pages, one of which looks like the archive's own framing.
    rows = [(5, "http://a/\nWARC/1.1", "x\r\n\r\nWARC/1.1\r\n\r\n"), (3, None, None), (9, "u", ""), (4, "u", "é" * 50_000), (2, "u", "é" * 50_000), (2, "u", "é" * 50_000), (None, "u", "n"), (7, "u", "n")]
    folder = warc.write_archives(spark.createDataFrame(rows, PAGE))
    back = warc.read_archives(spark, folder)
    assert back.count() == len(rows)
    texts = {r.record_id: bytes(r.payload).decode() for r in back.filter("payload is not null").collect()}
    assert texts["<urn:page:5>"] == rows[0][2] and texts["<urn:page:2>"] == rows[3][2] and texts["<urn:page:3>"] == ""
    refers = {r.record_id: r.refers_to for r in back.filter("type = 'revisit'").collect()}
    assert refers == {"<urn:page:9>": "<urn:page:3>", "<urn:page:4>": "<urn:page:2>"}
    assert warc.read_archives(spark, warc.write_archives(spark.createDataFrame(rows, PAGE), revisit_bytes=10)).filter("type = 'revisit'").count() == 1


def test_filters_are_pushed(spark):
    rows = [(i, f"http://h/{i}", "same" if i % 2 else f"own {i}") for i in range(20)]
    folder = warc.write_archives(spark.createDataFrame(rows, PAGE))
    heads = warc.read_archives(spark, folder, "type string, target_uri string, payload_length long")
    some = heads.filter((F.col("type") == "response") & F.col("target_uri").isin("http://h/1", "http://h/2", "http://h/3"))
    assert sorted(r.target_uri for r in some.collect()) == ["http://h/1", "http://h/2"]
    reader = warc.WarcReader(folder, heads.schema, 1 << 20)
    left = list(reader.pushFilters([EqualTo(("type",), "response"), GreaterThan(("payload_length",), 3)]))
    assert left == [GreaterThan(("payload_length",), 3)]
    read = [r for part in reader.partitions() for batch in reader.read(part) for r in batch.to_pylist()]
    assert len(read) == 11 and {r["type"] for r in read} == {"response"}


def test_unwanted_payloads_are_not_decoded():
    # Made-up record whose digest is wrong, so that decoding it stops the read.
    bad = warc.record("response", "<urn:x:1>", "http://h/", b"text", "2024-01-01T00:00:00Z").replace(warc.digest(b"text").encode(), b"A" * 32)
    good = warc.record("response", "<urn:x:2>", "http://h/", b"text", "2024-01-01T00:00:00Z")
    assert [r["record_id"] for r in warc.read_records(io.BytesIO(bad + good), {}, payloads=False)] == ["<urn:x:1>", "<urn:x:2>"]
    assert [r["payload"] for r in warc.read_records(io.BytesIO(bad + good), {"record_id": frozenset(["<urn:x:2>"])}, payloads=True)] == [b"text"]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(bad), {}, payloads=True))


def usual_record(kind, content_type, body, **more):
    """A made-up record as crawlers write it: compressed on its own, with the digest of the stored bytes."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:x:{kind}-{len(body)}>", "Content-Type": content_type, "Content-Length": len(body), **more}
    return gzip.compress(b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n")


def test_usual_archives(spark, tmp_path):
    text = "<p>é</p>".encode() * 99
    packed = gzip.compress(text)
    chunked = b"%x\r\n%s\r\n5;x=y\r\n%s\r\n0\r\n\r\n" % (len(packed) - 5, packed[:-5], packed[-5:])
    http = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n"
    response = "application/http; msgtype=response"
    records = [
        usual_record("warcinfo", "application/warc-fields", b"software: test\r\n"),
        usual_record("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: h\r\n\r\n"),
        usual_record("response", response, http + b"\r\n" + packed, **{"WARC-Payload-Digest": "sha1:" + warc.digest(packed)}),
        usual_record("response", response, http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked, **{"WARC-Payload-Digest": "sha1:" + warc.digest(packed)}),
        usual_record("response", response, http + b"\r\n" + text, **{"WARC-Payload-Digest": "sha1:" + warc.digest(text)}),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    back = warc.read_archives(spark, tmp_path.as_uri())
    assert [r.type for r in back.collect()] == ["warcinfo", "request", "response", "response", "response"]
    assert [bytes(r.payload) for r in back.filter("type = 'response'").collect()] == [text] * 3


def test_empty_table(spark):
    folder = warc.write_archives(spark.createDataFrame([], PAGE))
    assert warc.read_archives(spark, folder).count() == 0
