"""WARC archives: exact round trips of pages made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from capacity_planner.llm import warc
from capacity_planner.sources.tables import materialize, scratch_path

SCHEMA = "page_id long, url string, html string, key string, chunk int"


def pages(spark):
    texts = {
        1: "<p>one</p>", 2: "é" * 5000, 3: None, 4: "", 5: "<p>one</p>", 6: "\r\n\r\nWARC/1.1\r\n\r\n", 7: "é" * 5000,
        8: "a", 9: "<p>one</p>", 10: "0123456789" * 3,
    }
    rows = [(i, f"http://example.com/{i}?q=ü x\r\nEvil: 1" if i % 2 else None, t, "k", 0) for i, t in texts.items()]
    rows += [rows[0], rows[8], (None, None, "<p>one</p>", "k", 0), (None, None, "nowhere else", "k", 0)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 11])
def test_records_describe_pages(spark, least):
    rows, table = pages(spark)
    found = warc.archive_pages(table, scratch_path(spark, "warc"), least_bytes=least).collect()
    groups = {}
    for i, _, text, *_ in rows:
        groups.setdefault(text or "", []).append(-1 if i is None else i)
    expected = Counter()
    for text, ids in groups.items():
        size, first = len(text.encode()), max(ids)
        for nth, i in enumerate(sorted(ids, reverse=True)):
            response = nth == 0 or size < least
            expected[None if i < 0 else i, size, digest(text), *(("response", None) if response else ("revisit", first))] += 1
    assert Counter(map(tuple, found)) == expected


def test_payloads_come_back_in_chunks(spark):
    rows, table = pages(spark)
    chunks = materialize(warc.payload_chunks(table, "page_id", "url", "html", chunk_bytes=7), "chunks")
    assert chunks.agg(F.max(F.octet_length("data"))).first()[0] == 7
    archives = warc.write_archives(chunks, scratch_path(spark, "warc"), archive_bytes=1)
    assert archives.count() == len(rows)
    back = warc.read_archives(archives, chunk_bytes=11).collect()
    assert len({r.record_id for r in back}) == len(rows)
    payloads = {}
    for r in sorted(back, key=lambda r: r.chunk):
        assert len(r.data) <= 11
        payloads[r.key, r.record_type] = payloads.get((r.key, r.record_type), b"") + r.data
    texts = {i: t for i, _, t, *_ in rows}
    for (key, kind), data in payloads.items():
        if key is not None and kind == "response":
            assert data == (texts[key] or "").encode()
    assert {k for k, kind in payloads if kind == "response" and k is not None} == {4, 6, 7, 8, 9, 10}


def test_headers_follow_the_format(spark):
    _, table = pages(spark)
    chunks = materialize(warc.payload_chunks(table, "page_id", "url", "html"), "chunks")
    paths = [r.path for r in warc.write_archives(chunks, scratch_path(spark, "warc")).collect()]
    whole = b"".join(gzip.open(p).read() for p in paths)
    assert b"\r\nEvil" not in whole.replace(b"%0D%0AEvil", b"")
    at, kinds = 0, []
    while at < len(whole):
        head, _, _ = whole[at:].partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        assert lines[0] == "WARC/1.1"
        fields = dict(line.split(": ", 1) for line in lines[1:])
        kinds.append(fields["WARC-Type"])
        at += len(head) + 4 + int(fields["Content-Length"])
        assert whole[at : at + 4] == b"\r\n\r\n"
        at += 4
    assert len(kinds) == table.count()


def test_changed_payloads_are_noticed_and_no_pages_work(spark):
    _, table = pages(spark)
    chunks = materialize(warc.payload_chunks(table, "page_id", "url", "html"), "chunks")
    path = warc.write_archives(chunks.where("key = 8"), scratch_path(spark, "warc")).first().path
    changed = path.replace(".warc.gz", "-changed.warc.gz")
    with gzip.open(path) as source, gzip.open(changed, "wb") as target:  # one byte corrupted on purpose
        target.write(source.read().replace(b"\r\n\r\na\r\n\r\n", b"\r\n\r\nb\r\n\r\n"))
    with pytest.raises(Exception, match="doesn't match its digest"):
        warc.read_archives(spark.createDataFrame([(changed,)], "path string")).collect()
    assert warc.archive_pages(table.where("false"), scratch_path(spark, "warc")).count() == 0
