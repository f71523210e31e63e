"""Archives written and read back, whole or in segments, and damaged ones."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql import functions as F

from signalgrade.llm.warc import http_payload, mark_revisits, read_archives, write_archives


def test_round_trip_with_segments(spark, tmp_path):
    rng = random.Random(8)
    blocks = {i: rng.randbytes(rng.choice([0, 1, 99, 100, 101, 950])) for i in range(60)}
    blocks |= {60: b"\r\n\r\nWARC/1.1\r\n\r\n" * 30, 61: None, 62: "é😀".encode() * 200}
    rows = [(i, "response", None if i % 7 == 0 else f"http://a/{i}\nx", None, b) for i, b in blocks.items()]
    df = spark.createDataFrame(rows, "record_id long, record_type string, uri string, refers_to long, block binary")
    path = str(tmp_path / "out")
    write_archives(df, path, segment_bytes=100)
    got = {int(r.record_id.rsplit(":", 1)[1]): bytes(r.payload) for r in read_archives(spark, path).collect()}
    assert got == {i: b or b"" for i, b in blocks.items()}


def test_missing_segment_gives_null(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <%s>\r\n%sContent-Length: 3\r\n\r\nabc\r\n\r\n"
    first = record % (b"response", b"a", b"WARC-Segment-Number: 1\r\n")
    last = b"WARC-Segment-Number: 3\r\nWARC-Segment-Origin-ID: <a>\r\nWARC-Segment-Total-Length: 9\r\n"
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(first) + gzip.compress(record % (b"continuation", b"b", last)))
    (tmp_path / "y.warc").write_bytes(record % (b"resource", b"c", b""))
    got = {r.record_id: r.payload for r in read_archives(spark, str(tmp_path)).collect()}
    assert got == {"a": None, "c": b"abc"}


def test_chunked_transfer_coding():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: gzip, chunked\r\n\r\n"
    assert http_payload(head + b"3;note=1\r\na\r\n\r\n2\r\nbc\r\n0\r\n\r\n") == b"a\r\nbc"
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain" and http_payload(b"") == b""
    with pytest.raises(ValueError):
        http_payload(head + b"9\r\nabc\r\n0\r\n\r\n")


def test_revisits_refer_to_the_smallest_key(spark):
    rows = [(3, "a" * 100), (1, "a" * 100), (2, "b" * 99), (4, "b" * 99), (5, None), (6, "a" * 100), (7, "é" * 60), (8, "")]
    df = spark.createDataFrame(rows, "id int, body string").withColumn("digest", F.lit(0))
    got = {r.id: r.refers_to for r in mark_revisits(df, "id", "body").collect()}
    assert got == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: 1, 7: None, 8: None}
    assert mark_revisits(df.limit(0), "id", "body").count() == 0
