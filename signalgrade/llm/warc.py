"""WARC archives of web captures: segmented writing, and reading with reassembly.

A record larger than a segment is written as a first segment and continuation records that name
it as their origin.  Reading groups the segments of a record, puts them in order, checks their
total length, and takes the payload out of its HTTP message, chunked transfer coding included.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrade.llm.joins import sized
from signalgrade.llm.workers import workers

SEGMENT_BYTES = 1 << 20
FILE_BYTES = 256 << 20
END = "\r\n\r\n"


def mark_revisits(df: DataFrame, key: str, payload: str, min_bytes: int = 100) -> DataFrame:
    """Add ``refers_to``: the smallest ``key`` with an equal payload, null for that one itself.

    Payloads under ``min_bytes`` bytes, and null ones, refer to nothing.  Only digests are
    compared and grouped, never payloads.
    """
    large = df.where(F.octet_length(payload) >= min_bytes).select(key, F.sha2(payload, 256).alias("digest"))
    first = large.groupBy("digest").agg(F.min(key).alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = large.join(first, "digest").where(F.col(key) != F.col("refers_to")).select(key, "refers_to").distinct()
    return df.join(sized(later), key, "left")


def with_revisited(captures: DataFrame, key: str, refers_to: str, columns: Sequence[str]) -> DataFrame:
    """Fill ``columns`` of each capture that revisits another from the one that it refers to.

    Captures that share a key have equal payloads if any other refers to them, so one stands for all.
    """
    own, again = captures.where(F.col(refers_to).isNull()), captures.where(F.col(refers_to).isNotNull())
    wanted = own.join(sized(again.select(F.col(refers_to).alias(key)).distinct()), key, "left_semi")
    seen = wanted.groupBy(F.col(key).alias(refers_to)).agg(F.first(F.struct(*columns)).alias("_seen"))
    filled = again.join(seen, refers_to, "left").withColumns({c: F.col("_seen")[c] for c in columns})
    return own.unionByName(filled.select(*own.columns))


def _segments(segment_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = row["block"] or b""
                name = f"<urn:capture:{row['record_id']}>"
                parts = range(0, max(len(block), 1), segment_bytes)
                out = []
                for number, at in enumerate(parts, 1):
                    part = block[at:at + segment_bytes]
                    first = number == 1
                    head = ["WARC/1.1", f"WARC-Type: {row['record_type'] if first else 'continuation'}",
                            f"WARC-Record-ID: {name if first else f'{name[:-1]}#{number}>'}", f"Content-Length: {len(part)}"]
                    if first:
                        head.append(f"WARC-Target-URI: {row['uri'] or ''}".replace("\n", "%0A").replace("\r", "%0D"))
                        if row["refers_to"] is not None:
                            head.append(f"WARC-Refers-To: <urn:capture:{row['refers_to']}>")
                    else:
                        head.append(f"WARC-Segment-Origin-ID: {name}")
                    if len(parts) > 1:
                        head.append(f"WARC-Segment-Number: {number}")
                        if number == len(parts):
                            head.append(f"WARC-Segment-Total-Length: {len(block)}")
                    out.append("\r\n".join(head).encode() + END.encode() + part)
                yield pa.record_batch({"record": pa.array(out, pa.binary())})
    return write


def write_archives(records: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``record_id``, ``record_type``, ``uri``, ``refers_to`` and ``block`` as gzipped archives.

    ``path`` must not exist.  No archive holds more than ``FILE_BYTES`` of blocks, or one segment if
    that is larger, so each can be read back as one value.  A null block is written as an empty one.  Every record needs an id of
    its own, as segments are put together by it.
    """
    workers(records)
    rows = records.select("record_id", "record_type", "uri", "refers_to", F.col("block").cast("binary").alias("block"))
    segments = rows.mapInArrow(_segments(segment_bytes), "record binary")
    (segments.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, FILE_BYTES // segment_bytes)).text(path))


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record of an open archive."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {version[:40]!r}")
        headers = {}
        while (line := file.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = file.read(size)
        if len(block) != size:
            raise ValueError(f"record {headers.get('warc-record-id')} ends early")
        yield headers, block


def http_payload(message: bytes) -> bytes:
    """Body of an HTTP message, freed from chunked transfer coding; other blocks as they are."""
    if not message.startswith(b"HTTP/"):
        return message
    head, _, body = message.partition(b"\r\n\r\n")
    coded = [line for line in head.lower().split(b"\r\n") if line.startswith(b"transfer-encoding:")]
    if not coded or not coded[-1].endswith(b"chunked"):
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        if len(out[-1]) != size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")
        at = end + 4 + size


_FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "uri": "warc-target-uri", "refers_to": "warc-refers-to",
           "origin": "warc-segment-origin-id"}
_SCHEMA = ("record_id string, record_type string, uri string, refers_to string, origin string, "
           "segment int, total long, block binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([*((f, pa.string()) for f in _FIELDS), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            raw = io.BytesIO(content.as_buffer())
            file = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
            rows, size = [], 0
            for headers, block in parse_records(file):
                row = {f: headers[h].strip("<>") if h in headers else None for f, h in _FIELDS.items()}
                segment, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
                rows.append(row | {"segment": int(segment) if segment else None, "total": int(total) if total else None, "block": block})
                size += len(block)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole records of all archives in ``path``: ``record_id``, ``record_type``, ``uri``,
    ``refers_to`` and ``payload`` (binary).

    Archives may be plain or gzipped.  ``payload`` is null for a record of which a segment is
    missing, or whose segments differ from the total length that the last one states; a damaged
    archive raises an error.  Only segmented records are shuffled.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    workers(files)
    parts = files.mapInArrow(_read, _SCHEMA)
    whole = parts.where(F.col("segment").isNull()).select("record_id", "record_type", "uri", "refers_to", "block")
    pieces = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = (parts.where(F.col("segment").isNotNull()).groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(*[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "uri", "refers_to")],
                   pieces.alias("pieces"), F.max("total").alias("total")))
    block = F.aggregate("pieces", F.lit(b""), lambda done, piece: F.concat(done, piece["block"]))
    complete = (F.octet_length("block") == F.col("total")) & (F.array_max("pieces.segment") == F.size("pieces"))
    joined = (joined.withColumn("block", block)
              .select("record_id", "record_type", "uri", "refers_to", F.when(complete, F.col("block")).alias("block")))
    decode = F.arrow_udf(lambda blocks: pa.array([None if b is None else http_payload(b) for b in blocks.to_pylist()], pa.binary()), "binary")
    return whole.union(joined).select("record_id", "record_type", "uri", "refers_to", decode("block").alias("payload"))
