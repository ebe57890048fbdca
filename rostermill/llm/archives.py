"""Conversion of legacy ARC web archives to WARC, and reading of both.

An ARC file opens with a record that states its version; the version fixes the fields of each record's header
line, the last of which is the length of what follows. Nothing else marks the end of a record. ARC has no
record ids, types, digests or time zones: they are derived here from the record's place, address and bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.operators.common import bounded_broadcast

# Number of fields in a header line, by version: address, IP, date, type and length, and in the second
# version result, checksum, location, offset and file name before the length.
ARC_FIELDS = {1: 5, 2: 10}
RECORD = ("file string, position long, url string, ip string, date string, mime string, kind string, record_id string, "
          "head binary, payload binary, digest string, truncated boolean")
WARC = ("record_id string, record_type string, url string, date string, payload_digest string, payload_bytes long, "
        "refers_to_id string, head binary")


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _stream(data: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def _http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP message with its empty line, and the body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(k, k + len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (k := block.find(gap)) >= 0]
    end = min(ends)[1] if ends else len(block)
    return block[:end], block[end:]


def arc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file, plain or gzipped, in the columns of ``RECORD``."""
    stream, fields = _stream(data), ARC_FIELDS[1]
    while True:
        at, line = stream.tell(), stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        parts = line.rstrip(b"\r\n").rsplit(b" ", fields - 1)
        if line.startswith(b"filedesc:"):
            parts = line.split()
        if len(parts) < 5 or not parts[-1].isdigit():
            raise ValueError(f"{name}: no ARC header line at {at}: {line[:80]!r}")
        length = int(parts[-1])
        block = stream.read(length)
        url, ip, date, mime = (x.decode("utf-8", "replace") for x in parts[:4])
        if url.startswith("filedesc:"):
            fields = ARC_FIELDS[int(block.split(None, 1)[0])]
            kind, head, payload = "warcinfo", b"", block
        else:
            head, payload = _http(block)
            kind = "response" if head else "resource"
        date = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
        yield (name, at, url, ip, date, mime, kind, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>",
               head, payload, digest(payload), len(block) < length)


def _files(spark: SparkSession, folder: str, schema: str, parse) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for row in parse(path.rsplit("/", 1)[-1], data):
                    rows.append(row)
                    size += sum(len(x) for x in row if isinstance(x, bytes))
                    if size > 8_000_000 or len(rows) == 5000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(read, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the ARC files of a folder. A header line that isn't one fails the job; a record
    cut off by the end of its file is marked."""
    return _files(spark, folder, RECORD, arc_records)


def warc_record(row: dict) -> bytes:
    """One WARC record, without the two empty lines after it."""
    again = row["first_id"] is not None
    block = row["head"] if again else row["head"] + row["payload"]
    fields = {
        "WARC-Type": "revisit" if again else row["kind"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"],
        "WARC-Target-URI": None if row["kind"] == "warcinfo" else row["url"],
        "WARC-IP-Address": None if row["kind"] == "warcinfo" else row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Payload-Length": len(row["payload"]), "WARC-Truncated": "unspecified" if row["truncated"] else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None,
        "WARC-Refers-To": row["first_id"],
        "Content-Type": "application/http;msgtype=response" if row["head"] else row["mime"], "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n" + block


def convert(records: DataFrame, folder: str, first: Column, least_bytes: int = 0) -> None:
    """Write ARC records as gzipped WARC files.

    Of responses with equal payloads of ``least_bytes`` or more, the one with the smallest ``first`` (then by
    file and position) keeps its payload and the others become revisits of it. Only digests cross the
    network for that; payloads stay where they were read.
    """
    place = F.struct(first.alias("by"), "file", "position", "record_id")
    large = (F.col("kind") == "response") & (F.octet_length("payload") >= least_bytes)
    repeated = (records.where(large).groupBy("digest").agg(F.min(place).alias("keep"), F.count("*").alias("n"))
                .where("n > 1").select(F.col("digest").alias("same"), F.col("keep.record_id").alias("keeper")))
    joined = records.join(bounded_broadcast(repeated, 500_000), large & (F.col("digest") == F.col("same")), "left")
    joined = joined.withColumn("first_id", F.when(F.col("keeper") != F.col("record_id"), F.col("keeper"))).drop("same", "keeper")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"record": [warc_record(row) for row in batch.to_dict("records")]})

    # The text writer puts bytes out as they are, and its separator is what WARC asks for after a record.
    (joined.mapInPandas(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def warc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one WARC file in the columns of ``WARC``; digests and lengths of payloads that are
    there come from their bytes."""
    stream = _stream(data)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record before {stream.tell()}: {line[:80]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        head, payload = _http(stream.read(int(fields["content-length"])))
        again = fields["warc-type"] == "revisit"
        yield (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"],
               fields["warc-payload-digest"].removeprefix("sha1:") if again else digest(payload),
               int(fields["warc-payload-length"]) if again else len(payload), fields.get("warc-refers-to"), head)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files of a folder, without their payloads."""
    return _files(spark, folder, WARC, warc_records)
