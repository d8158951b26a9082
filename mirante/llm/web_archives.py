"""Web archives: the older ARC format converted to WARC, repeated payloads as revisits, files written and read by Spark.

An ARC file starts with a record that names its version; version 1 has five fields on a record's header line, version 2
ten. The last field is the length of what follows. WARC needs more than ARC states, so record identifiers, dates in
ISO form, types and payload digests are derived from what is there, the same way on every run.

Archives are streamed: a task holds one file as stored and one record at a time, not the unpacked file.

Old archives are often damaged. Lines that are no header are skipped up to the next one, and a file that breaks off gives
the records that are whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, run_dir

#: Fields of a record's header line after its URL, by the version that the file's first record states.
ARC_FIELDS = {b"1": ["ip", "date", "content_type", "length"],
              b"2": ["ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"]}
RECORD = "record_id string, url string, ip string, date string, content_type string, http binary, payload binary, payload_bytes long, payload_digest string"
#: Records per WARC file, so that a file stays small enough to be read by one task.
RECORDS_PER_FILE = 5000
#: Duplicated payloads up to this number are sent to all executors; more are joined by shuffle.
BROADCAST_PAYLOADS = 1_000_000
_BATCH_BYTES = 4 << 20
_BLANK_LINE, _DIGITS, _DATE = re.compile(rb"\r?\n\r?\n"), re.compile(r"[0-9]{1,18}\Z"), re.compile(r"[0-9]{8,14}\Z")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class _Unzipped(io.RawIOBase):
    """A gzipped file that ends where it breaks off or is damaged."""

    def __init__(self, content: bytes):
        self._file = gzip.GzipFile(fileobj=io.BytesIO(content))

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        try:
            part = self._file.read1(len(into))
        except (EOFError, gzip.BadGzipFile, zlib.error):
            return 0
        into[:len(part)] = part
        return len(part)


def _open(content: bytes) -> io.BufferedIOBase:
    return io.BufferedReader(_Unzipped(content), 1 << 17) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Status line with headers, and payload. Headers end at the first blank line, whether lines end in CR LF or a bare LF."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = _BLANK_LINE.search(block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def _arc_header(line: bytes, fields: list[str]) -> dict | None:
    """The fields of a header line and its ``url``; None for any other line."""
    url, *values = line.rstrip(b"\r\n").rsplit(b" ", len(fields))
    head = dict(zip(fields, (v.decode("latin-1") for v in values)))
    return head | {"url": url} if _DIGITS.match(head.get("length", "")) and _DATE.match(head.get("date", "")) else None


def arc_records(content: bytes, path: str = "") -> Iterator[dict]:
    """The records of an ARC file (plain or gzipped) as WARC would state them; its first, the file description, is not one.

    A file without a description is read as version 1. A record's identifier follows from its content, its place in the
    file and ``path``, so that repeated records stay apart.
    """
    stream, fields, nth = _open(content), ARC_FIELDS[b"1"], 0
    while line := stream.readline():
        if line.startswith(b"filedesc:"):
            length = line.split()[-1]
            about = stream.read(int(length)) if length.isdigit() else stream.readline()
            fields = ARC_FIELDS.get((about.split(maxsplit=1) or [b""])[0], fields)
            continue
        if (head := _arc_header(line, fields)) is None:
            continue
        block = stream.read(int(head["length"]))
        if len(block) < int(head["length"]):
            return
        nth += 1
        http, payload = _http_parts(block)
        at = head["date"].ljust(14, "0")
        date = f"{at[:4]}-{at[4:6]}-{at[6:8]}T{at[8:10]}:{at[10:12]}:{at[12:14]}Z"
        identity = b"\n".join([path.encode(), str(nth).encode(), head["url"], head["date"].encode(), hashlib.sha1(block).digest()])
        yield {"record_id": f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(identity).digest(), version=4)}>", "url": head["url"].decode("utf-8", "replace"),
               "ip": head["ip"], "date": date, "content_type": head["content_type"], "http": http, "payload": payload,
               "payload_bytes": len(payload), "payload_digest": payload_digest(payload)}


def _rows(records: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of some megabytes."""
    rows, held = [], 0
    for r in records:
        rows.append(r)
        held += len(r["payload"] or b"") + 500
        if held > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _parsed(files: DataFrame, parse, ddl: str) -> DataFrame:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rows((r for content, path in zip(batch.column("content"), batch.column("path")) if content.is_valid
                              for r in parse(content.as_py(), path.as_py() or "")), schema)

    path = F.col("path") if "path" in files.columns else F.lit("")
    return files.select("content", path.cast("string").alias("path")).mapInArrow(read, ddl)


def convert_arc(files: DataFrame) -> DataFrame:
    """WARC fields and payload of every record of ARC files.

    ``files`` has the files' bytes in ``content``, as Spark's ``binaryFile`` source gives them; null and empty files
    have no records. Its ``path``, if any, keeps copies of a file apart. ``http`` holds the response's status line and headers, if any.
    """
    return _parsed(files, arc_records, RECORD)


def mark_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """Adds ``record_type`` and ``refers_to``: among equal payloads the record with the largest ``order`` is the response,
    the others revisit it. Payloads under ``least_bytes`` are always responses. Payloads themselves are not shuffled."""
    big = F.col("payload_bytes") >= least_bytes
    first = records.where(big).groupBy("payload_digest").agg(
        F.max(F.struct(order.alias("order"), "record_id"))["record_id"].alias("_original"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    spark = records.sparkSession
    first = materialize(spark, first, f"{run_dir(spark, 'revisits')}/originals")  # else the archives are parsed once more
    if first.count() <= BROADCAST_PAYLOADS:
        first = F.broadcast(first)
    other = big & F.col("_original").isNotNull() & (F.col("_original") != F.col("record_id"))
    return records.join(first, "payload_digest", "left").withColumn("record_type", F.when(other, "revisit").otherwise("response")).withColumn(
        "refers_to", F.when(other, F.col("_original"))).drop("_original")


def warc_record(r: dict) -> bytes:
    """One WARC record without the blank lines that end it. A revisit keeps the HTTP headers, not the payload."""
    revisit = r["record_type"] == "revisit"
    block = r["http"] + (b"" if revisit else r["payload"])
    head = {"WARC-Type": r["record_type"], "WARC-Record-ID": r["record_id"], "WARC-Date": r["date"], "WARC-Target-URI": re.sub(r"\s", "%20", r["url"]),
            "WARC-IP-Address": r["ip"], "WARC-Payload-Digest": f"sha1:{r['payload_digest']}", "WARC-Payload-Length": r["payload_bytes"],
            "Content-Type": "application/http; msgtype=response" if r["http"] else r["content_type"], "Content-Length": len(block)}
    if revisit:
        head |= {"WARC-Refers-To": r["refers_to"], "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def write_warc(records: DataFrame, path: str) -> None:
    """Writes gzipped WARC files under ``path``: a row for each record, its end as the line separator."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_arrays([pa.array(map(warc_record, batch.slice(a, 256).to_pylist()), pa.binary())], names=["record"])

    rows = records.mapInArrow(build, "record binary").select(F.col("record").cast("string"))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(content: bytes, path: str = "") -> Iterator[dict]:
    """The records of a WARC file, plain or gzipped."""
    stream = _open(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        http, payload = _http_parts(block)
        yield {"record_id": head["warc-record-id"], "record_type": head["warc-type"], "url": head.get("warc-target-uri"), "date": head["warc-date"],
               "http": http, "payload": None if head["warc-type"] == "revisit" else payload,
               "payload_bytes": int(head.get("warc-payload-length", len(payload))),
               "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(payload),
               "refers_to": head.get("warc-refers-to")}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``; a revisit has no payload, but the size and digest of the one it refers to."""
    files = spark.read.format("binaryFile").load(path)
    return _parsed(files, warc_records, "record_id string, record_type string, url string, date string, http binary, payload binary, "
                   "payload_bytes long, payload_digest string, refers_to string")
