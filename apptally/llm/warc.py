"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of its record
lines, so records of any version are read by those names and by their declared
length. The converter adds what WARC asks for and ARC lacks: record ids, ISO
times, record types and payload digests; pages captured again with the same
payload become revisits of the first.

Archives are written by Spark's text writer, with the bytes that end a WARC
record as its line separator, compressed with gzip, and read as whole files of
bounded size. Archives to read may be compressed or not.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import logging
import re
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

log = logging.getLogger(__name__)

RECORDS_PER_FILE = 1_000
RECORD_END = "\r\n\r\n"
GZIP = b"\x1f\x8b"       # first bytes of a compressed file

# The names that ARC version blocks use for what a record needs.
ARC_FIELDS = {"url": "url", "ip-address": "ip", "archive-date": "date", "content-type": "mime", "archive-length": "length"}

ARC_RECORD = "record_id string, url string, ip string, date string, type string, mime string, http binary, payload binary, digest string"
UNREADABLE = "file string, place_bytes long, size_bytes long, line string"
WARC_RECORD = "record_id string, url string, type string, refers_to string, http binary, payload_bytes long, digest string"

_LAST_NUMBER = re.compile(rb" (\d+)\s*\n$")
_ARC_LINE = re.compile(rb"\n(?=[a-z][a-z0-9+.-]*:[^\n]* [0-9a-f.:]+ \d{4,14} [^\n]* \d+\r?\n)", re.I)
_HTTP_END = re.compile(rb"\r?\n\r?\n")
_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.I | re.M)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header and body of an HTTP response; a block without a header is all body."""
    end = _HTTP_END.search(block) if block.startswith(b"HTTP/") else None
    return (block[:end.start()], block[end.end():]) if end else (b"", block)


def _named(line: bytes, names: list[str]) -> dict[str, str] | None:
    """Values of a record line by name; None if they don't fit. The URL and the content type may hold spaces."""
    values = line.decode("utf-8", "replace").strip().split(" ")
    more = len(values) - len(names)
    for k in range(more, -1, -1):
        words, widths = iter(values), {"url": 1 + k, "mime": 1 + more - k}
        fields = {n: " ".join(islice(words, widths.get(n, 1))) for n in names}
        if not more or fields.get("date", "").isdigit() and next(words, None) is None:
            return fields
    return None


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str] | None, bytes]]:
    """Place, named fields and block of every record after the version block.

    A record that can't be read has None for its fields and comes with its line.
    It ends by its declared length or, where that is missing or runs past the
    end of the file, before the next line that looks like a record's.
    """
    at, names = 0, []
    while at < len(content):
        if content[at:at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        start = content.find(b"\n", at) + 1 or len(content)
        line = content[at:start]
        length = _LAST_NUMBER.search(line)
        stop = start + int(length[1]) if length else len(content) + 1
        fields = None
        if stop > len(content):
            following = _ARC_LINE.search(content, start - 1)
            stop = following.end() if following else len(content)
        elif line.startswith(b"filedesc:"):
            about = content[start:stop].decode("utf-8", "replace").splitlines()[1].lower().split(" ")
            names, at = [ARC_FIELDS.get(f, f) for f in about], stop
            continue
        else:
            fields = _named(line, names)
        yield at, fields, content[start if fields else at:stop]
        at = stop


def _iso(date: str) -> str:
    d = (re.sub(r"\D", "", date) + "00000101000000"[min(14, len(date)):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def _files(spark: SparkSession, path: str, read, schema: str, names: list[str]) -> DataFrame:
    """Rows that ``read(path, content)`` yields for each file below ``path``."""
    fields = pa.schema([(n, pa.binary() if n in ("http", "payload") else pa.int64() if n.endswith("bytes") else pa.string()) for n in names])

    def rows(batches):
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = content.as_py()
                found = list(read(file, gzip.decompress(content) if content.startswith(GZIP) else content))
                for k in range(0, len(found), 200):
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found[k:k + 200]], fields)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files below ``path`` with what WARC needs of them.

    ``record_id`` is a UUID made from the record's file and place, so converting
    again gives the same ids. ``unreadable_arc`` lists the records that are missing here.
    """
    def read(file, content):
        for at, fields, block in arc_records(content):
            if fields is None:
                log.warning("%s: %d bytes from byte %d on are no readable record", file, len(block), at)
                continue
            http, payload = split_http(block)
            yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{at}')}", fields.get("url"), fields.get("ip"),
                   _iso(fields.get("date", "")), "response" if http else "resource", fields.get("mime"), http, payload,
                   payload_digest(payload))
    return _files(spark, path, read, ARC_RECORD, [f.split()[0] for f in ARC_RECORD.split(", ")])


def unreadable_arc(spark: SparkSession, path: str) -> DataFrame:
    """Place, size and first line of every record in the ARC files below ``path`` that can't be read."""
    def read(file, content):
        for at, fields, block in arc_records(content):
            if fields is None:
                yield file, at, len(block), block.split(b"\n", 1)[0][:1_000].decode("utf-8", "replace")
    return _files(spark, path, read, UNREADABLE, [f.split()[0] for f in UNREADABLE.split(", ")])


def mark_revisits(records: DataFrame, order: Column) -> DataFrame:
    """Of records with equal payloads, all but the lowest by ``order`` (then id) become revisits of that one."""
    first = records.groupBy("digest").agg(F.min(F.struct(order.alias("order"), "record_id"))["record_id"].alias("first"))
    again = F.col("record_id") != F.col("first")
    return records.join(first, "digest").withColumns(
        {"refers_to": F.when(again, F.col("first")), "type": F.when(again, "revisit").otherwise(F.col("type"))}).drop("first")


def warc_record(r: dict) -> bytes:
    """A WARC record without the empty lines that end it; revisits keep the HTTP header only."""
    http = r["http"] + b"\r\n\r\n" if r["http"] else b""
    revisit = r["type"] == "revisit"
    block = http if revisit else http + r["payload"]
    head = {
        "WARC-Type": r["type"], "WARC-Record-ID": f"<{r['record_id']}>", "WARC-Date": r["date"], "WARC-Target-URI": r["url"],
        "WARC-IP-Address": r["ip"], "WARC-Payload-Digest": f"sha1:{r['digest']}",
        "WARC-Refers-To": r["refers_to"] and f"<{r['refers_to']}>",
        "WARC-Profile": revisit and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "X-Payload-Length": str(len(r["payload"])),
        "Content-Type": "application/http;msgtype=response" if http else r["mime"], "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items() if v), "\r\n"]).encode() + block


def write_warc(records: DataFrame, path: str) -> None:
    """Write records from ``mark_revisits`` as WARC files below the new folder ``path``."""
    @arrow_udf("binary")
    def encode(rows: pa.Array) -> pa.Array:
        return pa.array((warc_record(r.as_py()) for r in rows), pa.binary())

    names = [f.split()[0] for f in ARC_RECORD.split(", ")] + ["refers_to"]
    records.select(encode(F.struct(*names)).cast("string").alias("value")).write \
        .option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields (in lower case) and block of every whole record."""
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        stop = end + 4 + int(fields.get("content-length", 0))
        if not lines[0].startswith("WARC/") or stop > len(content):
            return
        yield fields, content[end + 4:stop]
        at = stop + len(RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files below ``path``; length and digest are those of the full payload."""
    def read(_, content):
        for fields, block in warc_records(content):
            http, payload = split_http(block)
            kind, uri = fields["warc-type"], lambda name: fields[name].strip("<>") if name in fields else None
            stated = fields.get("x-payload-length") or (m := _LENGTH.search(http)) and m[1]
            revisit = kind == "revisit"
            yield (uri("warc-record-id"), fields.get("warc-target-uri"), kind, uri("warc-refers-to"), http,
                   (int(stated) if stated else None) if revisit else len(payload),
                   fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload))
    return _files(spark, path, read, WARC_RECORD, [f.split()[0] for f in WARC_RECORD.split(", ")])


def http_header(name: str) -> Column:
    """The value of a field in a record's HTTP header, or null."""
    found = F.regexp_extract(F.col("http").cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def convert(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None) -> DataFrame:
    """Convert the ARC files below ``arc_path`` and read the archives back.

    ``order`` decides which of several equal payloads is kept whole: the lowest,
    by default the earliest. Payloads of any length count, empty ones too.
    Records that can't be read are left out; ``unreadable_arc`` lists them.
    """
    write_warc(mark_revisits(read_arc(spark, arc_path), F.col("date") if order is None else order), warc_path)
    return read_warc(spark, warc_path)
