"""Web archives (WARC): writing records, and reading them past damage.

Records are written by Spark's own text writer: what ends a record stands
between its rows, so any store that Spark writes to will do, and tasks may fail
and run again.  The reader checks lengths, digests and compressed members.
Where a check fails it looks for the next member or version line from which a
whole record can be read, goes on from there, and reports the bytes between as
a gap.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
#: Where a record may begin: a compressed member, or a line with the version.
BEGINNING = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
RECORD_END = b"\r\n\r\n"
#: A compressed member without content, which stands between records.
EMPTY_MEMBER = "\x1f\x8b\x08\0\0\0\0\0\0\x03\x03\0\0\0\0\0\0\0\0\0"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:x-record:"
#: Records in a file.  A file is read by one task.
FILE_RECORDS = 10_000
#: Bytes that a header may have.
HEADER_BYTES = 1 << 20
#: Bytes that a task has in hand before it passes records on.
BATCH_BYTES = 16_000_000
SCHEMA = "archive string, start long, end long, problem string, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def record_bytes(record_id: str, payload: bytes, uri: str | None, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of an equal one without it,
    but for what ends a record."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Refers-To": refers_to and f"<{ID_PREFIX}{refers_to}>",
        "WARC-Profile": refers_to and SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block


def write_archives(
    pages: DataFrame, path: str, least_bytes: int = 0, compress: bool = True, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html"
) -> None:
    """Write a record for each row of ``pages`` to files in the folder ``path``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    smallest id is a response and the others revisit it; smaller payloads are
    all responses.  Null payloads are empty, and so are null addresses left out.
    Rows without an id are responses, and so is each row that repeats the
    smallest id.  An empty table gives a folder without records.  With
    ``compress`` each record is a gzip member of its own.
    """
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.length("payload") >= least_bytes).select("id", "digest").where("id is not null")
    firsts = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Payloads meet their decisions by id, so a common payload has no common key.
    revisits = large.join(firsts, "digest").where("id > first").select("id", "digest", "first").distinct()
    decided = rows.join(revisits, ["id", "digest"], "left").withColumn("date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))

    @F.arrow_udf("binary")
    def record(ids: pa.Array, uris: pa.Array, payloads: pa.Array, first: pa.Array, dates: pa.Array) -> pa.Array:
        out = []
        for i in range(len(ids)):
            data = record_bytes(ids[i].as_py() or "", payloads[i].as_py(), uris[i].as_py(), first[i].as_py(), dates[i].as_py())
            if compress:
                gzip = zlib.compressobj(3, wbits=31)
                data = gzip.compress(data + RECORD_END) + gzip.flush()
            out.append(data)
        return pa.array(out, pa.binary())

    written = decided.select(record(F.col("id").cast("string"), "uri", "payload", F.col("first").cast("string"), "date").cast("string").alias("value"))
    ending = {"lineSep": EMPTY_MEMBER, "encoding": "ISO-8859-1"} if compress else {"lineSep": RECORD_END.decode()}
    written.write.options(maxRecordsPerFile=FILE_RECORDS, **ending).text(path)


@dataclass
class Record:
    """A whole record that passed all checks."""

    fields: dict[str, str]
    payload: bytes
    payload_bytes: int


class Damaged(Exception):
    """Bytes that aren't a whole record, with the check that failed."""


def parse_record(data: bytes, at: int) -> tuple[int, Record]:
    """The uncompressed record at a place, and where it ends."""
    if not data.startswith(VERSION, at):
        raise Damaged("no version line")
    body = data.find(RECORD_END, at, at + HEADER_BYTES) + len(RECORD_END)
    if body < len(RECORD_END):
        raise Damaged("unfinished header")
    pairs = [line.partition(":") for line in data[at:body].decode("utf-8", "replace").split("\r\n")[1:-2]]
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", length):
        raise Damaged("no length")
    end = body + int(length)
    if end + len(RECORD_END) > len(data):
        raise Damaged("cut off")
    if not data.startswith(RECORD_END, end):
        raise Damaged("wrong length")
    block = data[body:end]
    claimed = fields.get("warc-block-digest", "")
    if claimed.startswith("sha1:") and claimed[5:] != digest(block):
        raise Damaged("wrong block digest")
    if not fields.get("content-type", "").startswith("application/http"):
        return end + len(RECORD_END), Record(fields, block, len(block))
    head, _, payload = block.partition(RECORD_END)
    size, claimed = len(payload), fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "revisit":
        # The header of the answer tells how long the payload was.
        stated = re.search(rb"(?im)^content-length:\s*(\d{1,15})\s*$", head)
        size = int(stated[1]) if stated else size
    elif claimed.startswith("sha1:") and claimed[5:] != digest(payload):
        raise Damaged("wrong payload digest")
    return end + len(RECORD_END), Record(fields, payload, size)


def inflate(data: bytes, at: int) -> tuple[int, bytes]:
    """The content of the gzip member at a place, and where it ends."""
    member, parts, place = zlib.decompressobj(wbits=31), [], at
    try:
        while not member.eof and place < len(data):
            parts.append(member.decompress(data[place : place + 65_536]))
            place += 65_536
    except zlib.error:
        raise Damaged("broken member") from None
    if not member.eof:
        raise Damaged("cut off")
    return min(place, len(data)) - len(member.unused_data), b"".join(parts)


def scan(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """Start, end and either the record or what is wrong, for each record and
    gap of an archive.  Records of a compressed member have the member's place."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                end, content = inflate(data, at)
                found = [(at, end, x) for _, _, x in scan(content)]
            else:
                end, record = parse_record(data, at)
                found = [(at, end, record)]
        except Damaged as damage:
            gap, problem = (at, str(damage)) if gap is None else (gap, problem)
            following = BEGINNING.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, problem
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield gap, len(data), problem


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder, and all gaps between them.

    Both have ``archive``, ``start`` and ``end``, their bytes in the file.  Gaps
    have a ``problem``, the first check that failed there; records have none,
    but ``record_type``, ``record_id``, ``refers_to`` (the id that a revisit
    points to), ``target_uri``, ``payload_digest`` and ``payload_bytes`` (both
    of the full payload, for revisits too) and the ``payload``, unless
    ``payloads`` is false.  Archives may be compressed or not.  A task reads a
    whole file, which Spark allows up to 2 GB.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for start, end, found in scan(content.as_py()):
                    row = {"archive": name, "start": start, "end": end}
                    if isinstance(found, str):
                        row["problem"] = found
                    else:
                        named = found.fields.get
                        row |= {"record_type": named("warc-type"), "target_uri": named("warc-target-uri"), "payload_bytes": found.payload_bytes}
                        row |= {"record_id": named("warc-record-id", "").strip("<>") or None, "refers_to": named("warc-refers-to", "").strip("<>") or None}
                        if found.payload_bytes == len(found.payload):
                            row["payload_digest"] = digest(found.payload)
                        else:
                            row["payload_digest"] = named("warc-payload-digest", "").removeprefix("sha1:") or None
                        row["payload"] = found.payload if payloads else None
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, columns)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, columns)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, SCHEMA.split(", "))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, SCHEMA)
