"""Writing pages to WARC archives and reading them back in parts of files.

Each record is a gzip member of its own, so an archive can be read from any member on. The
reader cuts archives into byte ranges. A task looks for the gzip magic in its range, checks
that a record really begins there by decoding the start of the member (the three bytes also
occur inside compressed data), and reads every record that starts in its range to its end,
beyond the range if need be; so each record is read once, wherever the cuts fall. The writer
never leaves the magic of an archive within a payload as it is, so no record is found there.

Pages with equal payloads are stored once: the one with the largest key is a response, the
others are revisit records that refer to it and carry no payload.

Archives go to the shared folder given. A repeated task writes a new file under a new name;
only files that the finished tasks report are read, so a lost executor leaves no trace in
the result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 64 << 20
READ_BYTES = 1 << 20
# Reading tasks; with more ranges than that, a task reads several.
MOST_TASKS = 20_000
# Parts into which the pages with one payload are dealt to find the page they refer to.
PAYLOAD_PARTS = 64
_DATE = "1970-01-01T00:00:00Z"

ARCHIVES = "path string, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{path}" if not path.startswith("file:") else path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One record as a gzip member: a response, or a revisit if it refers to another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {_DATE}"]
    if url is not None:
        # A line break in a URL would end the header.
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))).replace('%', ''))}")
    head.append(f"WARC-Payload-Digest: sha1:{digest(payload)}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return packed("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def packed(content: bytes) -> bytes:
    """``content`` as a gzip member; blocks end within each magic in it, as one may store its bytes unchanged."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    first, *others = content.split(MAGIC)
    pieces = [packer.compress(first)]
    for part in others:
        pieces += [packer.compress(MAGIC[:1]), packer.flush(zlib.Z_FULL_FLUSH), packer.compress(MAGIC[1:] + part)]
    return b"".join([*pieces, packer.flush()])


def with_originals(pages: DataFrame, key: str, payload: Column, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest key among those with the same payload, null for that one itself.

    Payloads under ``least_bytes`` refer to nothing. The pages of a common payload are spread
    over PAYLOAD_PARTS parts, each of which learns the original, so they never meet in one task.
    """
    pages = pages.withColumns({"sha": F.sha1(payload), "spread": F.pmod(F.xxhash64(key), F.lit(PAYLOAD_PARTS))})
    parts = (pages.where(F.octet_length(payload) >= least_bytes).groupBy("sha", "spread")
             .agg(F.max(key).alias("largest"), F.count("*").alias("pages")))
    originals = parts.groupBy("sha").agg(F.max("largest").alias("original"), F.sum("pages").alias("pages")).where("pages > 1")
    known = parts.select("sha", "spread").join(originals.select("sha", "original"), "sha")
    return (pages.join(known, ["sha", "spread"], "left")
            .withColumn("refers_to", F.when(F.col("original") != F.col(key), F.col("original"))).drop("sha", "spread", "original"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write a record for each page and return the archives: ``path, bytes``. A null payload counts as empty."""
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _located(folder)
        system.create_dir(base, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for page, address, body, refers_to in zip(*(column for column in batch.columns)):
                    record = warc_record(page.as_py(), address.as_py(), body.as_py(), refers_to.as_py())
                    out.write(record)
                    size += len(record)
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "bytes": [size]})

    return with_originals(rows, "page", F.col("payload"), least_bytes).mapInArrow(write, ARCHIVES)


class _Window:
    """Bytes of a file from ``at`` on, read piece by piece as they are asked for."""

    def __init__(self, stream, at: int, size: int):
        self.stream, self.start, self.size, self.data = stream, at, size, b""
        stream.seek(at)

    def upto(self, end: int) -> bool:
        """Have everything before ``end``; False if the file is shorter."""
        while self.start + len(self.data) < min(end, self.size):
            more = self.stream.read(READ_BYTES)
            if not more:
                break
            self.data += more
        return self.start + len(self.data) >= end

    def drop(self, before: int) -> None:
        self.data, self.start = self.data[before - self.start :], max(before, self.start)


def _member(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The content and end of the WARC record at ``at``, or None if none begins there."""
    unpacker, content, position = zlib.decompressobj(31), [], at
    window.upto(at + 4096)
    try:
        while not unpacker.eof:
            if not window.upto(position + 1):
                return None
            piece = window.data[position - window.start :][: READ_BYTES if content else 4096]
            content.append(unpacker.decompress(piece))
            position += len(piece)
            if len(content) == 1 and not content[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(content), position - len(unpacker.unused_data)


def records_between(stream, start: int, end: int, size: int) -> Iterator[bytes]:
    """The records that start in start:end of an archive of ``size`` bytes."""
    window, at = _Window(stream, start, size), start
    while at < end:
        window.upto(at + READ_BYTES)
        found = window.data.find(MAGIC, at - window.start)
        if found < 0:  # the magic may begin with the last two bytes
            at = max(at + 1, window.start + len(window.data) - 2)
        elif (at := window.start + found) < end:
            member = _member(window, at)
            if member:
                yield member[0]
            at = member[1] if member else at + 1
        window.drop(min(at, window.start + len(window.data)))
        if at >= size:
            break


def parsed_record(record: bytes) -> dict:
    """The fields of RECORDS; the payload and its digest are taken from the record's own block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    page, refers_to = (re.search(r"urn:page:(-?\d+)", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page[1]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to[1]) if refers_to else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records (RECORDS) of all archives given as ``path, bytes``; write these down first, as they are read twice."""
    splits = (archives.where("bytes > 0")
              .select("path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start")))
    # Spark would merge so few and small rows into one task if the number were left to it.
    splits = splits.repartition(min(max(splits.count(), 1), MOST_TASKS))
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            system, path = _located(split["path"])
            rows, held = [], 0
            with system.open_input_file(path) as stream:
                for record in records_between(stream, split["start"], min(split["start"] + split_bytes, split["bytes"]), split["bytes"]):
                    rows.append(parsed_record(record))
                    held += len(record)
                    if held > 16 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.mapInArrow(read, RECORDS)
