"""Web archives (WARC 1.1): write pages as compressed records, and read archives in parallel.

Each record is a gzip member of its own. A reading task gets a range of bytes of a file. It
looks for the start of a gzip member, takes it for a record only if its header can be decoded,
and owns the records that start in its range, also where they end beyond it. So a file of any
size is read by many tasks, and none of them needs an index.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.skew import join_groups
from blotter.session import scratch_path

LEAST_REVISIT = 100  # bytes; shorter payloads are stored again
RANGE_BYTES = 8 << 20
PIECE = 1 << 16
BATCH_BYTES = 4 << 20
LEVEL = 6
MAGIC = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "file string, start long, record_type string, record_id string, target_uri string, date string,"
    " refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _member(content: bytes) -> bytes:
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A page as a compressed record; one with a ``first`` page only refers to that page's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=string.punctuation) if url else name(page_id)[1:-1]}", f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if first is not None:
        lines += [f"WARC-Refers-To: {name(first)}", f"WARC-Profile: {PROFILE}"]
        payload = b""
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    content = b"".join(["\r\n".join(lines).encode(), END, http, payload])
    # The blank lines behind a record of 16 MB or more are a member of their own, see ``write_archives``.
    return _member(content + END) if len(content) + len(END) < 1 << 24 else _member(content) + _member(END)


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write each row of ``pages`` (page_id, url, html) as a record to a new folder of archives.

    The payload is the html in UTF-8, empty if null. Of pages with equal payloads of at least
    LEAST_REVISIT bytes, that with the smallest page_id is a response, and those with other ids
    are revisits of it; rows without an id come last. Without any id, all are responses.
    ``date`` is the records' WARC-Date, by default the current time.

    Spark's text writer stores the files, so that a task that ran twice leaves one file. It ends
    every row with a given character. A gzip member ends with its content's length in four
    bytes, and the last of them is zero below 16 MB: that zero is the character.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    copies = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    long_enough = F.octet_length("html") >= LEAST_REVISIT
    later = F.col("page_id").isNull() | (F.col("page_id") > F.col("first"))
    found = join_groups(rows, copies, "digest", "page_id", pages.count())
    found = found.withColumn("first", F.when(long_enough & later, F.col("first"))).select("page_id", "url", "html", "digest", "first")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch[name] for name in ("page_id", "url", "html", "digest", "first")), strict=True):
                packed = record(*(value.as_py() for value in row), date)
                yield pa.RecordBatch.from_arrays([pa.array([packed[:-1]], pa.binary())], ["value"])

    found.mapInArrow(members, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


class _Range:
    """The bytes of a file from ``low`` on; those below ``high`` are held in memory."""

    def __init__(self, path: str, low: int, high: int):
        local = re.fullmatch(r"(?:file:/*(?=/))?(/.*)", path)
        system, name = (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(path)
        self.file, self.low = system.open_input_file(name), low
        self.data = self.file.read_at(high - low + len(MAGIC) - 1, low)

    def piece(self, at: int) -> bytes:
        if at < len(self.data):
            return self.data[at : at + PIECE]
        return self.file.read_at(PIECE, self.low + at)

    def member(self, at: int) -> tuple[bytes | None, int]:
        """Content and end of the member that starts here; no content if it isn't a whole record."""
        unpacker, parts, looked = zlib.decompressobj(31), [], False
        begin, head = at, b""
        try:
            while not unpacker.eof:
                piece = self.piece(at)
                if not piece:
                    return None, begin + 1  # cut off
                parts.append(unpacker.decompress(piece))
                at += len(piece)
                if not looked:
                    head += parts[-1][:8]
                    if not b"WARC/1.".startswith(head[:7]):
                        return None, begin + 1
                    looked = len(head) >= 7
        except zlib.error:
            return None, begin + 1
        return (b"".join(parts) if looked else None), at - len(unpacker.unused_data)


def parse(content: bytes) -> dict | None:
    """Headers and payload of an unpacked record; none if it is shorter than it says."""
    head, _, rest = content.partition(END)
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), value.strip())
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(rest) < int(length):
        return None
    payload = rest[: int(length)]
    size = len(payload)
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(END)
        stated = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
        size = int(stated[1]) if stated else len(payload)
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"), "refers_to": fields.get("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": size if revisit else len(payload), "payload": None if revisit else payload,
    }


def records_in(path: str, low: int, high: int) -> Iterator[dict]:
    """The records of a file that start at the bytes [low, high)."""
    data = _Range(path, low, high)
    at = data.data.find(MAGIC)
    while 0 <= at < high - low:
        content, end = data.member(at)
        if content is not None and (found := parse(content)):
            yield {"file": path, "start": low + at, **found}
        at = data.data.find(MAGIC, end)


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the compressed archives in ``path``, a file, folder or pattern.

    Returns file, start (its byte in the file), record_type, record_id, target_uri, date,
    refers_to, payload_digest as stated, payload_bytes and payload, which is the body of an HTTP
    message. A revisit has no payload; its payload_bytes is the length that it states. Missing
    headers are null. Damaged, cut-off and foreign members are skipped. Executors must reach
    the files through Arrow's file systems: local or mounted ones, HDFS and object stores.

    A compressed archive that is itself the payload of a record, stored without further
    compression, can be taken for records of this one if a range starts inside it.
    """
    # Only names and lengths are read here.
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", starts.alias("low"))
    tasks = max(1, ranges.count())
    ranges = ranges.select("path", "low", F.least(F.col("low") + range_bytes, "length").alias("high")).repartitionByRange(tasks, "path", "low")
    kinds = spark.createDataFrame([], RECORDS).toArrow().schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                rows, held = [], 0
                for row in records_in(task["path"], task["low"], task["high"]):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return ranges.mapInArrow(read, RECORDS)


def page_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives and report, from these, each page's payload and record."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    stated = F.regexp_extract("payload_digest", "^sha256:(.*)$", 1)
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", F.coalesce(F.sha2("payload", 256), stated).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"),
    )
