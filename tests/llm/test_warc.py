import gzip
import hashlib
import os
import random
import zlib
from pathlib import Path

import pytest

from blotter.llm.warc import page_archive_report, read_archives, records_in, write_archives
from blotter.session import scratch_path

SCHEMA = "page_id long, url string, html string, digest string, n long"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)


def made_up_pages():
    draws = random.Random(4)
    text = lambda n: "".join(draws.choices("abcé\r\n\0 <>", k=n))
    rows = [(k, f"http://example.com/{k}", text(draws.randrange(3000))) for k in range(200)]
    copy = text(500)
    rows += [(k, "http://example.com/ a\r\nWARC-Type: x", copy) for k in range(200, 300)]
    return rows + [(300, None, None), (301, "", ""), (302, "u", "short"), (303, "u", "short"), (304, "u", "é" * 50), (305, "u", "é" * 50)]


@pytest.mark.parametrize("range_bytes", [1 << 20, 1000])
def test_round_trip(spark, range_bytes):
    rows, path = made_up_pages(), scratch_path(spark, "test-archives")
    write_archives(pages(spark, rows), path)
    found = read_archives(spark, path, range_bytes).collect()
    assert len(found) == len(rows) == len({r.record_id for r in found})
    by_id = {int(r.record_id[10:-1]): r for r in found}
    first = {}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), by_id[page_id]
        assert r.payload_bytes == len(payload) and r.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        origin = first.setdefault(payload, page_id)
        if origin != page_id and len(payload) >= 100:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{origin}>", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_files_are_plain_gzip(spark):
    path = scratch_path(spark, "test-archives")
    write_archives(pages(spark, [(1, "u", "x" * (17 << 20)), (2, "u", "y")]), path, "2020-01-01T00:00:00Z")
    files = list(Path(path).glob("part-*"))
    content = b"".join(gzip.decompress(f.read_bytes()) for f in files if f.stat().st_size)
    assert content.count(b"WARC/1.1\r\n") == 2 and content.count(b"WARC-Date: 2020-01-01T00:00:00Z") == 2
    assert sorted(r.payload_bytes for r in read_archives(spark, path).collect()) == [1, 17 << 20]


def test_damaged_and_foreign_members(tmp_dir):
    record = lambda i, body: (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {i}\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
    stored = zlib.compressobj(0, zlib.DEFLATED, 31)  # keeps a false start of a member in plain sight
    false = stored.compress(record("b", b"\x1f\x8b\x08 no member \x1f\x8b\x08" * 9)) + stored.flush()
    members = [gzip.compress(record("a", b"1")), false, gzip.compress(b"no record"), gzip.compress(record("c", b"3"))[:-12], gzip.compress(record("d", b""))]
    path = os.path.join(tmp_dir, "x.warc.gz")
    Path(path).write_bytes(b"".join(members) + gzip.compress(record("e", b"5"))[:-3])
    size = os.path.getsize(path)
    for step in (7, 64, size):
        found = [r for low in range(0, size, step) for r in records_in(path, low, min(low + step, size))]
        assert [r["record_id"] for r in found] == ["a", "b", "d"], step


def test_odd_rows(spark):
    copy = "z" * 100
    rows = [(None, "u", copy), (5, "u", copy), (5, "u", copy), (7, "v", copy), (None, None, "q" * 200), (None, None, "q" * 200)]
    path = scratch_path(spark, "test-archives")
    write_archives(pages(spark, rows), path)
    found = sorted((r.record_id, r.record_type, r.refers_to or "") for r in read_archives(spark, path).collect())
    assert found == [
        ("<urn:page:5>", "response", ""), ("<urn:page:5>", "response", ""), ("<urn:page:7>", "revisit", "<urn:page:5>"),
        ("<urn:page:>", "response", ""), ("<urn:page:>", "response", ""), ("<urn:page:>", "revisit", "<urn:page:5>"),
    ]
    empty = scratch_path(spark, "test-archives")
    write_archives(pages(spark, []), empty)
    assert read_archives(spark, empty).count() == 0


def test_report(spark, sf0001):
    rows = page_archive_report(spark, sf0001)
    want = spark.read.parquet(f"{sf0001}/pages.parquet").selectExpr("page_id", "octet_length(html)", "sha2(html, 256)")
    assert sorted(map(tuple, rows.select(*rows.columns[:3]).collect())) == sorted(map(tuple, want.collect()))
