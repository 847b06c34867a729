"""Round trips of archives, and salvage of deliberately damaged ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from seriesbay.llm.warc import read_archives, salvage, write_archives

PAGES = [
    (5, "http://a.example/ x", "<p>one</p>", 1), (2, None, "<p>one</p>", 1), (9, "http://b.example", None, 1), (7, "", "", 1),
    (8, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nWARC/1.1\r\n", 1), (11, "é", "é🙂" * 50_000, 1), (2, None, "<p>one</p>", 1), (12, "v", "\r\n\r\n", 1),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int")
    write_archives(pages.repartition(3), f"{scratch}/archives")
    found = read_archives(spark, f"{scratch}/archives").collect()
    want = []
    for page, _, html, _ in PAGES:
        data = (html or "").encode()
        first = min(p for p, _, h, _ in PAGES if (h or "") == (html or ""))
        kind = "response" if page == first else "revisit"
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((f"<urn:page:{page}>", kind, "" if page == first else f"<urn:page:{first}>", digest, len(data), data if page == first else b""))
    assert sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_digest, r.payload_bytes, bytes(r.payload or b"")) for r in found) == sorted(want)
    assert all(r.problem is None for r in found)
    write_archives(pages.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").collect() == []


def record(number: int) -> bytes:
    payload = f"payload {number} ".encode() * 40
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {number}\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def test_damaged_archives_give_all_whole_records():
    records = [record(i) for i in range(6)]
    harmed = [records[0], b"\0garbage", records[1][:-30], records[2], records[3].replace(b"payload 3", b"payl0ad 3", 1), records[4], records[5][:50]]
    for archive, lost in ((b"".join(harmed), {1, 3, 5}), (b"".join(map(gzip.compress, harmed)), {1, 3, 5}), (gzip.compress(b"".join(records)), set())):
        rows = list(salvage(archive))
        assert {int(r["record_id"]) for r in rows if "problem" not in r} == set(range(6)) - lost
        assert bool(lost) == any("problem" in r for r in rows)
        assert sum(r["length"] for r in rows) == (len(b"".join(harmed)) if lost else len(b"".join(records)))
    members = [gzip.compress(r) for r in records]
    members[2] = members[2][:30] + bytes(20) + members[2][50:]
    rows = list(salvage(b"".join(members)))
    assert {int(r["record_id"]) for r in rows if "problem" not in r} == {0, 1, 3, 4, 5}
    assert list(salvage(b"")) == []


def test_a_damaged_byte_in_a_written_archive_costs_one_record(spark, scratch):
    pages = spark.createDataFrame([(i, "u", f"<p>page {i}</p>" * 50) for i in range(20)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/archives")
    (file,) = Path(f"{scratch}/archives").glob("part-*")
    archive = bytearray(file.read_bytes())
    archive[archive.index(b"page 7<")] ^= 0xFF
    rows = list(salvage(bytes(archive)))
    assert len({r["record_id"] for r in rows if "problem" not in r}) == 19
    assert sum("problem" in r for r in rows) == 1


def test_a_damaged_first_byte_costs_one_compressed_record():
    # Deliberately corrupted.
    archive = b"\0" + b"".join(gzip.compress(record(i)) for i in range(5))[1:]
    rows = list(salvage(archive))
    assert [r["record_id"] for r in rows if "problem" not in r] == ["1", "2", "3", "4"]
    assert [(r["offset"], r["length"]) for r in rows if "problem" in r] == [(0, len(gzip.compress(record(0))))]


def test_large_pages_are_written_to_files_of_their_own(spark, scratch):
    sizes = {1: 10, 2: 70_000, 3: 5_000_000, 4: 4_500_000, 5: 20}
    pages = spark.createDataFrame([(i, "u", str(i) * size) for i, size in sizes.items()], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/archives")
    found = read_archives(spark, f"{scratch}/archives").select("file", "record_id", "payload_bytes", "problem").collect()
    assert {r.record_id: r.payload_bytes for r in found} == {f"<urn:page:{i}>": size for i, size in sizes.items()}
    assert len({r.file for r in found}) == 4 and all(r.problem is None for r in found)
