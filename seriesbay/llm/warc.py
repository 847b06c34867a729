"""Write web pages as WARC archives and read archives back, salvaging damaged ones.

Spark's text writer writes the records: the two line breaks that end a WARC record are its line
separator. Archives are therefore written and read through Spark alone and can lie in any store.
They aren't compressed, as the writer could only compress a file as a whole, and one damaged byte
would then cost all records behind it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.session import work_dir
from seriesbay.sources.tables import table_path, write_and_reload

END = "\r\n\r\n"
#: Payload bytes up to which pages are written together, and how many records then make a file.
#: Archives are read whole, one per task, so files of large pages hold fewer.
FILE_RECORDS = {1 << 16: 2_000, 1 << 22: 32, 1 << 31: 1}
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r?\n")
_RECORDS = (
    "file string, offset long, length long, problem string, record_id string, record_type string, uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: four groups of 40 bits, of eight digits each."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Of pages with equal html, the one with the smallest page_id is a response record and the others
    are revisits that refer to it, without the payload. A null html is an empty one. Rows that
    repeat a page_id each have a record. Other columns are ignored; an empty table gives archives
    without records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html")).withColumn("digest", _base32_sha1(F.col("html")))
    digests = pages.select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    repeats = digests.join(firsts, "digest").where("page_id <> first").select("page_id", "digest", "first")
    # Written first, so that the join with the pages is planned by its true size.
    repeats = write_and_reload(pages.sparkSession, repeats.distinct(), work_dir(pages.sparkSession, "warc"), "repeats")

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(END))
    block = F.concat(http.cast("binary"), F.when(F.col("first").isNull(), F.col("html")).otherwise(F.lit(b"")))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    named = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("first").isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", named(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.coalesce(line("WARC-Refers-To", F.when(F.col("first").isNotNull(), named(F.col("first")))), F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
    )
    records = pages.join(repeats, ["page_id", "digest"], "left").withColumn("block", block)
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    least = -1
    for most, count in FILE_RECORDS.items():
        if least < largest or least < 0:
            some = records if least < 0 and largest <= most else records.where((F.octet_length("html") > least) & (F.octet_length("html") <= most))
            some.select(F.concat(head.cast("binary"), "block").cast("string").alias("value")).write.mode("append" if least >= 0 else "error").options(
                lineSep=END, compression="none", maxRecordsPerFile=count
            ).text(folder)
        least = most


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, plain or compressed as a whole or by record.

    Columns: ``file``; ``offset`` and ``length`` in the (uncompressed) archive; ``record_id``,
    ``record_type``, ``uri``, ``refers_to``, ``payload_digest`` and ``payload``; and ``payload_bytes``, for
    revisits that of the page referred to. Where a record or compressed member is damaged, reading
    goes on at the next one that is whole, and a row with a ``problem`` gives the gap's place.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read, _RECORDS)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [column.split()[0] for column in _RECORDS.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            rows, size = [], 0
            for row in salvage(content.as_py()):
                rows.append({"file": path.as_py()} | row)
                size += len(row.get("payload") or b"")
                if size > 8 << 20:
                    yield _batch(rows, names, types)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, names, types)


def _batch(rows: list[dict], names: list[str], types: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row.get(n) for row in rows], types.get(n, pa.string())) for n in names], names=names)


def salvage(archive: bytes) -> Iterator[dict]:
    """Records of an archive in order, and a ``problem`` for every gap between whole ones."""
    start, offset, held = archive.find(_MEMBER), 0, b""
    if start < 0 or start > 0 and _VERSION.search(archive):
        yield from _records(archive, 0)
        return
    if start:
        yield {"offset": 0, "length": start, "problem": "damaged compressed member"}
    while start < len(archive):
        data, end = _member(archive, start)
        held += data
        if end is None:
            # What the damaged member gave is still searched for whole records.
            yield from _records(held, offset)
            offset, held = offset + len(held), b""
            end = archive.find(_MEMBER, start + 1)
            end = len(archive) if end < 0 else end
            yield {"offset": start, "length": end - start, "problem": "damaged compressed member"}
        elif held.endswith(END.encode()):
            yield from _records(held, offset)
            offset, held = offset + len(held), b""
        start = end
    yield from _records(held, offset)


def _member(archive: bytes, start: int) -> tuple[bytes, int | None]:
    """The content of the compressed member at ``start`` and where it ends; None if it's damaged."""
    reader, parts, at = zlib.decompressobj(31), [], start
    try:
        while not reader.eof and at < len(archive):
            parts.append(reader.decompress(archive[at : at + (1 << 18)]))
            at += 1 << 18
    except zlib.error:
        return b"".join(parts), None
    return b"".join(parts), min(at, len(archive)) - len(reader.unused_data) if reader.eof else None


def _records(data: bytes, offset: int) -> Iterator[dict]:
    start = gap = 0
    reason = "no version line"
    while start < len(data):
        record, end = _record(data, start)
        if isinstance(record, dict):
            if gap < start:
                yield {"offset": offset + gap, "length": start - gap, "problem": reason}
            yield record | {"offset": offset + start, "length": end - start}
            start = gap = end
            continue
        reason = reason if gap < start else record
        following = _VERSION.search(data, start + 1)
        start = following.start() if following else len(data)
    if gap < len(data):
        yield {"offset": offset + gap, "length": len(data) - gap, "problem": reason}


def _record(data: bytes, start: int) -> tuple[dict | str, int]:
    """The record at ``start`` and its end, or what is wrong with it."""
    version = _VERSION.match(data, start)
    if not version:
        return "no version line", start
    head = data.find(END.encode(), start)
    lines = data[version.end() : max(head, 0)].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if head < 0 or not re.fullmatch("[0-9]{1,18}", size):
        return "damaged header", start
    first, end = head + 4, head + 4 + int(size)
    if end > len(data) or data[end : end + 4] not in (END.encode(), b""):
        return "wrong length", start
    http, _, payload = data[first:end].partition(END.encode())
    if not http.startswith(b"HTTP/"):
        http, payload = b"", data[first:end]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    kind = fields.get("warc-type")
    if kind != "revisit" and digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        return "wrong digest", start
    stated = re.search(rb"(?i)\ncontent-length: *([0-9]+)", http)
    return {
        "record_id": fields.get("warc-record-id"), "record_type": kind, "uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"), "payload_digest": digest,
        "payload_bytes": int(stated[1]) if kind == "revisit" and stated else len(payload), "payload": None if kind == "revisit" else payload,
    }, min(end + 4, len(data))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table in the shared work folder and list the records read back."""
    folder = f"{work_dir(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return read_archives(spark, folder).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
