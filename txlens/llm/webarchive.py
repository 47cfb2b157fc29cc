"""Writing web pages as WARC archives and reading archives back, damaged ones included.

Of pages with equal content one is stored whole (``response``); the others refer to it
(``revisit``). The reader checks every record. Where a check fails it goes on at the next
version line or gzip member that starts a valid record, and reports the bytes between as
a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from txlens.session import materialize, scratch_path
from txlens.sources.tables import read_table

PAGES_PER_ARCHIVE = 2000
_ROWS_PER_BATCH = 256
_END = "\r\n\r\n"
_PAGE = "urn:page:"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"

RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, gap string, type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes bigint, payload binary"
)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC/1.1 files under the new folder ``path``.

    The page with the largest ``page_id`` of those with equal html is the response. A null
    html is empty, a null url is left out, and repeated rows give repeated records.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), digest.alias("sha1"))
    # Written first: where few pages repeat, Spark then sees a small table and needn't shuffle the pages.
    repeated = materialize(
        keyed.groupBy("sha1").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-pages"
    )
    revisit = F.col("page_id") != F.col("first_id")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    optional = lambda name, value: F.coalesce(field(name, value), F.lit(""))
    page = lambda c: F.concat(F.lit(f"<{_PAGE}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page("page_id")),
        F.when(revisit, F.concat(field("WARC-Refers-To", page("first_id")), F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        optional("WARC-Target-URI", F.regexp_replace("url", r"\s", "")),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: application/http;msgtype=response"),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32("sha1"))),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit(_END), F.col("block"),
    )
    records = keyed.join(repeated, "sha1", "left").withColumn("block", block).select(record.alias("value"))
    records.write.option("lineSep", _END).option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(path)


def _base32(hex_column: str) -> Column:
    """Base32 of 20 hex-encoded bytes: 32 characters from groups of five hex digits, four characters each."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    digits = [F.conv(F.substring(hex_column, 5 * g + 1, 5), 16, 10).cast("int") for g in range(8)]
    return F.concat(*[F.substring(F.lit(alphabet), F.shiftright(d, s).bitwiseAND(31) + 1, F.lit(1)) for d in digits for s in (15, 10, 5, 0)])


def _parse(data: bytes, at: int) -> tuple[int, dict] | str:
    """The record at ``at`` and where it ends, or what is wrong with it."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return "unfinished header"
    fields = {}
    for line in data[version.end() : end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return "bad header line"
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size):
        return "bad length"
    start, stop = end + 4, end + 4 + int(size)
    if data[stop : stop + 4] != b"\r\n\r\n":
        return "bad record end"
    block = data[start:stop]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    length = http.get(b"content-length", b"")
    if kind == "revisit":
        known, payload = int(length) if length.isdigit() else None, None
    else:
        known, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if "warc-payload-digest" in fields and len(digest) == 32 and digest.upper() != found:
            return "bad digest"
        digest = found
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    return stop + 4, {
        "type": kind, "record_id": strip("warc-record-id"), "refers_to": strip("warc-refers-to"), "target_uri": strip("warc-target-uri"),
        "payload_digest": digest or None, "payload_bytes": known, "payload": payload,
    }


def _member(data: bytes, at: int) -> tuple[int, list[dict]] | str:
    """The records of the gzip member at ``at`` and where it ends, or what is wrong with it."""
    stream = zlib.decompressobj(31)
    try:
        plain = stream.decompress(memoryview(data)[at:])
    except zlib.error:
        return "bad gzip member"
    if not stream.eof:
        return "unfinished gzip member"
    records, inner = [], 0
    while inner < len(plain):
        record = _parse(plain, inner)
        if isinstance(record, str):
            return record
        inner = record[0]
        records.append(record[1])
    return len(data) - len(stream.unused_data), records


def salvage(data: bytes) -> Iterator[dict]:
    """Records of one archive in order, and the gaps between them with the reason."""
    at, lost, why = 0, None, None
    while at < len(data):
        if data.startswith(_GZIP, at):
            found = _member(data, at)
        else:
            found = _parse(data, at)
            found = found if isinstance(found, str) else (found[0], [found[1]])
        if isinstance(found, str):
            lost, why = (at, found) if lost is None else (lost, why)
            version, member = _VERSION.search(data, at + 1), data.find(_GZIP, at + 1)
            at = min(version.start() if version else len(data), member if member >= 0 else len(data))
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "gap": why}
            lost = None
        for record in found[1]:
            yield record | {"offset": at, "length": found[0] - at}
        at = found[0]
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "gap": why}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path`` and every damaged stretch (``gap`` says what is wrong).

    Each archive is read by one task. ``payload`` is null for revisits, whose
    ``payload_bytes`` and ``payload_digest`` are those of the page they refer to.
    """
    schema = to_arrow_schema(spark.createDataFrame([], RECORD_SCHEMA).schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                rows = salvage(data.as_py())
                while part := list(islice(rows, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist([r | {"archive": archive.as_py()} for r in part], schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read these back and list what each page's record holds."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    page = lambda c: F.regexp_extract(c, f"{_PAGE}([0-9-]+)", 1).cast("long")
    return read_archives(spark, path).where("gap IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to")
    )
