"""WARC archives of web pages: writing them, and assembling captures from their records.

A capture has three records: request, response (or revisit, if another page has the same payload)
and metadata. Request and metadata name the response in WARC-Concurrent-To. Reading brings the
records of a capture together through these identifiers, wherever they stand in the archives, and
gives one nested row for each capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.llm import columns
from coolant.session import checkpoint_dir

CRLF = "\r\n"
BASE_32, DIGITS_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"

RECORD_SCHEMA = ("record_id string, concurrent_to string, record_type string, refers_to string, target_uri string, "
                 "date string, payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def sha1_base32(text: Column) -> Column:
    """The SHA-1 of a string in upper-case base 32: four characters for every five hexadecimal digits."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), DIGITS_32, BASE_32)


def _record_id(row: Column, kind: str) -> Column:
    parts = r"(.{8})(.{4})(.{4})(.{4})(.{12})"
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws(":", row, F.lit(kind))), parts,
                                                           "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the two line breaks behind it. Headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in
             [*headers, ("Content-Length", F.octet_length(block).cast("string"))]]
    return F.concat(F.lit("WARC/1.1" + CRLF), F.concat_ws("", *lines), F.lit(CRLF), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0) -> None:
    """Write three records for each row of ``pages`` to gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id
    (one of them if ids are repeated) is written as a response and the others as revisits of it.
    A null payload is empty; a null URL gives records without a target. ``pages`` is read once
    and stored with row numbers, by which revisits name their originals.
    """
    rows = columns.staged(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
        F.regexp_replace(url_col, r"[\x00-\x20]+", "").alias("url"), F.coalesce(html_col, F.lit("")).alias("html")).withColumns(
        {"digest": sha1_base32(F.col("html")), "size": F.octet_length("html")}), compression="zstd")
    payloads = rows.where(F.col("size") >= min_revisit_bytes).select("row", "order", "digest")
    keep = payloads.groupBy("digest").agg(F.max(F.struct("order", "row")).alias("keep"), F.count("*").alias("n")).where("n > 1")
    revisits = payloads.join(keep, "digest").where("row != keep.row").select(
        "row", F.col("keep.row").alias("original")).checkpoint()

    page = rows.join(revisits, "row", "left")
    row, revisit = F.col("row"), F.col("original").isNotNull()
    response_id, date = _record_id(row, "response"), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF + CRLF))
    request = F.concat(F.lit("GET "), F.coalesce(F.nullif(F.regexp_replace("url", r"^[a-z]+://[^/]*", ""), F.lit("")), F.lit("/")),
                       F.lit(f" HTTP/1.1{CRLF}Host: "), F.coalesce(F.regexp_extract("url", r"^[a-z]+://([^/]*)", 1), F.lit("")),
                       F.lit(CRLF + CRLF))
    fields = F.concat(F.coalesce(F.concat(F.lit("pageId: "), F.col("id"), F.lit(CRLF)), F.lit("")),
                      F.lit("payloadBytes: "), F.col("size").cast("string"), F.lit(CRLF))
    records = [
        _record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", _record_id(row, "request")),
                 ("WARC-Concurrent-To", response_id), *common,
                 ("Content-Type", F.lit("application/http;msgtype=request"))], request),
        _record([("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", response_id), *common,
                 ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                 ("WARC-Refers-To", F.when(revisit, _record_id(F.col("original"), "response"))),
                 ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                 ("Content-Type", F.lit("application/http;msgtype=response"))],
                F.when(revisit, http).otherwise(F.concat(http, F.col("html")))),
        _record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _record_id(row, "metadata")),
                 ("WARC-Concurrent-To", response_id), *common, ("Content-Type", F.lit("application/warc-fields"))], fields)]
    page.select(F.concat_ws(CRLF + CRLF, *records).alias("value")).write.option("lineSep", CRLF + CRLF).option(
        "compression", "gzip").text(path)


def _headers(lines: list[str]) -> dict[str, str]:
    """Named fields. A line that begins with white space continues the one before; lines without a colon are left out."""
    found: dict[str, str] = {}
    name = None
    for line in lines:
        if line[:1] in (" ", "\t") and name is not None:
            found[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            found[name] = value.strip()
    return found


def parse_records(archive: bytes, with_payload: bool) -> Iterator[dict]:
    """The records of one archive. Blocks are taken by their length, so payloads may hold anything."""
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = archive.find(b"WARC/")
    while at >= 0:
        head = archive.index(b"\r\n\r\n", at)
        headers = _headers(archive[at:head].decode(errors="replace").split(CRLF)[1:])
        block = archive[head + 4:head + 4 + int(headers["Content-Length"])]
        kind, payload, fields = headers["WARC-Type"], None, {}
        digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
        if kind == "response":
            payload = block[block.find(b"\r\n\r\n") + 4:]
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        elif kind == "metadata":
            fields = _headers(block.decode(errors="replace").split(CRLF))
        yield {"record_id": headers["WARC-Record-ID"], "concurrent_to": headers.get("WARC-Concurrent-To"),
               "record_type": kind, "refers_to": headers.get("WARC-Refers-To"), "target_uri": headers.get("WARC-Target-URI"),
               "date": headers.get("WARC-Date"), "payload_digest": digest,
               "payload_bytes": None if payload is None else len(payload), "fields": list(fields.items()),
               "payload": payload if with_payload else None}
        at = archive.find(b"WARC/", head + 4 + len(block))


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One nested row for each capture in the archives of a folder: capture_id, request, response, metadata.

    ``response`` is the response or revisit record; ``metadata`` is an array. Each archive is read by
    one task. Without payloads, only their sizes and digests are moved.
    """
    columns.prepare(spark)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for record in parse_records(archive.as_py(), with_payload):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = to_arrow_schema(_parse_datatype_string(RECORD_SCHEMA))
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(run, RECORD_SCHEMA)
    whole = F.struct(*records.columns)
    of = lambda *kinds: F.when(F.col("record_type").isin(*kinds), whole)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.first(of("request"), ignorenulls=True).alias("request"),
        F.first(of("response", "revisit"), ignorenulls=True).alias("response"),
        F.collect_list(of("metadata")).alias("metadata"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell for each page how it was stored."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4()}"
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType.simpleString()
    captures = read_captures(spark, path, with_payload=False).select(
        "capture_id", F.col("metadata")[0].fields.pageId.cast(kind).alias("page_id"),
        F.col("metadata")[0].fields.payloadBytes.cast("long").alias("payload_bytes"), "response.payload_digest",
        "response.record_type", F.col("response.refers_to").alias("original")).checkpoint()
    originals = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"))
    return captures.join(originals, "original", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
