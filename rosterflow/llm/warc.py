"""Web archives: writing pages as WARC records, and assembling captures from them.

A capture is three records: the request, the response (or the revisit of an
equal payload) and its metadata.  Request and metadata name the response in
``WARC-Concurrent-To``, and captures are put together again by it.  Spark's
text writer writes the archives, since every record ends with the same four
characters.  They are read back file by file, as a stream.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.staging import attach_groups, staged, text_of

RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
# Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
RECORD_FIELDS = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
                 "payload binary, payload_bytes bigint, payload_sha256 string")
ARROW_TYPES = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
BATCH_BYTES = 16 * 1024 * 1024


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one capture per page to gzipped WARC files in the new folder ``path``.

    Of equal payloads from ``MIN_REVISIT_BYTES`` bytes on, the page with the
    smallest id gets the response; the others are revisits of it, without
    payload.  NULL html is an empty payload, a NULL URL an empty address.
    Rows that repeat an id come back as one capture; rows without an id are left out.  ``date`` is the
    time of capture.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), text_of(url_col).alias("url"), text_of(html_col).alias("html")).where("id IS NOT NULL")
    digests = staged(rows.select("id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("bytes")),
                     "payload-digests")
    groups = staged(digests.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1"), "equal-payloads")
    revisits = (attach_groups(digests.select("id", "digest"), groups, "digest", "size").where("id <> first")
                .select("id", "first").distinct())
    records = rows.join(revisits, "id", "left").select(F.explode(_records(date)).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _records(date: str) -> Column:
    """The three records of a page, from ``id``, ``url``, ``html`` and ``first`` (the page it repeats)."""
    digest, length = F.sha2("html", 256), F.octet_length("html").cast("string")
    # white space and control characters would end a header line
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    response = _urn(F.col("id"), "response")
    is_revisit = F.col("first").isNotNull()
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", address)]
    return F.array(
        _record("request", _urn(F.col("id"), "request"),
                [*common, ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/http;msgtype=request"))],
                F.concat(F.lit("GET "), address, F.lit(" HTTP/1.1\r\n\r\n"))),
        F.when(is_revisit, _record(
            "revisit", response,
            [*common, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
             ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             ("WARC-Refers-To", _urn(F.col("first"), "response")),
             ("Content-Type", F.lit("application/http;msgtype=response"))], http))
        .otherwise(_record(
            "response", response,
            [*common, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
             ("Content-Type", F.lit("application/http;msgtype=response"))], F.concat(http, F.col("html")))),
        _record("metadata", _urn(F.col("id"), "metadata"),
                [*common, ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/warc-fields"))],
                F.concat(F.lit("payload-length: "), length, F.lit("\r\npayload-sha256: "), digest)))


def _urn(page: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(f":{kind}>"))


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the separator that ends it."""
    lines = [F.lit(f"{VERSION}WARC-Type: {kind}\r\nWARC-Record-ID: "), record_id]
    for name, value in headers:
        lines += [F.lit(f"\r\n{name}: "), value]
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(RECORD_END), block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, plain or gzipped.

    Payloads of requests and responses are what follows the HTTP headers;
    their size and SHA-256 are measured, not taken from the headers.  A file
    is read by one task, as a stream of records.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = zip(*(f.split() for f in RECORD_FIELDS.split(", ")))
        schema = pa.schema([(n, ARROW_TYPES[t]) for n, t in zip(names, types)])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_records(content.as_buffer()):
                    rows.append(row)
                    size += len(row[5])
                    if size >= BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, schema)

    return files.mapInArrow(parse, RECORD_FIELDS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def parse_records(content: bytes) -> Iterator[tuple]:
    """Rows of ``RECORD_FIELDS`` from one archive file."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        payload = stream.read(int(headers.get("content-length", 0)))
        if headers.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        yield (headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-concurrent-to"),
               headers.get("warc-refers-to"), headers.get("warc-target-uri"), payload, len(payload),
               hashlib.sha256(payload).hexdigest())


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``request``, ``response`` and ``metadata`` records.

    Records belong together that name the same record in ``concurrent_to``,
    or are it.  ``response`` also takes revisits.  A missing record is NULL;
    of repeated records one is taken.  All columns of ``records`` are nested,
    so leave out payloads that are not needed.
    """
    record = F.struct(*records.columns)
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *(F.any_value(F.when(F.col("type").isin(types), record), F.lit(True)).alias(kind) for kind, types in kinds.items()))


def page_of(record_id: Column) -> Column:
    """Id of the page that ``write_archive`` made a record for."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def captured_pages(records: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of each capture.

    For archives made by ``write_archive``.  A revisit's payload is described
    by its metadata.
    """
    slim = records.select("record_id", "type", "concurrent_to", "refers_to", "payload_bytes", "payload_sha256",
                          F.when(F.col("type") == "metadata", F.col("payload").cast("string")).alias("fields"))
    fields = F.col("metadata.fields")
    revisit = F.col("response.type") == "revisit"
    return assemble_captures(slim).select(
        page_of(F.col("response.record_id")).alias("page_id"),
        F.when(revisit, F.regexp_extract(fields, r"payload-length: (\d+)", 1).cast("bigint"))
        .otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.regexp_extract(fields, r"payload-sha256: (\w+)", 1))
        .otherwise(F.col("response.payload_sha256")).alias("payload_digest"),
        F.col("response.type").alias("record_type"), page_of(F.col("response.refers_to")).alias("refers_to"))
