"""Web captures in WARC archives: writing them, and joining their records back into transactions.

A capture is up to three records: the request, the response (or a revisit that
points to an earlier equal payload), and metadata.  Requests and metadata name
the response's record in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import new_workspace
from tally.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
END = "\r\n"
RECORDS_PER_FILE = 20_000
CAPTURE_DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 form of a payload's SHA-1, 32 characters without padding."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _block(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))


def _record(kind: Column | str, identifier: Column, fields: Column, block: Column) -> Column:
    return _block(
        VERSION, "WARC-Type: ", kind, END, "WARC-Record-ID: <urn:uuid:", identifier, ">", END,
        f"WARC-Date: {CAPTURE_DATE}{END}", fields,
        "Content-Length: ", F.octet_length(block).cast("string"), END, END, block, END, END,
    )


def write_captures(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html"
) -> None:
    """Write an archive with a request, a response or revisit, and a metadata record for each page.

    Of pages with equal payloads the one with the smallest key is a response and
    the others revisit it; rows that repeat the smallest key are responses too.
    A NULL payload is an empty one; a page without a key is a response only if no
    page with a key has its payload.  The metadata has the key as ``page``, and for
    revisits ``refers-to-page``.  Files hold up to ``RECORDS_PER_FILE`` pages.
    """
    rows = pages.select(
        F.col(key).cast("string").alias("page"), F.col(key).alias("key"),
        F.regexp_replace(F.coalesce(F.col(url).cast("string"), F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    firsts = rows.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisit = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    rows = (
        rows.join(firsts.drop("n"), "digest", "left")
        .withColumn("revisit", revisit)
        .withColumns({"id": F.expr("uuid()"), "request_id": F.expr("uuid()"), "metadata_id": F.expr("uuid()")})
    )
    target = _block("WARC-Target-URI: ", F.col("url"), END)
    beside = _block(target, "WARC-Concurrent-To: <urn:uuid:", F.col("id"), ">", END)
    http = _block(
        f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: ",
        F.octet_length("payload").cast("string"), END, END,
    )
    response = _record(
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.col("id"),
        _block(
            target, "WARC-Payload-Digest: sha1:", F.col("digest"), END,
            F.when(F.col("revisit"), f"WARC-Profile: {REVISIT_PROFILE}{END}").otherwise(""),
            f"Content-Type: application/http; msgtype=response{END}",
        ),
        _block(http, F.when(F.col("revisit"), "").otherwise(F.col("payload"))),
    )
    request = _record(
        "request",
        F.col("request_id"),
        _block(beside, f"Content-Type: application/http; msgtype=request{END}"),
        _block(
            "GET /", F.regexp_replace("url", r"^[a-zA-Z]+://[^/]*/?|^/", ""),
            f" HTTP/1.1{END}Host: ", F.regexp_extract("url", r"^[a-zA-Z]+://([^/]*)", 1), END, END,
        ),
    )
    metadata = _record(
        "metadata",
        F.col("metadata_id"),
        _block(beside, f"Content-Type: application/warc-fields{END}"),
        _block(
            F.coalesce(_block("page: ", F.col("page"), END), F.lit("")),
            F.when(F.col("revisit"), _block("refers-to-page: ", F.col("first").cast("string"), END)).otherwise(""),
        ),
    )
    # the text writer ends each row with a line feed, which is the last character of the last record
    ended = F.concat(request, response, metadata)
    (
        rows.select(F.substring(ended, F.lit(1), F.length(ended) - 1).alias("value"))
        .write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("compression", "gzip")
        .text(path)
    )


def _field(header: Column, name: str) -> Column:
    """A header field's value; NULL if the field is missing."""
    return F.nullif(F.trim(F.regexp_extract(header, rf"(?im)^{name}:([^\r\n]*)", 1)), F.lit(""))


_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)


def _stated_size(record: bytes) -> int:
    """The bytes of header and block that a record should have; 0 if it doesn't say."""
    body = record.find(b"\r\n\r\n") + 4
    length = _LENGTH.search(record, 0, body)
    return body + int(length[1]) if length else 0


def _joined_records(batches):
    """Whole records from (value, file) rows that hold the parts between version lines, in their order.

    Only one record is held at a time.
    """
    parts: list[bytes] = []
    missing, current = 0, None
    for batch in batches:
        for value, file in zip(batch.column("value"), batch.column("file")):
            value, file = value.as_py(), file.as_py()
            if parts and missing > 0 and file == current:
                parts += [VERSION.encode(), value]
                missing -= len(VERSION) + len(value)
                continue
            if parts:
                yield pa.RecordBatch.from_pydict({"value": [b"".join(parts)]})
            parts, missing, current = [value], _stated_size(value) - len(value), file
    if parts:
        yield pa.RecordBatch.from_pydict({"value": [b"".join(parts)]})


def _whole_records(batches):
    """The records of whole archive files, found by their stated lengths."""
    for batch in batches:
        for content in batch.column("content"):
            data, at = content.as_py(), 0
            while (at := data.find(VERSION.encode(), at)) >= 0:
                begin = at + len(VERSION)
                body = data.index(b"\r\n\r\n", begin) + 4
                at = body + int(_LENGTH.search(data, begin, body)[1])
                yield pa.RecordBatch.from_pydict({"value": [data[begin:at]]})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(type, id, concurrent_to, header, block) of each record in a folder of archives.

    Files are split at version lines and streamed.  Where a payload has such a line
    itself, its record comes out shorter than it says; in files with such a record the
    parts are joined by the stated lengths.  One task reads a compressed file from end
    to end and so can stream it; others may be divided among tasks and are read as a whole.
    """
    raw = spark.read.text(path, lineSep=VERSION).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file")
    )

    def parsed(values: DataFrame) -> DataFrame:
        header = F.substring_index(F.col("value").cast("string"), END + END, 1)
        values = values.where(F.octet_length("value") > 0).withColumn("header", header)
        begin = F.octet_length("header") + 5
        length = _field(F.col("header"), "Content-Length").try_cast("int")
        return values.withColumns({
            "block": F.substring(F.col("value"), begin, F.coalesce(length, F.lit(0))),
            "whole": length.isNotNull() & (F.octet_length("value") - begin + 1 >= length),
        })

    records = parsed(raw)
    broken = [r["file"] for r in records.where(~F.col("whole")).select("file").distinct().collect()]
    streamed = [file for file in broken if file.endswith(".gz")]
    divided = [file for file in broken if not file.endswith(".gz")]
    if broken:
        records = records.where(~F.col("file").isin(broken)).drop("file")
    if streamed:
        parts = raw.where(F.col("file").isin(streamed))
        records = records.unionByName(parsed(parts.mapInArrow(_joined_records, "value binary")))
    if divided:
        files = spark.read.format("binaryFile").load(divided).select("content")
        records = records.unionByName(parsed(files.mapInArrow(_whole_records, "value binary")))
    return records.select(
        F.lower(_field(F.col("header"), "WARC-Type")).alias("type"),
        _field(F.col("header"), "WARC-Record-ID").alias("id"),
        _field(F.col("header"), "WARC-Concurrent-To").alias("concurrent_to"),
        "header", "block",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: (id, type, response, request, metadata).

    ``response`` has the target, the payload and its size and digest; a revisit
    has no payload but the size and digest that it states.  ``request`` and
    ``metadata`` are NULL where no such record names the response; of several the
    one with the smallest id counts.
    """
    text = F.col("block").cast("string")
    http = F.substring_index(text, END + END, 1)
    payload = F.expr("substring(block, octet_length(http) + 5)")
    revisit = F.col("type") == "revisit"
    responses = records.where(F.col("type").isin("response", "revisit")).withColumn("http", http).select(
        "id", "type",
        F.struct(
            _field(F.col("header"), "WARC-Target-URI").alias("url"),
            F.when(~revisit, payload).alias("payload"),
            F.when(revisit, _field(F.col("http"), "Content-Length").cast("bigint"))
            .otherwise(F.octet_length(payload)).alias("payload_bytes"),
            F.when(revisit, F.regexp_replace(_field(F.col("header"), "WARC-Payload-Digest"), "^sha1:", ""))
            .otherwise(base32_sha1(payload)).alias("payload_digest"),
        ).alias("response"),
    )

    def beside(kind: str) -> DataFrame:
        found = records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        return found.groupBy(F.col("concurrent_to").alias("id")).agg(
            F.min(F.struct(F.col("id").alias("record_id"), text.alias("block"))).alias(kind)
        )

    return responses.join(beside("request"), "id", "left").join(beside("metadata"), "id", "left")


def page_captures(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Archive every page as WARC, read the archives back and report what each capture holds."""
    path = f"{workspace or new_workspace(spark, 'captures')}/warc"
    write_captures(read_table(spark, folder, "pages"), path)
    captures = assemble_captures(read_records(spark, path))
    notes = F.col("metadata.block")
    return captures.select(
        _field(notes, "page").cast("bigint").alias("page_id"),
        F.col("response.payload_bytes").cast("bigint").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        _field(notes, "refers-to-page").cast("bigint").alias("refers_to"),
    )
