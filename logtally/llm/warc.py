"""Web archives (WARC) of pages, in which repeated payloads are stored once.

Headers are shuffled by payload digest to find the original of each repeated
payload. The original is written as a response record; every repetition becomes
a revisit record with a fresh header and no payload. Archives are written and
read by Spark's text source, so they can lie wherever Spark can write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Payloads of fewer bytes are stored each time; a header would save little.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column | str) -> Column:
    """A header line, or nothing for a null value. Line breaks within the value are percent-encoded."""
    value = F.lit(value) if isinstance(value, str) else F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``digest, original_id`` of every payload of at least ``min_bytes`` bytes that comes more than once.

    The original is the record with the largest ``page_id``.
    """
    groups = headers.where(F.col("payload_bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("original_id"), F.count("*").alias("records"))
    return groups.where("records > 1 AND original_id IS NOT NULL").drop("records")


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> str:
    """Write a record for each row of ``page_id, url, html`` into gzip WARC files under ``path``, a new folder.

    A null html is an empty payload, a null url leaves out the target URI, and
    rows that repeat the original's own ``page_id`` are responses too. Returns the
    id that opens each record, which :func:`read_archives` needs.
    """
    archive_id = uuid.uuid4().hex
    html = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("payload_bytes"), F.sha1(html.cast("binary")).alias("digest"))
    records = records.join(resolve_revisits(records.select("page_id", "payload_bytes", "digest"), min_bytes), "digest", "left")
    revisit = F.col("original_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(END * 2))
    head = [F.lit(f"WARC/1.1{END}Archive-ID: {archive_id}{END}")]
    common = [
        _header("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("Page-ID", F.col("page_id")),
    ]
    pointer = [_header("WARC-Type", "revisit"), *common, _header("WARC-Profile", REVISIT_PROFILE), _header("WARC-Refers-To", _record_id(F.col("original_id"))), _header("Refers-To-Page-ID", F.col("original_id")), _header("Content-Length", "0")]
    full = [_header("WARC-Type", "response"), *common, _header("Content-Type", "application/http;msgtype=response"), _header("Content-Length", F.octet_length(http) + F.col("payload_bytes")), F.lit(END), http, F.col("html")]
    record = F.when(revisit, F.concat(*head, *pointer, F.lit(END))).otherwise(F.concat(*head, *full))
    records.select(record.alias("value")).write.option("lineSep", END * 2).option("compression", "gzip").text(path)
    return archive_id


def read_archives(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The records of archives that :func:`write_archives` wrote.

    Returns ``page_id, url, record_type, digest, refers_to, payload``; a revisit has
    a null payload. Records are split at their first header with the archive's
    own id, which no payload can hold by chance.
    """
    pieces = spark.read.option("lineSep", f"WARC/1.1{END}Archive-ID: {archive_id}{END}").text(path).where("value != ''")
    parts = pieces.select(F.split("value", END * 2, 3).alias("part"))
    field = lambda name: F.nullif(F.regexp_extract(F.col("part")[0], rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))
    response = field("WARC-Type") == "response"
    return parts.select(
        field("Page-ID").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        F.replace(field("WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")).alias("digest"),
        field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.when(response, F.regexp_replace(F.col("part")[2], r"\r\n\r\n\z", "")).alias("payload"),
    )
