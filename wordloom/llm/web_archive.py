"""A content-addressed WARC archive: each payload is stored once, headers apart.

``payloads`` holds the distinct payload bytes under their SHA-256 digest and
``headers`` the exact header block of every record.  Joining both on the digest
gives back the original records, and reading checks every payload's digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.runtime import scratch_path
from wordloom.sources import read_table

MIN_SHARED_BYTES = 100
"""Shorter payloads are never replaced by a reference to an equal one."""

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where ``value`` is null; line breaks are percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    The payload is the html in UTF-8, nothing if null.  Of equal payloads of at
    least ``MIN_SHARED_BYTES`` bytes, the one with the smallest ``page_id`` is a
    response record and the others are revisit records that refer to it.  Rows
    that repeat a ``page_id`` with the same html repeat its record.  A null ``page_id``
    stays null; its record is a response, and none refers to it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    made = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    made.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{folder}/payloads")

    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    records = made.select("page_id", "url", "digest", F.octet_length("payload").alias("length"))
    first = records.where(F.col("length") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    records = records.join(first, "digest", "left")
    revisit = F.col("first_id") != F.col("page_id")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        _line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "first_id"))),
        _line("WARC-Profile", F.when(revisit, PROFILE)),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("length"))),
        F.lit("\r\n"),
    )
    records.select("digest", header.alias("header")).write.option("compression", "zstd").parquet(f"{folder}/headers")


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, with their full payloads.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes``, ``header``, ``payload``.  A payload
    that doesn't have its digest fails the job.
    """
    digest = F.sha2("payload", 256)
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads").select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(digest == F.col("digest"), digest).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload_digest"),
    )
    headers = spark.read.schema("digest string, header string").parquet(f"{folder}/headers")
    return headers.join(payloads, "digest").select(
        _field("WARC-Record-ID", "<urn:page:(-?\\d+)>").cast("long").alias("page_id"),
        _field("WARC-Target-URI", "([^\r]*)").alias("url"),
        _field("WARC-Type", "(\\w+)").alias("record_type"),
        _field("WARC-Refers-To", "<urn:page:(-?\\d+)>").cast("long").alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        "header",
        "payload",
    )


def record_bytes() -> Column:
    """The bytes of one WARC record, for rows of :func:`read_archive`."""
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report every page's record."""
    folder = scratch_path(spark, "web-archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
