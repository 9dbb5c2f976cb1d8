"""Records read back from the archive, parsed by a small independent reader."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pytest

from wordloom.llm import web_archive

LONG, TIE = "<p>é " + "x" * 100, "y" * 100
ROWS = [(5, "http://a/1", LONG), (3, "http://a/2?x=\r\nWARC-Type: fake", LONG), (9, None, LONG), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "u", TIE), (8, "u", TIE), (10, "u", "y" * 99), (11, "u", "y" * 99)]


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive") / "a")
    df = spark.createDataFrame(ROWS, "page_id long, url string, html string").selectExpr("*", "'?' AS digest", "0 AS length")
    web_archive.write_archive(df, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({h or "" for _, _, h in ROWS})
    return {r.page_id: r for r in web_archive.read_archive(spark, folder).withColumn("record", web_archive.record_bytes()).collect()}


def test_records(records):
    assert len(records) == len(ROWS)
    for page, _, html in ROWS:
        raw = (html or "").encode()
        first = min(p for p, _, h in ROWS if (h or "") == (html or ""))
        r = records[page]
        again = len(raw) >= 100 and first != page
        assert (r.record_type, r.refers_to) == (("revisit", first) if again else ("response", None))
        assert (bytes(r.payload), r.payload_bytes, r.payload_digest) == (raw, len(raw), hashlib.sha256(raw).hexdigest())


def test_bytes_parse_as_warc(records):
    for r in records.values():
        head, rest = bytes(r.record).split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        size = int(fields["Content-Length"])
        assert rest == (b"" if r.record_type == "revisit" else bytes(r.payload))[:size] + b"\r\n\r\n"


def test_null_ids_and_repeated_rows(spark, tmp_path):
    rows = [(None, "u", LONG), (2, "u", LONG), (2, "u", LONG), (3, "u", LONG), (None, "u", TIE), (None, "v", TIE)]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    got = [(r.page_id, r.record_type, r.refers_to, len(r.payload.decode())) for r in web_archive.read_archive(spark, f"{tmp_path}/a").collect()]
    want = [(None, "response", None, len(LONG)), (2, "response", None, len(LONG)), (2, "response", None, len(LONG)), (3, "revisit", 2, len(LONG))]
    assert sorted(got, key=str) == sorted(want + [(None, "response", None, 100)] * 2, key=str)


def test_dates_are_in_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        web_archive.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), f"{tmp_path}/a")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    header = web_archive.read_archive(spark, f"{tmp_path}/a").first().header
    written = dt.datetime.fromisoformat(re.search("WARC-Date: (.*)Z", header)[1])
    assert abs(written - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(minutes=10)


def test_empty_table(spark, tmp_path):
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert web_archive.read_archive(spark, f"{tmp_path}/a").count() == 0
