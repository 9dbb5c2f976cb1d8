"""Each stream query equals its batch answer over the whole table."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from wordloom.plans import streams as Q
from wordloom.plans import words as W
from wordloom.sources.files import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return f"{data_root()}/{request.param}"


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_stream_word_count_equals_batch(spark, tables):
    got = {r.word: r["count"] for r in Q.stream_word_count(spark, tables).collect()}
    want = {r.word: r["count"] for r in W.word_count(spark, tables).collect()}
    assert got == want


def test_stream_posts_to_table_once_per_post(spark, tables):
    got = Q.stream_posts_to_table(spark, tables).collect()
    want = {r["post_id"]: r for r in _rows(tables, "sentiment_posts")}
    assert len(got) == len(want)
    for r in got:
        w = want[r.post_id]
        assert (r.user_handle, r.source, r.label, r.text) == (w["user_handle"], w["source"], w["label"], w["text"])
        assert r.posted_at == _utc(w["posted_at"]) and r.ingested_at == _utc(w["ingested_at"])


def test_stream_daily_label_counts_equal_batch(spark, tables):
    seen, want = set(), Counter()
    for r in _rows(tables, "sentiment_posts"):
        if r["post_id"] in seen:
            continue
        seen.add(r["post_id"])
        if r["label"] is None:
            continue
        day = _utc(r["posted_at"]).date()
        want[(day, "pos" if r["label"] == 1 else "neg")] += 1
    got = Q.stream_daily_label_counts(spark, tables).collect()
    days = {d for d, _ in want}
    assert {r.day for r in got} == days
    for r in got:
        assert (r.positives, r.negatives) == (want[(r.day, "pos")], want[(r.day, "neg")])
        assert r.total == r.positives + r.negatives


def test_stream_hourly_request_counts_equal_batch(spark, tables):
    seen, want = set(), Counter()
    for r in _rows(tables, "score_requests"):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        t = _utc(r["sent_at"]).replace(minute=0, second=0, microsecond=0)
        want[(t, r["channel"])] += 1
    got = {(r.hour_start, r.channel): r.requests for r in Q.stream_hourly_request_counts(spark, tables).collect()}
    assert got == dict(want)


def test_stream_score_requests_once_per_request(spark, tables):
    got = [r.request_id for r in Q.stream_score_requests(spark, tables).collect()]
    want = {r["request_id"] for r in _rows(tables, "score_requests") if r["text"] is not None}
    assert sorted(got) == sorted(want)
