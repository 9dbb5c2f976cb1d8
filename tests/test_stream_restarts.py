"""Streams lose and repeat nothing over old files, crashes and new checkpoints."""

from __future__ import annotations

import os
import time

from wordloom.streaming import jobs

SCHEMA = jobs.POST_SCHEMA


def add_posts(spark, folder, ids, days_old=0):
    """Write made-up posts as one more file, modified some days ago."""
    rows = [(i, None, None, "someone", "web", i % 2, f"text {i}") for i in ids]
    part = f"{folder}/batch-{min(ids)}"
    spark.createDataFrame(rows, SCHEMA).selectExpr("post_id", "timestamp'2024-03-01' AS posted_at", "timestamp'2024-03-01' AS ingested_at", "user_handle", "source", "label", "text").coalesce(1).write.parquet(part)
    then = time.time() - days_old * 86400
    for name in os.listdir(part):
        os.utime(f"{part}/{name}", (then, then))


def ids(spark, table):
    return sorted(r.post_id for r in jobs.read_posts_table(spark, table).collect())


def forget_last_commit(checkpoint):
    """Leave the checkpoint as a crash between the sink's write and Spark's commit does."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.rename(f"{commits}/{last}", f"{checkpoint}/lost-commit")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.rename(f"{commits}/.{last}.crc", f"{checkpoint}/lost-commit-crc")


def test_posts_table(spark, tmp_path):
    folder, checkpoint, table = (str(tmp_path / n) for n in ("in", "checkpoint", "table"))
    add_posts(spark, folder, range(10))
    jobs.stream_posts_to_table(spark, folder, checkpoint, table)
    add_posts(spark, folder, range(5, 20), days_old=400)
    jobs.stream_posts_to_table(spark, folder, checkpoint, table)
    assert ids(spark, table) == list(range(20))
    forget_last_commit(checkpoint)
    jobs.stream_posts_to_table(spark, folder, checkpoint, table)
    assert ids(spark, table) == list(range(20))
    other = str(tmp_path / "other")
    add_posts(spark, other, range(100, 110))
    jobs.stream_posts_to_table(spark, other, str(tmp_path / "checkpoint2"), table)
    assert ids(spark, table) == [*range(20), *range(100, 110)]


def test_daily_counts(spark, tmp_path):
    folder, checkpoint, table = (str(tmp_path / n) for n in ("in", "checkpoint", "table"))
    total = lambda: [(r.positives, r.negatives, r.total) for r in jobs.read_daily_counts(spark, table).collect()]
    add_posts(spark, folder, range(10))
    jobs.stream_daily_label_counts(spark, folder, checkpoint, table)
    forget_last_commit(checkpoint)
    add_posts(spark, folder, range(10, 16), days_old=400)
    jobs.stream_daily_label_counts(spark, folder, checkpoint, table)
    assert total() == [(8, 8, 16)]
    jobs.stream_daily_label_counts(spark, folder, str(tmp_path / "checkpoint2"), table)
    assert total() == [(16, 16, 32)]
