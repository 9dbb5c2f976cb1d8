"""Versioned folders: replays are skipped, saves never delete, newest wins."""

from __future__ import annotations

import os
from wordloom.runtime import committed_versions, latest_committed, new_version_path, write_version
from wordloom.streaming import sinks


def test_write_version_keeps_old_versions(spark, tmp_path):
    root = str(tmp_path / "t")
    a = write_version(spark.createDataFrame([(1,)], "x int"), root)
    b = write_version(spark.createDataFrame([(2,)], "x int"), root)
    assert os.path.isdir(a.replace("file:", "")) and os.path.isdir(b.replace("file:", ""))
    assert [n for n, _ in committed_versions(spark, root)] == [1, 2]
    assert spark.read.parquet(latest_committed(spark, root)).first().x == 2


def test_uncommitted_version_is_ignored(spark, tmp_path):
    root = str(tmp_path / "t")
    write_version(spark.createDataFrame([(1,)], "x int"), root)
    crashed = new_version_path(spark, root)
    spark.createDataFrame([(9,)], "x int").write.parquet(crashed)  # no commit marker
    assert spark.read.parquet(latest_committed(spark, root)).first().x == 1


def test_replayed_batches_are_skipped(spark, tmp_path):
    root = str(tmp_path / "counts")
    one = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long")
    sinks.add_into(one, root, 0, ["word"], ["count"])
    sinks.add_into(one, root, 1, ["word"], ["count"])
    sinks.add_into(one, root, 1, ["word"], ["count"])  # replay of batch 1
    got = {r.word: r["count"] for r in sinks.read_totals(spark, root, "word string, count long").collect()}
    assert got == {"a": 2, "b": 4}
