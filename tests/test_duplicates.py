"""Frequent words, distinct estimates and duplicate groups against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests.brute import file_lines, java_trim, space_words, table
from wordloom.operators.sketches import frequent_items
from wordloom.plans import duplicates as DUP


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_heavy_hitters_within_bounds(spark, tables):
    c = Counter()
    for r in table(tables, "sentiment_posts"):
        if r["text"] is None:
            continue
        for line in re.split(r"\r\n|\r|\n", r["text"].lower()):
            c.update(w for w in space_words(line) if w != "")
    n = sum(c.values())
    got = {r.word: r.estimated_count for r in DUP.heavy_hitter_words(spark, tables).collect()}
    for w, cnt in c.items():
        if cnt >= 0.005 * n:
            assert w in got
    for w, est in got.items():
        assert c[w] >= 0.004 * n
        assert abs(est - c[w]) <= 0.001 * n


def test_frequent_items_small_counters_exact_bound(spark):
    # Made-up item stream: two frequent items and a long tail.
    items = ["a"] * 500 + ["b"] * 300 + [f"t{i}" for i in range(1200)]
    df = spark.createDataFrame([(x,) for x in items], "w string").repartition(4)
    got = {r.w: r.estimated_count for r in frequent_items(df, "w", 0.1, 0.02).collect()}
    n = len(items)
    assert set(got) == {"a", "b"}
    assert 500 <= got["a"] <= 500 + 0.02 * n and 300 <= got["b"] <= 300 + 0.02 * n


def test_frequent_items_of_nothing(spark):
    assert frequent_items(spark.createDataFrame([], "w string"), "w", 0.1, 0.02).count() == 0


def test_approx_distinct_words(spark, tables):
    per_file, allw = {}, set()
    for r in table(tables, "release_files"):
        ws = {w for line in file_lines(r["content"]) for w in space_words(line)}
        per_file[r["path"]] = len(ws)
        allw |= ws
    per_file[None] = len(allw)
    got = {r.path: r.distinct_words for r in DUP.approx_distinct_words(spark, tables).collect()}
    assert set(got) == set(per_file)
    within5 = 0
    for p, exact in per_file.items():
        if exact == 0:
            assert got[p] == 0
            within5 += 1
            continue
        err = abs(got[p] - exact) / exact
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(per_file)


def test_duplicate_documents(spark, tables):
    groups = defaultdict(list)
    for r in table(tables, "release_files"):
        text = java_trim(r["content"].decode("utf-8", "replace"))
        if text:
            groups[text].append(r["path"])
    want = {}
    for paths in groups.values():
        if len(paths) > 1:
            first = min(paths, key=lambda p: p.encode("utf-8"))
            for p in paths:
                want[p] = (first, len(paths))
    got = {r.path: (r.group_path, r.group_size) for r in DUP.duplicate_documents(spark, tables).collect()}
    assert got == want
