"""Word and file jobs against plain-Python brute force on the real tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.brute import file_lines, java_trim, space_words, table
from wordloom.plans import documents as D
from wordloom.plans import words as W


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _expected_counts(folder, lower=False):
    c = Counter()
    for r in table(folder, "release_files"):
        for line in file_lines(r["content"]):
            for w in space_words(line.lower() if lower else line):
                c[w] += 1
    return c


def test_word_count_matches_brute_force(spark, tables):
    rows = W.word_count(spark, tables).collect()
    assert dict((r.word, r["count"]) for r in rows) == _expected_counts(tables)
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts)


def test_word_count_lowercase(spark, tables):
    df = W.word_count_lowercase(spark, tables)
    assert df.columns == ["count", "word"]
    rows = df.collect()
    assert dict((r.word, r["count"]) for r in rows) == _expected_counts(tables, lower=True)


def test_sorted_word_counts_total_order(spark, tables):
    rows = W.sorted_word_counts(spark, tables).collect()
    expected = sorted(_expected_counts(tables).items(), key=lambda kv: (kv[1], kv[0].encode("utf-8")))
    assert [(r["rank"], r.word, r["count"]) for r in rows] == [
        (i + 1, w, c) for i, (w, c) in enumerate(expected)
    ]


def test_top_words(spark, tables):
    rows = W.top_words(spark, tables).collect()
    c = _expected_counts(tables, lower=True)
    c.pop("", None)
    expected = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    assert [(r["rank"], r.word, r["count"]) for r in rows] == [
        (i + 1, w, n) for i, (w, n) in enumerate(expected)
    ]


def test_explode_words_and_lines(spark, tables):
    got = {(r.path, r.line_no, r.position): r.word for r in W.explode_words(spark, tables).collect()}
    lines = {(r.path, r.line_no): r.value for r in D.read_release_lines(spark, tables).collect()}
    want_w, want_l = {}, {}
    for r in table(tables, "release_files"):
        for i, line in enumerate(file_lines(r["content"]), start=1):
            want_l[(r["path"], i)] = line
            for j, w in enumerate(space_words(line)):
                want_w[(r["path"], i, j)] = w
    assert got == want_w
    assert lines == want_l


def test_words_per_file_and_stats(spark, tables):
    per_file = {r.path: r for r in W.words_per_file(spark, tables).collect()}
    stats = {r.path: r for r in D.document_stats(spark, tables).collect()}
    for r in table(tables, "release_files"):
        content = r["content"]
        ls = file_lines(content)
        words = [w for line in ls for w in space_words(line)]
        p = per_file[r["path"]]
        assert (p.lines, p.words, p.empty_words) == (len(ls), len(words), words.count(""))
        s = stats[r["path"]]
        try:
            content.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert s.n_bytes == len(content) and s.n_lines == len(ls) and s.n_words == len(words)
        assert s.has_non_ascii == any(b > 127 for b in content)
        assert s.has_invalid_utf8 == (not valid)
        assert s.is_blank == all(b <= 0x20 for b in content)
        assert s.has_crlf == (b"\r\n" in content)


def test_trim_and_basename(spark, tables):
    trimmed = {r.path: r.trimmed for r in D.trim_text(spark, tables).collect()}
    names = {r.path: r.filename for r in D.file_basename(spark, tables).collect()}
    for r in table(tables, "release_files"):
        assert trimmed[r["path"]] == java_trim(r["content"].decode("utf-8", "replace"))
        assert names[r["path"]] == r["path"].rsplit("/", 1)[-1]


def test_word_count_by_topic_law(spark, tables):
    by_topic = W.word_count_by_topic(spark, tables)
    summed = Counter()
    for r in by_topic.collect():
        summed[r.word] += r["count"]
    want = _expected_counts(tables, lower=True)
    want.pop("", None)
    assert summed == want


def test_abstract_word_count(spark, tables):
    c = Counter()
    import re

    for r in table(tables, "publications"):
        if r["Abstract"] is None:
            continue
        for line in re.split(r"\r\n|\r|\n", r["Abstract"]):
            c.update(space_words(line))
    got = {r.word: r["count"] for r in W.abstract_word_count(spark, tables).collect()}
    assert got == c


def test_sample_sentences_word_count(spark):
    rows = W.count_folder_words(spark).collect()
    d = {r.word: r["count"] for r in rows}
    assert d["the"] == 6 and d["The"] == 2 and d["boats"] == 1


def test_top_k_of_many_rows(spark):
    from pyspark.sql import functions as F

    from wordloom.operators.ranking import top_k

    rows = [(f"w{i % 1700}", i % 37) for i in range(5000)]
    df = spark.createDataFrame(rows, "word string, n int").groupBy("word").agg(F.sum("n").alias("count"))
    order = [F.col("count").desc(), F.col("word").asc()]
    k = 1200
    got = [(r["rank"], r.word) for r in top_k(df, k, order).orderBy("rank").collect()]
    want = sorted(((r["count"], r.word) for r in df.collect()), key=lambda t: (-t[0], t[1]))[:k]
    assert got == [(i + 1, w) for i, (_, w) in enumerate(want)]


MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
NAME = __import__("re").compile(
    rf"(\d{{2}})({MONTHS})(\d{{4}})(\d{{2}})([A-Z][A-Za-z]*)(\d+)([A-Z][A-Za-z]*)\.txt"
)


def _topic(path):
    import datetime as dt

    m = NAME.fullmatch(path.rsplit("/", 1)[-1])
    if not m:
        return None
    try:
        dt.datetime.strptime(m.group(1) + m.group(2) + m.group(3), "%d%b%Y")
    except ValueError:
        return None
    return m.group(7)


def test_word_count_by_topic_exact(spark, tables):
    want = Counter()
    for r in table(tables, "release_files"):
        t = _topic(r["path"])
        for line in file_lines(r["content"]):
            for w in space_words(line.lower()):
                if w != "":
                    want[(t, w)] += 1
    got = {(r.topic, r.word): r["count"] for r in W.word_count_by_topic(spark, tables).collect()}
    assert got == dict(want)


def test_ingest_release_files(spark, tables):
    got = {r.path: r for r in D.ingest_release_files(spark, tables).collect()}
    rows = table(tables, "release_files")
    assert len(got) == len(rows)
    for r in rows:
        g = got[r["path"]]
        content = r["content"]
        try:
            content.decode("utf-8")
            bad = False
        except UnicodeDecodeError:
            bad = True
        assert g.filename == r["path"].rsplit("/", 1)[-1]
        assert g.filetext == java_trim(content.decode("utf-8", "replace"))
        assert g.n_bytes == len(content) and g.had_invalid_utf8 == bad
