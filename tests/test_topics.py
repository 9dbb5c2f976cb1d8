"""Themes without labels, and topics learnt from file names."""

from __future__ import annotations

import random

import pytest

from tests.brute import table
from wordloom.operators.topics import find_themes
from wordloom.plans.documents import release_fields
from wordloom.plans.topics import discover_topics, predict_release_topics


def test_known_themes_separate(spark):
    """Made-up documents of three themes; two more have terms of two themes or none."""
    rng = random.Random(3)
    themes = [[f"{name}{i}" for i in range(12)] for name in ("rail", "water", "bread")]
    rows = [(str(i), [rng.choice([*themes[i % 3], "common"]) for _ in range(60)]) for i in range(150)]
    rows += [("both", [*themes[0], *themes[1]] * 4), ("none", ["unseen"]), ("empty", [])]
    docs = spark.createDataFrame(rows, "name string, tokens array<string>").repartition(4, "name")
    found = find_themes(docs, "tokens", 3)
    words = {r.topic: {w[:4] for w in r["words"]} for r in found.words(8).collect()}
    assert sorted(map(tuple, words.values())) == [("brea",), ("rail",), ("wate",)]
    shares = {}
    for r in found.mixtures(docs, ["name"]).collect():
        shares.setdefault(r.name, {})[next(iter(words[r.topic]))] = r.share
    assert all(abs(sum(s.values()) - 1) < 1e-9 and len(s) == 3 for s in shares.values())
    assert all(shares[str(i)][themes[i % 3][0][:4]] > 0.9 for i in range(150))
    assert shares["both"]["rail"] > 0.3 and shares["both"]["wate"] > 0.3
    assert set(shares["none"].values()) == set(shares["empty"].values()) == {1 / 3}


def test_no_usable_terms(spark):
    with pytest.raises(ValueError):
        find_themes(spark.createDataFrame([("a", ["x"])], "name string, tokens array<string>"), "tokens", 2)


def test_release_mixtures(spark, tiny_dir):
    rows = discover_topics(spark, tiny_dir, k=4).collect()
    total = {}
    for r in rows:
        total[r.path] = total.get(r.path, 0) + r.share
        assert len(r["words"]) == 10
    assert total.keys() == {r["path"] for r in table(tiny_dir, "release_files")}
    assert all(abs(t - 1) < 1e-9 for t in total.values())


def test_late_releases_get_their_topics(spark, tmp_path):
    """Made-up releases: the words tell the topic, also of late files and of one without a name."""
    words = {"Transit": "rail fare commuter station", "Water": "pipe lead drinking river"}
    rows = []
    for i in range(40):
        topic = sorted(words)[i % 2]
        folder = "late/" if i % 5 == 0 else ""
        rows.append((f"file:/r/b/{folder}{10 + i % 18}Aug202005Smith{i}{topic}.txt", f"{words[topic]} the {i}".encode()))
    rows += [("file:/r/b/note.txt", b"rail fare"), ("file:/r/b/late/note.txt", b"rail fare"), ("file:/r/b/empty.txt", b"")]
    spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary").write.parquet(str(tmp_path / "release_files.parquet"))
    found = {r.path: r for r in predict_release_topics(spark, str(tmp_path)).collect()}
    assert found.keys() == {p for p, _ in rows if "/late/" in p or "Aug" not in p}
    assert all(r.predicted_topic in p for p, r in found.items() if "Aug" in p)
    assert found["file:/r/b/note.txt"][1:] == found["file:/r/b/late/note.txt"][1:] and found["file:/r/b/note.txt"].predicted_topic == "Transit"
    assert found["file:/r/b/empty.txt"].predicted_topic in words and 0.5 <= found["file:/r/b/empty.txt"].probability <= 1


def test_most_late_releases_are_right(spark, small_dir):
    folder = small_dir.replace("sf0.01", "sf0.1")  # the smaller tables have too few files to learn from
    named = {r.path: r.topic for r in release_fields(spark, folder).collect() if r.topic}
    found = predict_release_topics(spark, folder).collect()
    judged = [r for r in found if r.path in named]
    right = sum(r.predicted_topic == named[r.path] for r in judged)
    assert judged and right >= 0.6 * len(judged), (right, len(judged))
