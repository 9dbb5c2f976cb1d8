"""Most similar documents against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from wordloom.operators import similar
from wordloom.plans.features import tfidf_features
from wordloom.plans.search import similar_documents


def expected(rows, k=5):
    """All cosines by key, and each key's best others."""
    keys, terms = sorted({r[0] for r in rows if r[2] > 0}), sorted({r[1] for r in rows})
    at, column = {key: i for i, key in enumerate(keys)}, {t: i for i, t in enumerate(terms)}
    table = np.zeros((len(keys), len(terms)))
    for key, term, weight in rows:
        if weight > 0:
            table[at[key], column[term]] = weight
    table /= np.sqrt((table**2).sum(axis=1, keepdims=True))
    cosines = np.round(table @ table.T, 10)
    best = {}
    for i, key in enumerate(keys):
        partners = [j for j in range(len(keys)) if j != i]
        best[key] = [(keys[j], cosines[i, j]) for j in sorted(partners, key=lambda j: (-cosines[i, j], j))[:k]]
    return best


def found(df, name):
    got = {}
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        got.setdefault(r[0], []).append((r[name], r.cosine))
        assert r["rank"] == len(got[r[0]])
    return got


def check(got, want):
    assert got.keys() == want.keys() and want
    for key, own in want.items():
        assert [p for p, _ in got[key]] == [p for p, _ in own]
        assert np.allclose([c for _, c in got[key]], [c for _, c in own], atol=1e-9)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_releases(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = expected([tuple(r) for r in tfidf_features(spark, folder).select("path", "term_index", "weight").collect()])
    got = found(similar_documents(spark, folder), "neighbour_path")
    check(got, want)


@pytest.mark.parametrize("first", [0, 30, 10**9])
def test_ties_copies_and_skipped_terms(spark, monkeypatch, first):
    monkeypatch.setattr(similar, "FIRST_PARTNERS", first)
    rng = np.random.default_rng(3)
    rows = [(f"d{i:02}", int(t), float(1 + t % 3)) for i in range(40) for t in {*rng.integers(0, 40, 6), *rng.integers(0, 4, 2)}]
    rows += [(f"copy{i}", t, w) for i in range(9) for key, t, w in rows if key == "d07"] + [("none", 1, 0.0), ("alone", 99, 1.0)]
    df = spark.createDataFrame(rows, "doc string, t int, x double")
    check(found(similar.most_similar(df, "doc", "t", "x", 3), "neighbour"), expected(rows, 3))


def test_many_blocks_and_few_stored_partners(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 7)
    monkeypatch.setattr(similar, "BLOCKS_AT_ONCE", 2)
    sizes = []
    checkpoint = type(spark.range(1)).checkpoint

    def counted(df, *args):
        kept = checkpoint(df, *args)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    rng = np.random.default_rng(4)
    # All documents share terms 0 and 1, so every pair has a cosine above 0.
    rows = [(f"d{i:03}", int(t), float(rng.integers(1, 9))) for i in range(120) for t in {0, 1, *rng.integers(2, 400, 12)}]
    df = spark.createDataFrame(rows, "doc string, t int, x double")
    check(found(similar.most_similar(df, "doc", "t", "x", 2), "neighbour"), expected(rows, 2))
    assert max(sizes) < 120 * 119 / 4


def test_nothing_to_compare(spark):
    df = spark.createDataFrame([("a", 1, 0.0)], "doc string, t int, x double")
    assert similar.most_similar(df, "doc", "t", "x").collect() == []
    one = df.union(spark.createDataFrame([("b", 1, 2.0)], df.schema))
    assert similar.most_similar(one, "doc", "t", "x").collect() == []
