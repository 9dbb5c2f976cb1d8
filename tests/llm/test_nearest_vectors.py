"""Neighbours found through posting lists against comparing all vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from wordloom.llm import nearest_vectors
from wordloom.llm.nearest_vectors import nearest


def brute(ids, vectors, queries, k=5):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = (unit * unit[ids.index(q)]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = [(ids[i], score[i]) for i in order]
    return out


def grouped(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_recall_on_the_embeddings(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = table.select("vec_id", "embedding").collect()
    want = brute([r.vec_id for r in rows], np.array([r.embedding for r in rows], np.float64), [r.vec_id for r in rows if r.vec_id % 50 == 0])
    got = grouped(nearest(table.where("vec_id % 50 = 0"), table))
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


@pytest.fixture()
def odd():
    """Made-up vectors: many copies of one, and unusable ones."""
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(300)] + [(i, rng.normal(size=3).tolist()) for i in range(300, 700)]
    return rows, [(900, None), (950, [0.0, 0.0, 0.0]), (1000, [1.0, None, 2.0]), (1050, [float("nan"), 1.0, 1.0]), (1100, [float("inf"), 1.0, 1.0]), (1150, [])]


def test_copies_and_unusable_vectors(spark, odd, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LIST_SIZE", 64)
    rows, unusable = odd
    df = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>").selectExpr("*", "1 AS list", "2 AS shard", "3 AS rank")
    got = grouped(nearest(df.where("vec_id % 50 = 0"), df))
    want = brute([i for i, _ in rows], np.array([v for _, v in rows]), [i for i, _ in rows if i % 50 == 0])
    assert got.keys() == want.keys()
    for q in range(0, 300, 50):
        assert [v for v, _ in got[q]] == [v for v, _ in want[q]]


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert nearest(spark.createDataFrame([], kind), spark.createDataFrame([], kind)).count() == 0
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], kind)
    assert [v for v, _ in grouped(nearest(df.where("vec_id = 0"), df))[0]] == [2, 1]


def test_rows_without_id_and_other_lengths(spark):
    """Made-up vectors: the two odd ones take no part, wherever they are read."""
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    odd = [(None, rows[0][1]), (70, [1.0, 2.0]), (71, [1.0] * 9), rows[7]]
    df = spark.createDataFrame(odd + rows, "vec_id long, embedding array<double>").repartition(7)
    want = brute(list(range(60)), np.array([v for _, v in rows]), range(0, 60, 10))
    got = grouped(nearest(df.where("vec_id % 10 = 0"), df))
    assert {q: [v for v, _ in found] for q, found in got.items()} == {q: [v for v, _ in found] for q, found in want.items()}


def groups(count: int, size: int, width: int = 48) -> np.ndarray:
    """Made-up vectors in well separated groups."""
    rng = np.random.default_rng(count)
    return np.repeat(rng.normal(size=(count, width)), size, axis=0) + 0.25 * rng.normal(size=(count * size, width))


def test_recall_where_most_lists_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "PER_LIST", 60)
    vectors = groups(120, 50)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = nearest_vectors.CentroidGraph(unit, 100)
    searched, _ = nearest_vectors.lists_to_search(graph, unit[::50], np.full(100, 60), 5)
    assert len(searched) < 0.2 * 100 * 120
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = grouped(nearest(df.where("vec_id % 50 = 0"), df))
    want = brute(list(range(6000)), vectors, range(0, 6000, 50))
    assert all(len(found) == 5 for found in got.values()) and got.keys() == want.keys()
    assert sum(len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want) >= 0.95 * 5 * len(want)


def test_small_lists_send_a_query_further():
    """A query equal to the centre of a list of two vectors also searches the next lists."""
    unit = groups(40, 20)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    graph = nearest_vectors.CentroidGraph(unit, 40)
    sizes = np.where(np.arange(40) % 2, 2, 30)
    rows, lists = nearest_vectors.lists_to_search(graph, graph.centroids.astype(float), sizes, 5)
    assert (np.bincount(rows, weights=sizes[lists]) >= 12).all()
