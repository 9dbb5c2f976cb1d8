"""Weights, budgets and completeness of source mixes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from wordloom.llm import source_mixing
from wordloom.llm.source_mixing import mix_sources, temperature


def rows():
    """Made-up sources: one has most rows, one is null, one has no words."""
    sizes = {"big": 900, "mid": 120, "small": 60, None: 100, "": 80}
    out = [(s, "w " * (5 + k % 7)) for s, n in sizes.items() for k in range(n)]
    out += [("empty", ""), ("empty", None)]
    return [(i, s, t) for i, (s, t) in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), "doc_id long, source string, text string").selectExpr("*", "1 AS tokens", "'x' AS key", "2 AS block")


def shares(mix):
    tokens = Counter()
    for r in mix:
        tokens[r.source] += r.n_tokens
    total = sum(tokens.values())
    return {s: n / total for s, n in tokens.items()}


def test_every_document_stays_and_shares_meet_weights(docs, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_TOKENS", 300)
    mix = mix_sources(docs, max_repeats=2.5).collect()
    passes = defaultdict(list)
    for r in mix:
        passes[r.doc_id].append(r["pass"])
    assert set(passes) == {i for i, _, _ in rows()}
    assert all(sorted(p) == list(range(len(p))) and len(p) <= 3 for p in passes.values())
    weights = {r.source: r.weight for r in mix}
    assert math.isclose(sum(weights.values()), 1, rel_tol=1e-9)
    for source, share in shares(mix).items():
        assert abs(share - weights[source]) < 0.005


def test_budget_may_take_part_of_the_documents(docs):
    mix = mix_sources(docs, budget=2000, entropy=1.3).collect()
    weights = {r.source: r.weight for r in mix if r.weight}
    assert abs(-sum(w * math.log(w) for w in weights.values()) - 1.3) < 1e-6
    assert abs(sum(r.n_tokens for r in mix) - 2000) < 60


def test_temperature_limits(spark):
    df = spark.createDataFrame([(0.8,), (0.1,), (0.1,)], "share double")
    assert math.isclose((0.8 / 0.1) ** (1 - temperature(df, max_repeats=2)), 2, rel_tol=1e-6)
    assert temperature(df, max_repeats=100) == 0
    assert temperature(df, entropy=2) == 0
    with pytest.raises(ValueError):
        temperature(df)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
