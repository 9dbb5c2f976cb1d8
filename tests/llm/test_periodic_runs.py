"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tests.llm.brute_words import words
from wordloom.llm.periodic_runs import find_runs, periodic_runs, run_summaries


def brute(found: list) -> list[tuple[int, int, int]]:
    runs, n = {}, len(found)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and found[end] == found[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                runs.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def repetitive(rng: random.Random, most: int) -> list[str]:
    """A made-up text in which stretches repeat, with few different words."""
    found = []
    while len(found) < rng.randint(0, most):
        part = [rng.choice("abc") for _ in range(rng.randint(1, rng.choice([2, 7, 40])))]
        found += (part * rng.randint(1, 7))[: rng.randint(1, 200)]
    return found


def test_all_runs_of_repetitive_texts():
    rng = random.Random(5)
    texts = [repetitive(rng, most) for most in [3, 12, 40, 150, 600] for _ in range(80)]
    texts += [["a"] * 700, list("ab") * 300, ["x", *(["a"] * 6), "y"], []]
    code = {w: np.uint64(hash(w) % 2**64) for w in "abcxy"}
    bounds = np.cumsum([0, *map(len, texts)])
    got = find_runs(np.array([code[w] for t in texts for w in t], np.uint64), bounds)
    want = [(start + int(at), length, period) for t, at in zip(texts, bounds, strict=False) for start, length, period in brute(t)]
    assert [tuple(r) for r in got.tolist()] == want and len(want) > 500


def test_one_word_very_often_takes_linear_time():
    n = 1_000_000
    assert find_runs(np.ones(n, np.uint64), np.array([0, n])).tolist() == [[0, n, 1]]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(2)
    texts = [None, "", " \t\n", "a", "a b " * 4, "A a " * 3, "é é  é\n" * 6, "x " * 300_000, "no run in here"]
    texts += [" ".join(repetitive(rng, 300)) for _ in range(60)]
    return [(k, t) for k, t in enumerate(texts)] + [(None, "b b b b b b"), (4, texts[4])]


def test_rows_of_odd_texts(spark, odd_texts):
    table = spark.createDataFrame([(*r, [1], "de") for r in odd_texts], "doc_id long, text string, runs array<int>, period string")
    full, short = periodic_runs(table).collect(), run_summaries(table).collect()
    assert len(full) == len(short) == len(odd_texts)
    for (name, text), r, s in zip(odd_texts, full, short, strict=True):
        found = words(text)
        runs = brute(found) if len(found) < 10_000 else [(0, len(found), 1)]
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(found) if k not in again)
        assert (r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) == (name, len(found), runs, kept)
        top = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        best = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept)]
        assert tuple(s) == (name, len(runs), *best, *digests)


def test_no_rows(spark):
    assert run_summaries(spark.createDataFrame([], "doc_id long, text string")).collect() == []
