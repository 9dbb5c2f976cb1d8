"""The recurrent network: its gradients, its windows and what it learns."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from wordloom.llm.textwords import text_slices
from wordloom.llm.toxicity import ROWS, GatedNetwork, score_texts, train, window_logits, windows, word_inputs


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = GatedNetwork(3)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    inputs = rng.integers(0, 50, (4, 6, 3))
    inputs[0, 4:] = ROWS
    error, kept = rng.normal(size=4), {}
    net.logits(inputs, kept)
    found = net.gradients(inputs, kept, error)
    for name, value in net.p.items():
        at = tuple(rng.integers(0, min(s, 50)) for s in value.shape)
        before, results = value[at], []
        for step in (1e-3, -1e-3):
            value[at] = before + step
            results.append(float(net.logits(inputs) @ error))
        value[at] = before
        assert abs((results[0] - results[1]) / 2e-3 - found[name][at]) < 2e-3


def test_windows_cover_every_word():
    texts = ["", "a", "b " * 32, "c " * 33, "d " * 56, "e " * 57, "f " * 1000]
    ((_, _, words),) = text_slices(pa.record_batch({"text": texts}), "text")
    place, text = windows(words)
    assert set(place[place >= 0].tolist()) == set(range(len(words)))
    assert np.bincount(text, minlength=7).tolist() == [0, 1, 1, 2, 2, 3, 42]


def made_up(rng, toxic):
    """A made-up text; toxic ones hold a few forms of invented insults."""
    words = [rng.choice("lorem ipsum dolor sit amet consectetur elit sed do".split()) + rng.choice(["", "a", "us"]) for _ in range(rng.randrange(20, 300))]
    for _ in range(3 if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(["grumblax", "snorvik"]) + rng.choice("abcdefgh") * rng.randrange(3)
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(6)
    labels = [k % 2 for k in range(300)]
    net = train([made_up(rng, y) for y in labels], labels)
    rows = [(k, made_up(rng, k % 2)) for k in range(200)] + [(200, None), (201, ""), (202, "word " * 30000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS label")
    got = {r.doc_id: r.score for r in score_texts(df, net).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[k] >= 0.3) == (k % 2 == 1) for k in range(200)]) > 0.95
    assert got[200] == got[201] == 0


def test_no_rows(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), train([], [])).count() == 0
    assert len(window_logits(GatedNetwork(), np.zeros((0, 6), np.int32), np.zeros((0, 32), np.int64))) == 0
