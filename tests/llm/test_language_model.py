"""Counts and base scores against plain Python, and the model on held-out texts."""

from __future__ import annotations

import os
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_words import words
from wordloom.llm import language_model
from wordloom.llm.language_model import score_documents


def test_base_scores_and_held_out_texts(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("doc_id", "text").dropDuplicates(["doc_id"])
    table = table.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "zzz " * 40000)], "doc_id long, text string"))
    rows = [(r.doc_id, [*words(r.text, fold=True), "\n"]) for r in table.collect()]
    got = {r.doc_id: r for r in score_documents(table.selectExpr("*", "1 AS part", "'x' AS n_known"), F.col("doc_id") % 3 != 0).collect()}
    count = Counter(t for i, ts in rows if i % 3 for t in ts)
    n, v = sum(count.values()), len(count)
    assert len(got) == len(rows)
    for i, ts in rows:
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.trains) == (len(ts), sum(count[t] > 0 for t in ts), n, i % 3 != 0)
        assert r.base_score == pytest.approx(sum(log10((count[t] + 1) / (n + v + 1)) for t in ts), rel=1e-9)
    held = [got[i] for i, _ in rows if i % 3 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.9
    assert all(r.score < 0 for r in held)


def test_steps_learn_what_follows():
    rng = np.random.default_rng(0)
    name = rng.integers(1, 6, 20000).astype(np.uint64)
    kind = np.append(0, name[:-1]).astype(np.int64)  # the class is the last word's number
    rows = language_model.features(name, np.zeros(len(name), np.int64))
    weights = np.zeros((language_model.FEATURE_ROWS, language_model.CLASSES), np.float32)
    for _ in range(30):
        language_model.step(weights, rows, kind)
    odds = language_model.class_odds(weights, rows)
    assert np.allclose(np.exp(odds).sum(axis=1), 1, atol=1e-4)
    assert (odds.argmax(axis=1) == kind)[1:].all()


def test_a_step_moves_each_feature_by_its_mean_error():
    rng = np.random.default_rng(1)
    for scale in (1, 200):  # the larger weights have exponentials beyond single precision
        weights = (rng.normal(size=(500, language_model.CLASSES)) * scale).astype(np.float32)
        # Some features occur once, some often, and one with every token.
        rows = np.stack([np.zeros(300, np.int64), rng.integers(1, 20, 300), rng.integers(20, 500, 300)])
        kind = rng.integers(0, language_model.CLASSES, 300)
        total = weights.astype(float)[rows].sum(axis=0)
        share = np.exp(total - total.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        chosen = language_model.chosen_odds(weights, rows, kind)
        assert np.allclose(chosen, language_model.class_odds(weights, rows)[np.arange(300), kind], atol=1e-3)
        assert np.allclose(np.exp(chosen), share[np.arange(300), kind], atol=1e-3)
        expected = weights.astype(float)
        for row in rows:
            for feature in set(row.tolist()):
                own = row == feature
                error = np.eye(language_model.CLASSES)[kind[own]] - share[own]
                expected[feature] += 2 * error.sum(axis=0) / (own.sum() + 20)
        language_model.step(weights, rows, kind)
        assert np.allclose(weights, expected, atol=1e-3)


def test_context_changes_the_odds_of_two_words_of_one_class(spark):
    # Made-up texts: each of two words with the same last letters follows only one other word.
    # All texts end alike, so that the odds of an end don't differ.
    rows = [(i, "red boating or so blue coating or so " * 5000) for i in range(50)]
    rows += [(100 + i, f"{x} or so") for i, x in enumerate(("red boating", "red coating", "blue boating", "blue coating"))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_documents(table, F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] + 0.3 and score[103] > score[102] + 0.3


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
