"""Language identification: sums over listed segmentations, and held-out accuracy."""

from __future__ import annotations

import base64
import itertools
import os

import numpy as np
import pytest

from wordloom.llm.language_id import LONGEST, Vocabulary, document_languages, expected_pieces, identify, letter_pieces, train, vocabulary_file, word_log_odds

PIECES = sorted([b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba"])


def segmentations(word: bytes):
    """Every way to cut ``word`` into pieces."""
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        edges = [0, *(k + 1 for k, cut in enumerate(cuts) if cut), len(word)]
        parts = [word[a:b] for a, b in itertools.pairwise(edges)]
        if all(p in PIECES for p in parts):
            yield parts


def test_words_sum_over_all_segmentations():
    odds = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    words, counts = [b" abab", b" a", b" bbaba", b" abababa"], np.array([3, 1, 5, 2])
    got = word_log_odds(Vocabulary(PIECES), odds, words)
    pieces = np.zeros(len(PIECES))
    for row, word, n in zip(got, words, counts, strict=True):
        ways = [(parts, np.prod([odds[PIECES.index(p)] for p in parts], axis=0)) for parts in segmentations(word)]
        total = sum(odd for _, odd in ways)
        assert np.allclose(row, np.log(total))
        for parts, odd in ways:
            for p in parts:
                pieces[PIECES.index(p)] += n * odd[0] / total[0]
    assert np.allclose(expected_pieces(Vocabulary(PIECES), odds[:, 0], words, counts), pieces)


def test_long_words_keep_a_probability():
    pieces = letter_pieces(vocabulary_file())
    odds = np.full((len(pieces), 1), 1e-3 / len(pieces))
    assert np.isfinite(word_log_odds(Vocabulary(pieces), odds, [b" " + b"\xff" * LONGEST])).all()


def test_vocabulary_files_give_letter_pieces(tmp_path):
    path = tmp_path / "pieces"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % k for k, p in enumerate([b"a", b" the", b"The", b"4", b" ", b"ab,"])))
    assert letter_pieces(str(path)) == [b" ", b" the", b"a"]


def test_held_out_documents(spark, small_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    found = document_languages(spark, small_dir).collect()
    assert len(found) == len(truth)
    judged = [r for r in found if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert len(judged) > 200 and sum(truth[r.doc_id] == r.lang_pred for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in found)


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [("en", "the cat and the dog and the bird"), ("de", "der Hund und die Katze und der Vogel"), ("de", "der Baum"), ("fr", None), (None, "le chat")]
    return train(spark.createDataFrame(rows, "lang string, text string"), vocabulary_file())


def test_odd_texts(spark, two_languages):
    assert two_languages.languages == ["de", "en"]
    texts = ["the bird and THE tree", "UND DIE", None, "", " \n", "12 + 30 -- 4!", "é", "the " * 200_000, "x" * 100_000, "the", "the"]
    rows = [(k if k != 1 else None, t, "de", 0.5) for k, t in enumerate(texts)]
    found = identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double"), two_languages).collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    assert [r.lang_pred for r in found[:6]] == ["en", "de", "und", "und", "und", "und"]
    assert found[6].lang_pred != "und" and [found[k].lang_pred for k in (7, 9, 10)] == ["en"] * 3
    assert found[7].score == 1 and all(r.score == 0 for r in found if r.lang_pred == "und")


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, None, "the")], "doc_id long, lang string, text string")
    model = train(docs, vocabulary_file())
    assert [tuple(r) for r in identify(docs, model).collect()] == [(1, "und", 0.0)]
    assert identify(docs.limit(0), model).collect() == []
