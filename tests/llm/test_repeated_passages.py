"""Passage removal against a plain search of all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tests.llm.brute_words import words
from wordloom.llm.repeated_passages import candidate_windows, cut_words, remove_repeated_passages
from wordloom.llm.textwords import sequence_hashes, text_slices


def expected(rows, length):
    first = {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        w = words(t)
        for k in range(len(w) - length + 1):
            first.setdefault(tuple(w[k : k + length]), i)
    out = {}
    for i, t in rows:
        w = words(t)
        gone = {j for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < i for j in range(k, k + length)}
        out[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    return out


def made_up_rows():
    """Made-up texts with shared passages, runs of one word and repeated pairs."""
    rng = random.Random(11)
    passages = [[rng.choice("ab") for _ in range(30)], ["x"] * 40, ["a", "b"] * 20, [f"w{rng.randrange(9)}" for _ in range(25)]]
    passages += [[f"u{rng.randrange(500)}" for _ in range(rng.randrange(11, 60))] for _ in range(5)]
    texts = [None, "", "  \n", "one", "x " * 13, "x " * 12, "y" * 3000]
    for _ in range(90):
        text = []
        for _ in range(rng.randrange(1, 5)):
            text += [f"v{rng.randrange(2000)}" for _ in range(rng.randrange(9))]
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            text += p[a : a + rng.randrange(8, 40)]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(text))
    rng.shuffle(texts)
    return [(i * 3 - 40, t) for i, t in enumerate(texts)]


def test_equals_search_of_all_windows(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'k' AS starts", "1 AS part").repartition(5)
    got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in remove_repeated_passages(df).collect()}
    assert got == expected(rows, 13)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_symbols_never_hide_a_repeated_window():
    rng = random.Random(2)
    for _ in range(300):
        letters = "abcdefgh"[: rng.randrange(1, 8)]
        shared = [rng.choice(letters) for _ in range(13)]
        texts = [" ".join([*rng.choices(letters, k=rng.randrange(9)), *shared, *rng.choices(letters, k=rng.randrange(9))]) for _ in range(2)]
        known, found = [], []
        for text in texts:
            ((_, _, w),) = text_slices(pa.record_batch({"text": [text]}), "text")

            def keep(names):
                known.append(set(names.tolist()))
                return np.ones(len(names), bool)

            candidate_windows(w, 13, keep)
        for text in texts:
            ((_, _, w),) = text_slices(pa.record_batch({"text": [text]}), "text")
            at = candidate_windows(w, 13, lambda names: np.isin(names, list(known[0] & known[1])))
            found.append(set(sequence_hashes(w.hashes(), 13)[at].tolist()))
        ((_, _, w),) = text_slices(pa.record_batch({"text": [" ".join(shared)]}), "text")
        assert sequence_hashes(w.hashes(), 13)[0] in found[0] & found[1]


def test_kept_text_may_keep_its_white_space(spark):
    rows = made_up_rows()
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), white_space=True)
    want, whole = expected(rows, 13), dict(rows)
    for r in found.collect():
        assert " ".join(words(r.kept_text)) == want[r.doc_id][0]
        assert r.n_removed or r.kept_text == (whole[r.doc_id] or "")
    cut = cut_words(b" a  b\nc\td ", np.array([True, False, True, False]))
    assert cut == b" a  c\t"
