"""Quality counts against plain Python, and verdicts on plain cases."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_words import words
from wordloom.llm.text_quality import jensen_shannon, judge_quality


def counts(text):
    w = words(text)
    windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
    often = Counter(windows)
    covered = {j for k, x in enumerate(windows) if often[x] > 1 for j in range(k, k + 8)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def made_up_rows():
    """Made-up prose, some of it repeated, full of symbols or blank."""
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["the", "of", "and", "to", "house", "River", "green,", "walks.", "in", "a"]) for _ in range(n))
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 30, "é 漢字😀 <b> #1\n \n\x0b\nl\nl\nl ", "z" * 9000]
    texts += [prose(rng.randrange(5, 300)) for _ in range(60)]
    texts += [prose(30) + "\n" + (prose(9) + "\n") * 3 + prose(40), prose(12) * 2 + " " + prose(100)]
    texts.append(" ".join(w + "&&&" for w in prose(100).split()))
    return [(i, t, [None, "en", "en", "en", "xx"][i % 5] if i < 60 else "en") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def judged(spark):
    df = spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string").selectExpr("*", "1 AS words", "'q' AS windows", "0 AS n_words")
    return {r.doc_id: r for r in judge_quality(df).collect()}


def test_counts_equal_plain_python(judged):
    assert len(judged) == len(made_up_rows())
    for i, text, _ in made_up_rows():
        r = judged[i]
        n, *rest = counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest)
        assert r.base_failed == (n < 20 or 100 * rest[-1] > 30 * n)
        assert not (r.base_failed and r.kept)


def test_only_text_unlike_its_language_fails(judged):
    *plain, symbols = [r for _, r in sorted(judged.items())]
    assert not symbols.base_failed and not symbols.kept
    assert all(r.kept for r in plain if not r.base_failed)


def test_distance(spark):
    p, q = np.array([0.5, 0.5, 0]), np.array([0.1, 0.2, 0.7])
    m = (p + q) / 2
    want = math.sqrt(sum(x * math.log2(x / y) for a in (p, q) for x, y in zip(a, m, strict=True) if x) / 2)
    lists = [F.array(*map(F.lit, a.tolist())) for a in (p, q)]
    got = spark.range(1).select(jensen_shannon(*lists), jensen_shannon(lists[0], lists[0])).first()
    assert got[0] == pytest.approx(want) and got[1] == pytest.approx(0, abs=1e-7)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
