"""Ranked search and phrases against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.brute import java_trim, table, tokens
from wordloom.operators.features import english_stop_words
from wordloom.operators.search import search
from wordloom.plans.search import SEARCHES, frequent_phrases, search_releases, summarise_releases


def ranked(docs: dict[str, list[str]], terms: list[str], k: int = 10) -> list[tuple[float, str]]:
    mean = sum(map(len, docs.values())) / len(docs)
    found = []
    for path, words in docs.items():
        score = 0.0
        for term in sorted(set(terms)):
            tf, df = words.count(term), sum(term in w for w in docs.values())
            if tf:
                score += math.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len(words) / mean)
        if set(terms) & set(words):
            found.append((-round(score, 6), path))
    return [(-score, path) for score, path in sorted(found)[:k]]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_releases(spark, folder, request):
    folder, stop = request.getfixturevalue(folder), set(english_stop_words())
    docs = {}
    for r in table(folder, "release_files"):
        text = java_trim(r["content"].decode("utf-8", "replace"))
        docs[r["path"]] = [t for t in tokens(text) if t and t not in stop]
    searches = [*SEARCHES, (4, "The  Rail RAIL, a"), (5, "of the"), (6, "qqqq")]
    got = search_releases(spark, folder, searches).collect()
    for number, text in searches:
        want = ranked(docs, [t for t in tokens(text) if t and t not in stop])
        own = sorted((r for r in got if r.search_id == number), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(want) + 1))
        assert [r.path for r in own] == [path for _, path in want]
        assert all(abs(r.score - score) < 2e-6 for r, (score, _) in zip(own, want, strict=True))
    assert {r.search_id for r in got} >= {1, 2, 3} and not {5, 6} & {r.search_id for r in got}


def test_equal_scores_go_by_key(spark):
    docs = spark.createDataFrame([(p, ["x", "y"]) for p in ("b", "a", "Z", "c")] + [("n", [])], "path string, terms array<string>")
    assert [r.path for r in search(docs, [(1, ["x", "x"])], "path", "terms", 3).orderBy("rank").collect()] == ["Z", "a", "b"]
    assert search(docs, [], "path", "terms").columns == ["search_id", "rank", "path", "score"]
    assert search(docs.limit(0), [(1, ["x"])], "path", "terms").collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_phrases(spark, folder, request):
    folder, stop = request.getfixturevalue(folder), set(english_stop_words())
    latest = {}
    for r in table(folder, "publications"):
        if r["ItemKey"] not in latest or r["DateModified"] > latest[r["ItemKey"]]["DateModified"]:
            latest[r["ItemKey"]] = r
    occurrences, texts = Counter(), Counter()
    for r in latest.values():
        if r["Abstract"] is not None:
            words = [t for t in tokens(r["Abstract"]) if t]
            pairs = [p for p in zip(words, words[1:], strict=False) if not stop & set(p)]
            occurrences.update(pairs)
            texts.update(set(pairs))
    total, first, second = sum(occurrences.values()), Counter(), Counter()
    for (a, b), n in occurrences.items():
        first[a] += n
        second[b] += n
    want = {p: (texts[p], n, n * total / (first[p[0]] * second[p[1]])) for p, n in occurrences.items() if texts[p] >= 10}
    got = {(r.first_word, r.second_word): (r.abstracts, r.occurrences, r.lift) for r in frequent_phrases(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[p][:2] == w[:2] and math.isclose(got[p][2], w[2]) for p, w in want.items())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_summaries(spark, folder, request):
    folder, stop = request.getfixturevalue(folder), set(english_stop_words())
    words = lambda text: Counter(t for t in tokens(text) if t and t not in stop)
    texts = {r["path"]: java_trim(r["content"].decode("utf-8", "replace")) for r in table(folder, "release_files")}
    df = Counter(t for text in texts.values() for t in words(text))
    weight = {t: math.log((len(texts) + 1) / (n + 1)) for t, n in df.items()}
    length = lambda counts: math.sqrt(sum((n * weight[t]) ** 2 for t, n in counts.items()))
    got = {}
    for r in summarise_releases(spark, folder).collect():
        got.setdefault(r.path, {})[r.position] = (r.sentence, r.score)
    assert got.keys() == {path for path, text in texts.items() if text}
    for path, found in got.items():
        whole = words(texts[path])
        parts = re.split(r"(?<=[.!?])[ \t\n\x0b\f\r]+", texts[path])
        scores = []
        for part in parts:
            own = words(part)
            size = length(own) * length(whole)
            scores.append(sum(n * whole[t] * weight[t] ** 2 for t, n in own.items()) / size if size else 0.0)
        assert len(found) == min(3, len(parts))
        for position, (sentence, score) in found.items():
            assert sentence == re.sub(r"[ \t\n\x0b\f\r]+", " ", parts[position - 1])
            assert abs(score - scores[position - 1]) < 2e-6
        least = min(score for _, score in found.values())
        assert all(score <= least + 2e-6 for i, score in enumerate(scores, 1) if i not in found)
        ties = [i for i, score in enumerate(scores, 1) if score == 0 and least == 0]
        assert [i for i in ties if i in found] == ties[: len([i for i in ties if i in found])]
