"""Runs of periodically repeated words inside texts.

A run is a stretch of consecutive words in which words ``q`` apart are equal, for its
smallest such ``q``, long enough to hold that period ``REPEATS`` times or more, and not
to be extended to either side.  Runs are found by *seed and extend*:

1. Lags are taken in classes ``[low, 3 low]`` (the first is 1 to 5).  A run whose period
   is in a class has at least ``k`` successive words equal to those one period later,
   with ``k`` the largest lag of the class, so sequences of ``k`` words are indexed.
2. Inside such a run a sequence of ``k`` words, no shorter than the period, comes again
   after exactly one period and never before (two periods of one stretch would make a
   smaller one).  Pairs of successive occurrences therefore hold a seed of every run,
   and there are fewer of them than words, however often one sequence occurs.
3. A seed is extended to both sides along its lag.  A table of how far each lag is
   covered drops seeds within a stretch that is known already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.textwords import mix, text_slices

REPEATS = 4
SHORTEST = 6
"""Words in the shortest run."""

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _equal_ahead(words: np.ndarray, at: int, lag: int, stop: int) -> int:
    """First place from ``at`` on (``stop`` at most) whose word differs from that ``lag`` later."""
    size = 16
    while at < stop:
        end = min(at + size, stop)
        same = words[at:end] == words[at + lag : end + lag]
        if not same.all():
            return at + int(np.argmin(same))
        at, size = end, size * 4
    return stop


def _seeds(names: np.ndarray, text: np.ndarray, places: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(lags, places) of sequences that come again next after ``low`` to ``high`` words, by lag and place."""
    key = mix(names[places] + text[places].astype(np.uint64) * _FACTOR)
    order = np.argsort(key, kind="stable")
    key, places = key[order], places[order]
    lag = np.diff(places)
    found = np.flatnonzero((key[1:] == key[:-1]) & (lag >= low) & (lag <= high))
    lag, place = lag[found], places[found]
    order = np.lexsort((place, lag))
    return lag[order], place[order]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs, by start and period.

    ``words`` are the hashed words of several texts; text ``i`` has those from
    ``bounds[i]`` up to ``bounds[i + 1]``.  Starts count from the first text on.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words to the end of the text
    found = []
    low, high = 1, SHORTEST - 1
    names, size = words, 1
    while (counts >= REPEATS * low).any():
        while 2 * size <= high:
            names = mix(names[: len(names) - size] * _FACTOR + names[size:])
            size *= 2
        rest = high - size
        whole = mix(names[: len(names) - rest] * _FACTOR + names[rest:]) if rest else names
        places = np.flatnonzero((left >= high) & (counts[text] >= max(SHORTEST, REPEATS * low)))
        lags, seeds = _seeds(whole, text, places[places < len(whole)], low, high)
        first = np.ones(len(seeds), bool)
        first[1:] = (np.diff(seeds) != 1) | (np.diff(lags) != 0)  # others lie in the sequence before them
        covered: dict[int, int] = {}
        for lag, at in zip(lags[first].tolist(), seeds[first].tolist(), strict=True):
            if at < covered.get(lag, 0):
                continue
            begin, end = int(bounds[text[at]]), int(bounds[text[at] + 1])
            stop = covered[lag] = _equal_ahead(words, at, lag, end - lag)
            # read backwards, the word before ``at + lag`` comes first, and that before ``at`` a lag later
            start = at - _equal_ahead(words[begin : at + lag][::-1], 0, lag, at - begin)
            if stop - start + lag >= max(SHORTEST, REPEATS * lag):
                found.append((start, stop - start + lag, lag))
        low, high = high + 1, 3 * (high + 1)
    runs = np.array(found, np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _run_batch(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(number of words, runs, collapsed text) of every text."""
    counts, offsets, runs, texts = [], [0], [], []
    for first, stop, words in text_slices(batch, "text"):
        found = find_runs(words.hashes(), words.bounds)
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, found[:, 0] + found[:, 2], 1)
        np.add.at(edge, found[:, 0] + found[:, 1], -1)
        kept = np.cumsum(edge[:-1]) == 0
        cuts = np.searchsorted(found[:, 0], words.bounds)
        for row, text in enumerate(batch.column("text").slice(first, stop - first)):
            spelt, a, b = (text.as_py() or "").encode().split(), words.bounds[row], words.bounds[row + 1]
            if cuts[row + 1] > cuts[row]:
                spelt = [spelt[k] for k in np.flatnonzero(kept[a:b]).tolist()]
            texts.append(b" ".join(spelt))
        found[:, 0] -= np.repeat(words.bounds[:-1], np.diff(cuts))
        counts.append(words.counts)
        offsets.extend((offsets[-1] + cuts[1:]).tolist())
        runs.append(found)
    runs = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    fields = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(runs.T)], ["start", "length", "period"])
    n = pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())
    return n, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields), pa.array(texts, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every text, and the text with each run told once.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); other columns are
    ignored.  Each row is judged alone, so repeated rows and those without an id stay.
    Words are parted by ASCII white space and compared as they are.  Returns ``doc_id``,
    ``n_words``, ``runs`` (``start``, counted in words from 0, ``length`` and ``period``,
    ordered by start, then period) and ``collapsed_text``: the words joined by one space,
    without those that follow the first period of a run.
    """

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), *_run_batch(batch)], names=["doc_id", "n_words", "runs", "collapsed_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")


def run_summaries(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repetitive one, and digests to compare results by.

    The most repetitive run holds its period most often; of equal ones the first counts,
    then that with the smaller period.  Documents without runs have nulls there.
    """
    ranked = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("exponent"), (-r.start).alias("before"), (-r.period).alias("short"), r.length.alias("length")))
    top = F.array_max(ranked)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs(docs).withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.before")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.short")).alias("period"),
        F.expr("top.length * 1000 div -top.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
