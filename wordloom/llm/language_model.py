"""Language-model scores from a hashed maximum-entropy model with word classes.

The probability of a word is that of its class after the words before, times that of
the word in its class after the same words.  Classes go by the last letters.  Within a
class, two further choices by the word's hash lead to one of 256 small groups.  Each
choice is a softmax over hashed features (the last word, the one before it, and both
together, each with the choices made so far); all are fitted by gradient steps that tasks
compute on their own texts and Spark averages.  Only words that share a group go by the
corpus' counts, which one packed shuffle applies to all texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.documents import single_rows
from wordloom.llm.graph import stored
from wordloom.llm.key_filter import RepeatedKeys, join_slots, pack_slots
from wordloom.llm.packed import merged, pack, part_count, range_blocks, unpack
from wordloom.llm.similar_sets import _by_doc
from wordloom.llm.textwords import Words, mix, text_slices
from wordloom.sources import read_table

CLASSES = 16
"""Word classes; the last one holds only the end of a text."""
GROUPS = CLASSES**3
"""Groups of words: a class, then two choices among as many parts of it."""
FEATURE_ROWS = 1 << 15
"""Rows of the smallest table of features; it grows with the words of the corpus."""
MOST_ROWS = 1 << 17
"""Rows of the largest table, which every task holds."""
BATCH = 1 << 15
ROUNDS = 1
SAFE_EXPONENT = 60
"""Sums of weights up to this size have exponentials that single precision can add up."""

_END = np.uint64(0xE7D5C3B1A0918273)
_ROW = np.uint64(0xFFFF)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, class, text) of every word of some texts, and of an end after each text."""
    counts = words.counts
    text = np.repeat(np.arange(len(counts)), counts + 1)
    is_end = np.zeros(len(text), bool)
    is_end[np.cumsum(counts + 1) - 1] = True
    name, kind = np.full(len(text), _END), np.full(len(text), CLASSES - 1)
    name[~is_end] = words.hashes(True)
    last = words.hashes(True, np.maximum(words.end - 2, words.start), words.end)
    kind[~is_end] = (last % np.uint64(CLASSES - 1)).astype(np.int64)
    return name, kind, text


def contexts(name: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of what stands before each token: the last word, the one before it, and both."""
    before = []
    for back in (1, 2):
        word = np.zeros(len(name), np.uint64)
        word[back:] = np.where(text[back:] == text[:-back], name[:-back], np.uint64(0))
        before.append(word)
    both = before[0] * np.uint64(3) + before[1]
    return np.stack([mix(x + np.uint64(k + 1)) for k, x in enumerate((*before, both))])


def features(name: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Weight rows of each token's features for its class; row 0 is the bias."""
    return choices(name, np.zeros(len(name), np.int64), contexts(name, text), FEATURE_ROWS)[0][0]


def choices(name: np.ndarray, kind: np.ndarray, before: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(weight rows, what is chosen) of the three choices that lead to each token's group."""
    at = np.zeros(len(name), np.int64)
    found = []
    for chosen in (kind, *((name >> np.uint64(shift) & np.uint64(CLASSES - 1)).astype(np.int64) for shift in (20, 24))):
        path = mix(at.astype(np.uint64)) if found else np.uint64(0)
        rows = (before ^ path) % np.uint64(size - 1) + np.uint64(1)
        bias = path % np.uint64(size - 1) + np.uint64(1) if found else np.zeros(len(name))
        found.append((np.stack([bias.astype(np.int64), *rows.astype(np.int64)]), chosen))
        at = at * CLASSES + chosen + 1
    return found


def _raw_odds(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of each token's weights, their exponentials, and the totals of those."""
    total = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        total += weights.take(row, axis=0)
    if len(total) and max(total.max(), -total.min()) > SAFE_EXPONENT:
        total -= total.max(axis=1, keepdims=True)
    shares = np.exp(total)
    return total, shares, np.einsum("ij->i", shares)


def class_odds(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural logarithms of all outcomes' probabilities for each token."""
    total, _, whole = _raw_odds(weights, rows)
    return total - np.log(whole)[:, None]


def chosen_odds(weights: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of what each token chose."""
    total, _, whole = _raw_odds(weights, rows)
    return total[np.arange(len(chosen)), chosen] - np.log(whole)


def step(weights: np.ndarray, rows: np.ndarray, kind: np.ndarray) -> None:
    """One gradient step; each feature moves by its mean error, slower if it is rare."""
    _, error, whole = _raw_odds(weights, rows)
    error *= (-1 / whole)[:, None]
    error[np.arange(len(kind)), kind] += 1
    for row in rows:
        order = np.argsort(row)
        first = np.flatnonzero(np.diff(row[order], prepend=-1))
        count = np.diff(first, append=len(row))
        # Most features occur once in a batch: only the others have something to add up.
        moved = error.take(order[first], axis=0)
        often = np.flatnonzero(count > 1)
        if len(often):
            own = order[np.repeat(count > 1, count)]
            moved[often] = np.add.reduceat(error.take(own, axis=0), np.cumsum(count[often]) - count[often])
        moved *= (2 / (count + 20)).astype(np.float32)[:, None]
        at = row[order[first]]
        weights[at] = weights.take(at, axis=0) + moved


def held_out() -> F.Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def _train(weights):
    """Task: how far steps on its texts move the weights, in slices."""

    def run(batches):
        own = weights.value.copy()
        seen = 0
        for batch in batches:
            for _, _, words in text_slices(batch, "text"):
                name, kind, text = tokens(words)
                before = contexts(name, text)
                for at in range(0, len(name), BATCH):
                    some = slice(at, at + BATCH)
                    for rows, chosen in choices(name[some], kind[some], before[:, some], len(own)):
                        step(own, rows, chosen)
                seen += len(name)
        if seen:
            moved = (own - weights.value) * np.float32(seen)
            parts = np.array_split(moved, 32)
            yield pa.record_batch([pa.array(range(32), pa.int32()), pa.array([float(seen)] * 32), pa.array([p.tobytes() for p in parts], pa.binary())], names=["slice", "seen", "moved"])

    return run


def _average(table: pa.Table) -> pa.Table:
    total = 0
    for moved in table.column("moved"):
        total = total + np.frombuffer(moved.as_py(), np.float32)
    seen = np.sum(table.column("seen").to_numpy())
    return pa.table({"slice": table.column("slice")[:1], "moved": pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary())})


def train_choices(docs: DataFrame, size: int = FEATURE_ROWS, rounds: int = ROUNDS) -> np.ndarray:
    """``size`` rows of weights for all choices, fitted to all texts of ``docs``."""
    weights = np.zeros((size, CLASSES), np.float32)
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(weights)
        steps = docs.select("text").mapInArrow(_train(shared), "slice int, seen double, moved binary")
        found = {r.slice: r.moved for r in steps.groupBy("slice").applyInArrow(_average, "slice int, moved binary").collect()}
        if found:
            weights = weights + np.frombuffer(b"".join(bytes(found[k]) for k in sorted(found)), np.float32).reshape(weights.shape)
    return weights


_SENT = pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())])
_FOUND = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("data", pa.binary())])
_SUMS = "doc_id long, n_known long, log_base double, log_known double"


def _send(parts: int):
    """Task: every document's distinct tokens and their counts, by token."""

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1 << 16):
                batch = whole.slice(at, 1 << 16)
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
                keys = [np.zeros(0, np.uint64)]
                for first, _, words in text_slices(batch, "text"):
                    name, kind, text = tokens(words)
                    keys.append(name >> np.uint64(20) << np.uint64(20) | kind.astype(np.uint64) << np.uint64(16) | (text + first).astype(np.uint64))
                keys, count = np.unique(np.concatenate(keys), return_counts=True)
                blocks = range_blocks(keys, parts, count.astype(np.uint32))
                names = pack(ids, batch.column("trains").to_numpy(zero_copy_only=False).astype(np.uint8))
                yield pa.record_batch([blocks.column(0), pa.array([names] * blocks.num_rows, pa.binary()), blocks.column(1)], schema=_SENT)

    return run


def _apply_counts(parts: int):
    """Task: counts of one range of tokens, applied to all documents that have them.

    Rows of kind 0 hold sums by document, one row of kind 1 the range's totals:
    tokens, distinct and single tokens in training, then tokens of each group.  A row of
    kind 2 marks the tokens known from training.
    """

    def run(table: pa.Table) -> pa.Table:
        names, docs, trains, counts = [], [], [], []
        for ids, data in zip(table.column("ids"), table.column("data"), strict=True):
            key, count = merged(pa.table({"data": [data.as_py()]}), np.uint64, np.uint32)
            doc, train = unpack(ids.as_py(), np.int64, np.uint8)
            row = (key & _ROW).astype(np.int64)
            names.append(key >> np.uint64(16))
            docs.append(doc[row])
            trains.append(train[row])
            counts.append(count)
        name, doc, train, count = (np.concatenate(c) for c in (names, docs, trains, counts))
        order = np.argsort(name)
        name, doc, train, count = name[order], doc[order], train[order], count[order].astype(np.int64)
        first = np.flatnonzero(np.diff(name, prepend=name[0] ^ np.uint64(1)))
        corpus = np.add.reduceat(count * train, first)
        own = np.repeat(corpus, np.diff(first, append=len(name)))
        order = np.argsort(doc, kind="stable")
        doc, own, count = doc[order], own[order], count[order]
        starts = np.flatnonzero(np.diff(doc, prepend=doc[0] ^ 1))
        sums = [np.add.reduceat(x, starts) for x in (count * (own > 0), count * np.log10(own + 1.0), count * np.log10(np.maximum(own, 1)))]
        found = [(0, p, d) for p, d in _by_doc(doc[starts], parts, sums[0], *sums[1:])]
        kinds = np.bincount((name[first] & np.uint64(GROUPS - 1)).astype(np.int64), weights=corpus, minlength=GROUPS)
        found.append((1, 0, pack(np.array([corpus.sum(), (corpus > 0).sum(), (corpus == 1).sum(), *kinds], np.float64))))
        if corpus.any():
            found.append((2, *pack_slots(name[first][corpus > 0] << np.uint64(16))))
        return pa.table([pa.array(c) for c in zip(*found, strict=True)], schema=_FOUND)

    return run


def _sum_by_doc(table: pa.Table) -> pa.Table:
    doc, *sums = (np.concatenate(c) for c in zip(*(unpack(d.as_py(), np.int64, np.int64, np.float64, np.float64) for d in table.column("data")), strict=True))
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    starts = np.flatnonzero(np.diff(doc, prepend=doc[0] ^ 1))
    return pa.table([pa.array(c) for c in (doc[starts], *(np.add.reduceat(s[order], starts) for s in sums))], names=["doc_id", "n_known", "log_base", "log_known"])


def _score_groups(weights, marks, class_cost: np.ndarray, group_cost: np.ndarray):
    """Task: each text's tokens and the logarithm of its classes' and groups' probabilities.

    Words that aren't marked as known have a class but no group.
    """

    def run(batches):
        is_known = RepeatedKeys(marks.value)
        for batch in batches:
            n, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, stop, words in text_slices(batch, "text"):
                name, kind, text = tokens(words)
                before = contexts(name, text)
                for at in range(0, len(name), BATCH):
                    some = slice(at, at + BATCH)
                    (rows, k), *deeper = choices(name[some], kind[some], before[:, some], len(weights.value))
                    odds = chosen_odds(weights.value, rows, k) / np.log(10) - class_cost[k]
                    known, group, inner = is_known(name[some]), k, 0
                    for level, (rows, chosen) in enumerate(deeper, 1):
                        inner = inner + chosen_odds(weights.value, rows, chosen)
                        group = group + chosen * CLASSES**level
                    odds += np.where(known, inner / np.log(10) - group_cost[group], 0)
                    total[first:stop] += np.bincount(text[some], weights=odds, minlength=stop - first)
                n[first:stop] = words.counts + 1
            yield pa.record_batch([batch.column("doc_id"), batch.column("trains"), pa.array(n), pa.array(total)], names=["doc_id", "trains", "n_tokens", "log_groups"])

    return run


def score_documents(docs: DataFrame, trains: F.Column) -> DataFrame:
    """Score every text under a model of the documents for which ``trains`` holds.

    ``docs`` has ``doc_id`` (integer) and ``text`` (null counts as empty).  Repeated rows
    count once, and null ids are replaced as in
    :func:`~wordloom.llm.documents.with_ids`.  Tokens are words with A-Z lower-cased, then
    one end of text.  Returns ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens
    found in training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    counts alone) and ``score`` (log10 probability by the model).  In both, all words
    unknown to training are one further word; the model gives it, in each class, the
    mean number of words that training has once.
    """
    parts = part_count(docs.sparkSession)
    texts = single_rows(docs).select("doc_id", trains.alias("trains"), "text")
    sent = texts.mapInArrow(_send(parts), "part int, ids binary, data binary")
    found = stored(sent.groupBy("part").applyInArrow(_apply_counts(parts), "kind int, part int, data binary"), "token-sums")
    totals = [unpack(r.data, np.float64)[0] for r in found.where("kind = 1").toLocalIterator()]
    n, distinct, single, *kinds = np.sum(totals, axis=0).tolist() if totals else [0.0] * (3 + GROUPS)
    sums = found.where("kind = 0").groupBy("part").applyInArrow(_sum_by_doc, _SUMS)

    unknown = max(single / CLASSES, 1.0)
    in_group = np.maximum(kinds, 1.0)
    in_class = np.reshape(kinds, (-1, CLASSES)).sum(axis=0)
    # A known word has its share of its group, and the group its share of the class's known words.
    group_cost = np.log10(in_group) - np.log10(np.maximum(in_class, 1.0))[np.arange(GROUPS) % CLASSES]
    size = min(max(1 << int(distinct).bit_length(), FEATURE_ROWS), MOST_ROWS)
    context = docs.sparkSession.sparkContext
    weights = context.broadcast(train_choices(texts.where("trains"), size))
    marks = context.broadcast(join_slots((r.part, r.data) for r in found.where("kind = 2").toLocalIterator()))
    scored = texts.mapInArrow(_score_groups(weights, marks, np.log10(in_class + unknown), group_cost), "doc_id long, trains boolean, n_tokens long, log_groups double")
    return scored.join(sums, "doc_id").select(
        "doc_id",
        "trains",
        "n_tokens",
        "n_known",
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (F.col("log_base") - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
        (F.col("log_groups") + F.col("log_known") + (F.col("n_tokens") - F.col("n_known")) * float(np.log10(unknown))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; about a seventh is held out from training."""
    found = score_documents(read_table(spark, tables_dir, "documents"), ~held_out())
    return found.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
