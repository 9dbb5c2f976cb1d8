"""Toxicity scores from a bidirectional gated recurrent network, in NumPy.

Every text is read in overlapping windows of words.  A word enters the network as
the sum of an embedding of the whole word and embeddings of its first and last
letters, so that unseen forms of a known word are recognised.  One network reads a
window forwards, another backwards; attention weighs their states, and a text is as
toxic as its most toxic window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wordloom.llm.textwords import Words, text_slices
from wordloom.sources import read_table

WINDOW, STRIDE = 32, 24
ROW_BITS, WIDTH, STATE = 16, 8, 8
ROWS = 1 << ROW_BITS
BATCH = 2048
TOXIC_SAMPLE, CLEAN_SAMPLE = 800, 3000
"""Most labelled texts of each kind that training uses."""
THRESHOLD = 0.3
MIN_SHARE = 0.005
"""Embeddings that a smaller share of the training texts uses stay zero, lest rare words
of toxic texts count as toxic."""

_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def bare_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte positions of the words without punctuation around them."""
    plain, at = _PLAIN[words.data], np.arange(len(words.data))
    start = np.minimum.accumulate(np.where(plain, at, len(at))[::-1])[::-1][words.start]
    end = np.maximum.accumulate(np.where(plain, at, -1))[words.end - 1] + 1
    none = start >= end
    return np.where(none, words.start, start), np.where(none, words.end, end)


def word_inputs(words: Words) -> np.ndarray:
    """Embedding rows of each word: the bare word, its first 3, 4 and 5 and last 3 and 4 bytes."""
    start, end = bare_spans(words)
    spans = [(start, end)]
    spans += [(start, np.minimum(start + k, end)) for k in (3, 4, 5)]
    spans += [(np.maximum(end - k, start), end) for k in (3, 4)]
    rows = [words.hashes(True, a, b) + np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64)) for k, (a, b) in enumerate(spans)]
    return np.stack([(r >> np.uint64(64 - ROW_BITS)).astype(np.int32) for r in rows], axis=1)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word numbers of each window, -1 where it is longer than its text; text of each window)."""
    counts = words.counts
    per_text = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = (nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(place < counts[text][:, None], place + words.bounds[text][:, None], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedNetwork:
    """Parameters of the network, its scores and its gradients."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.p = {"embed": normal(ROWS + 1, WIDTH), "look": normal(2 * STATE), "out": normal(2 * STATE), "bias": np.full(1, -1, np.float32)}
        for side in "fb":
            self.p |= {f"in_{side}": normal(WIDTH, 3 * STATE), f"add_{side}": np.zeros(3 * STATE, np.float32), f"state_{side}": normal(STATE, 3 * STATE)}
        self.p["embed"] *= 0.03  # so that words never seen in training hardly count

    def _read(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States after every step of ``x`` (steps, windows, width)."""
        gates, u = x @ self.p[f"in_{side}"] + self.p[f"add_{side}"], self.p[f"state_{side}"]
        h, out = np.zeros((x.shape[1], STATE), np.float32), np.empty((*x.shape[:2], STATE), np.float32)
        for t in range(len(x)):
            own = h @ u
            both = _sigmoid(gates[t, :, : 2 * STATE] + own[:, : 2 * STATE])
            z, r = both[:, :STATE], both[:, STATE:]
            new = np.tanh(gates[t, :, 2 * STATE :] + r * own[:, 2 * STATE :])
            if keep is not None:
                keep.append((h, z, r, new, own[:, 2 * STATE :]))
            h = new + z * (h - new)
            out[t] = h
        return out

    def logits(self, inputs: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log odds of windows whose words have the embedding rows ``inputs`` (windows, words, rows)."""
        x = self.p["embed"][inputs[:, :, 0].T]
        for k in range(1, inputs.shape[2]):
            x = x + self.p["embed"][inputs[:, :, k].T]
        forth, back = ([], []) if keep is not None else (None, None)
        states = np.concatenate([self._read(x, "f", forth), self._read(x[::-1], "b", back)[::-1]], axis=2)
        look = states @ self.p["look"] + np.where(inputs[:, :, 0].T == ROWS, np.float32(-1e9), np.float32(0))
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep |= {"x": x, "f": forth, "b": back, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, inputs: np.ndarray, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parameters for the derivatives ``error`` of the loss by the log odds."""
        weight, states = kept["weight"], kept["states"]
        g = {"bias": error.sum(keepdims=True), "out": kept["pooled"].T @ error}
        pooled = error[:, None] * self.p["out"]
        by_weight = (states * pooled).sum(axis=2)
        look = weight * (by_weight - (weight * by_weight).sum(axis=0))
        g["look"] = np.einsum("tb,tbh->h", look, states)
        by_state = weight[:, :, None] * pooled + look[:, :, None] * self.p["look"]
        by_x = np.zeros_like(kept["x"])
        for side, part, step in (("f", by_state[:, :, :STATE], 1), ("b", by_state[::-1, :, STATE:], -1)):
            x, into = kept["x"][::step], by_x[::step]
            u, w = self.p[f"state_{side}"], self.p[f"in_{side}"]
            du, dw, db, carried = np.zeros_like(u), np.zeros_like(w), np.zeros(3 * STATE, np.float32), 0
            for t in range(len(x) - 1, -1, -1):
                h, z, r, new, own = kept[side][t]
                d = part[t] + carried
                dn = d * (1 - z) * (1 - new * new)
                gate = np.concatenate([d * (h - new) * z * (1 - z), dn * own * r * (1 - r), dn], axis=1)
                inner = np.concatenate([gate[:, : 2 * STATE], dn * r], axis=1)
                du += h.T @ inner
                dw += x[t].T @ gate
                db += gate.sum(axis=0)
                into[t] = into[t] + gate @ w.T
                carried = d * z + inner @ u.T
            g |= {f"state_{side}": du, f"in_{side}": dw, f"add_{side}": db}
        g["embed"] = np.zeros_like(self.p["embed"])
        flat = by_x.reshape(-1, WIDTH)
        for k in range(inputs.shape[2]):
            rows = inputs[:, :, k].T.ravel()
            for c in range(WIDTH):
                g["embed"][:, c] += np.bincount(rows, weights=flat[:, c], minlength=ROWS + 1)
        g["embed"][ROWS] = 0
        return g


def _inputs(rows: np.ndarray, place: np.ndarray) -> np.ndarray:
    return np.where(place[:, :, None] >= 0, rows[place], ROWS)


def window_logits(net: GatedNetwork, rows: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Log odds of all windows."""
    return np.concatenate([np.zeros(0, np.float32), *(net.logits(_inputs(rows, place[a : a + BATCH])) for a in range(0, len(place), BATCH))])


def _strongest(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The window with the largest value of each text that has any."""
    order = np.lexsort((values, text))
    return order[np.append(text[order][1:] != text[order][:-1], True)] if len(order) else order


def train(texts: list[str], labels: list[int], seed: int = 1, steps: int = 400) -> GatedNetwork:
    """Fit the network to labelled texts.

    First every window has its text's label; then only each text's most toxic
    window counts, which is what its score will be.
    """
    net, rng = GatedNetwork(seed), np.random.default_rng(seed)
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    rows, places, owners, base, used = [], [], [], 0, np.zeros(ROWS + 1, np.int64)
    for first, _, words in text_slices(batch, "text"):
        place, text = windows(words)
        rows.append(word_inputs(words))
        pairs = np.unique(words.text_of()[:, None] * (ROWS + 1) + rows[-1])
        used += np.bincount(pairs % (ROWS + 1), minlength=ROWS + 1)
        places.append(np.where(place >= 0, place + base, -1))
        owners.append(text + first)
        base += len(words)
    if not base or len(set(labels)) < 2:
        return net
    rows, place, owner = np.concatenate(rows), np.concatenate(places), np.concatenate(owners)
    label = np.asarray(labels, np.float32)
    rare = used < MIN_SHARE * len(texts)
    net.p["embed"][rare] = 0
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    size, done = 256, 0
    for share, refresh in ((0.5, False), (0.5, True)):
        until = done + int(steps * share)
        while done < until:
            chosen = _strongest(window_logits(net, rows, place), owner) if refresh else np.arange(len(place))
            chosen = rng.permutation(chosen)[: size * 40]
            for at in range(0, len(chosen), size):
                part = chosen[at : at + size]
                inputs, kept = _inputs(rows, place[part]), {}
                error = (_sigmoid(net.logits(inputs, kept)) - label[owner[part]]) / len(part)
                done += 1
                gradients = net.gradients(inputs, kept, error.astype(np.float32))
                gradients["embed"][rare] = 0
                for k, g in gradients.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    net.p[k] -= (0.02 * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.99**done)) + 1e-7)).astype(np.float32)
    return net


def score_texts(docs: DataFrame, net: GatedNetwork) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; texts without words get 0.

    All columns stay; a column named ``score`` is replaced.  A null text has no words.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches):
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for first, _, words in text_slices(batch, "text"):
                place, text = windows(words)
                values = window_logits(shared.value, word_inputs(words), place)
                best = _strongest(values, text)
                score[first + text[best]] = _sigmoid(values[best].astype(np.float64))
            yield batch.append_column("score", pa.array(score))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out() -> F.Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_on_labels(docs: DataFrame, labels: DataFrame) -> GatedNetwork:
    """Train on a bounded sample of the labelled documents that aren't held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null).  At most
    ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE`` texts are taken, in the order of a hash.
    """
    usable = labels.where(~held_out()).select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    pick = lambda label, n: usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = pick(1, TOXIC_SAMPLE).union(pick(0, CLEAN_SAMPLE))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").collect()
    rows.sort(key=lambda r: r.doc_id)
    return train([r.text or "" for r in rows], [r.toxic for r in rows])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return score_texts(docs, net).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
