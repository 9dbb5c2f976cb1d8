"""Removal of passages that an earlier document already has, by recompression.

A passage is any window of consecutive words.  Finding the repeated ones by
listing all windows would shuffle many times the corpus, so texts are first
*recompressed*: in each round, runs of one symbol become a single symbol, and
pairs of a left and a right symbol (by a bit of their names) become a new one.
Names are hashes of what they stand for, so that every task names equal runs and
pairs alike.  Equal passages therefore have equal symbols inside, except next to
their ends, where the surroundings decide.

One small shuffle finds the symbols that occur more than once.  A window can only
repeat if all symbols that it determines alone do, and only such windows are
compared in full.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wordloom.llm.documents import with_ids
from wordloom.llm.key_filter import repeated_keys
from wordloom.llm.packed import merged, pack, part_count, range_blocks, unpack
from wordloom.llm.similar_sets import _by_doc
from wordloom.llm.textwords import Words, mix, sequence_hashes, text_slices
from wordloom.sources import read_table

ROUNDS = 2


def recompress(names: np.ndarray, text: np.ndarray, round_: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round over the symbols of some texts: (names, text of each, new place of each old symbol)."""
    if not len(names):
        return names, text, np.zeros(0, np.int64)
    begins = np.ones(len(names), bool)
    begins[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    run = np.cumsum(begins) - 1
    names, text = names[begins], text[begins]
    left = mix(names + np.uint64(round_ + 1)) >> np.uint64(63) == 0
    pair = np.zeros(len(names), bool)
    pair[:-1] = left[:-1] & ~left[1:] & (text[:-1] == text[1:])
    first = np.ones(len(names), bool)
    first[1:] = ~pair[:-1]
    joined = names.copy()
    at = np.flatnonzero(pair)
    joined[at] = mix(names[at] * np.uint64(0xD6E8FEB86659FD93) + names[at + 1])
    return joined[first], text[first], (np.cumsum(first) - 1)[run]


def _symbols(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    names, text, places = words.hashes(), words.text_of(), []
    for k in range(ROUNDS):
        names, text, place = recompress(names, text, k)
        places.append(place)
    return names, places


def candidate_windows(words: Words, length: int, repeated) -> np.ndarray:
    """First words of all windows whose own symbols may all be ``repeated``."""
    names, places = _symbols(words)
    text = words.text_of()
    n = len(text) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    first, last = np.arange(n), np.arange(length - 1, length - 1 + n)
    for place in places:
        last_place = len(place) - 1
        first = place[np.minimum(first, last_place)] + 1
        last = place[np.maximum(last, 0)] - 1
    alone = np.append(0, np.cumsum(~repeated(names)))
    none = first > last
    clean = none | (alone[np.maximum(last, 0) + 1] == alone[np.minimum(first, len(names))])
    return np.flatnonzero(clean & (text[:n] == text[length - 1 :]))


_SENT = pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())])
_FOUND = pa.schema([("part", pa.int32()), ("data", pa.binary())])
_MARKS = pa.schema([("doc_id", pa.int64()), ("starts", pa.binary())])


def _send(length: int, parts: int, filter_):
    def run(batches):
        repeated = filter_.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1 << 16):
                batch = whole.slice(at, 1 << 16)
                ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                keys, rows, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)], [np.zeros(0, np.uint32)]
                for first, _, w in text_slices(batch, "text"):
                    window = candidate_windows(w, length, repeated)
                    keys.append(sequence_hashes(w.hashes(), length)[window])
                    text = w.text_of()[window]
                    rows.append((first + text).astype(np.uint16))
                    starts.append((window - w.bounds[text]).astype(np.uint32))
                blocks = range_blocks(np.concatenate(keys), parts, np.concatenate(rows), np.concatenate(starts))
                yield pa.record_batch([blocks.column(0), pa.array([pack(ids)] * blocks.num_rows, pa.binary()), blocks.column(1)], schema=_SENT)

    return run


def _later(parts: int):
    """Task: of each window in one key range, the places outside its first document."""

    def run(table: pa.Table) -> pa.Table:
        keys, docs, starts = [], [], []
        for ids, data in zip(table.column("ids"), table.column("data"), strict=True):
            key, row, start = merged(pa.table({"data": [data.as_py()]}), np.uint64, np.uint16, np.uint32)
            keys.append(key)
            docs.append(unpack(ids.as_py(), np.int64)[0][row])
            starts.append(start)
        key, doc, start = (np.concatenate(c) for c in (keys, docs, starts))
        order = np.argsort(key)
        key, doc, start = key[order], doc[order], start[order]
        first = np.flatnonzero(np.diff(key, prepend=key[0] ^ np.uint64(1)))
        owner = np.repeat(np.minimum.reduceat(doc, first), np.diff(first, append=len(key)))
        later = doc > owner
        found = list(_by_doc(doc[later], parts, start[later]))
        return pa.table([pa.array([p for p, _ in found], pa.int32()), pa.array([d for _, d in found], pa.binary())], schema=_FOUND)

    return run


def _per_doc(table: pa.Table) -> pa.Table:
    doc, start = (np.concatenate(c) for c in zip(*(unpack(d.as_py(), np.int64, np.uint32) for d in table.column("data")), strict=True))
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    first = np.flatnonzero(np.diff(doc, prepend=doc[0] ^ 1))
    cuts = [*first.tolist(), len(doc)]
    return pa.table([pa.array(doc[first]), pa.array([pack(np.diff(start[a:b], prepend=np.uint32(0))) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())], schema=_MARKS)


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def cut_words(text: bytes, kept: np.ndarray) -> bytes:
    """``text`` without the words that aren't ``kept`` and the white space after them."""
    starts = np.array([m.start() for m in _WORD.finditer(text)] + [len(text)])
    edges = np.flatnonzero(np.diff(kept, prepend=True, append=True))  # cuts begin and end in turn
    places = [0, *starts[edges].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(places[::2], places[1::2], strict=True))


def _remove(length: int, marks: str, white_space: bool):
    def run(batches):
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, starts in zip(batch.column("text"), batch.column(marks), strict=True):
                raw = (text.as_py() or "").encode()
                words = raw.split()
                counts.append(len(words))
                kept = None
                if starts.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    (start,) = unpack(starts.as_py(), np.uint32)
                    start = np.cumsum(start, dtype=np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + length, -1)
                    kept = np.cumsum(edge[:-1]) == 0
                    words = [words[k] for k in np.flatnonzero(kept).tolist()]
                removed.append(counts[-1] - len(words))
                if white_space:
                    texts.append((raw if kept is None else cut_words(raw, kept)).decode())
                else:
                    texts.append(b" ".join(words).decode())
            names = batch.schema.names
            rest = [batch.column(i) for i, c in enumerate(names) if c != marks]
            fields = [f for f in batch.schema if f.name != marks]
            new = [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.record_batch([*rest, *new], schema=pa.schema([*fields, ("kept_text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 13, white_space: bool = False) -> DataFrame:
    """Find each document's words that stand in a passage of an earlier document.

    A word goes if a window of ``length`` consecutive words around it also starts
    in a document with a smaller ``doc_id``; windows are judged on the input.
    Repeats inside one document stay, also if its row is repeated.  ``docs`` has an
    integer ``doc_id`` (null ids are replaced as in
    :func:`~wordloom.llm.documents.with_ids`) and a ``text`` (null counts as empty).  All columns return, and
    ``kept_text`` (the remaining words, joined by one space, or with ``white_space`` parted
    as in the text), ``n_words`` (of the input) and ``n_removed`` are added, replacing
    columns of these names.
    """
    docs = with_ids(docs.drop("kept_text", "n_words", "n_removed"))
    spark = docs.sparkSession
    parts = part_count(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def names(batch):
        for _, _, words in text_slices(batch, "text"):
            yield _symbols(words)[0]

    repeated = spark.sparkContext.broadcast(repeated_keys(texts, names))
    sent = texts.mapInArrow(_send(length, parts, repeated), "part int, ids binary, data binary")
    later = sent.groupBy("part").applyInArrow(_later(parts), "part int, data binary")
    marks = later.groupBy("part").applyInArrow(_per_doc, "doc_id long, starts binary")
    name = "starts"
    while name in docs.columns:
        name += "_"
    joined = docs.join(marks.withColumnRenamed("starts", name), "doc_id", "left").select(*(f"`{c}`" for c in docs.columns), name)
    added = [StructField("kept_text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return joined.mapInArrow(_remove(length, name, white_space), StructType([*docs.schema.fields, *added]))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document remains without passages of earlier documents, and its digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
