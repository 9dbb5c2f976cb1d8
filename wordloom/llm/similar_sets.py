"""Exact Jaccard join of documents on their word n-grams.

Every text is the set of its distinct n-grams.  Two documents are linked when
their sets' Jaccard similarity reaches a threshold, and the join reports the
connected components of these links and each document's number of links.

1. *Shared n-grams.*  One packed shuffle finds the n-grams that stand in more
   than one document, and in how many.  Common elements of two sets are always
   shared n-grams, so only these go on, and only for documents of which enough
   n-grams are shared.
2. *Index.*  Sets are ordered from rare to common n-grams.  Two similar sets
   have a common element in the short prefixes that are indexed.  Equal sets are
   one class and are indexed once.
3. *Families.*  Classes connected through index lists form a family.  Inside a
   family the answers of all sets derive from those of one central set: each
   set is kept as its difference from the centre.  The sizes of two differences
   bound the similarity of the sets from both sides, so that most pairs, and
   whole blocks of an index sorted by the size of the difference, are settled
   without comparing elements; the others only compare their differences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.documents import single_rows
from wordloom.llm.graph import components, stored
from wordloom.llm.packed import merged, pack, part_count, range_blocks, unpack
from wordloom.llm.textwords import mix, sequence_hashes, text_slices
from wordloom.sources import read_table

FAMILY_BLOCK = 8192
"""Sets compared in one task; larger families are split into pairs of blocks."""
TILE = 1024
SEND_BYTES = 1 << 22
"""Text whose n-grams a task holds at once."""

_LOW = np.uint64(16)
_ROW = np.uint64(0xFFFF)


def ngram_sets(batch: pa.RecordBatch, text: str, words: int) -> np.ndarray:
    """Sorted ``n-gram hash << 16 | row`` of the distinct n-grams of at most 65,536 texts.

    A text with fewer words than an n-gram has its whole word sequence as one.
    """
    found = []
    for first, stop, w in text_slices(batch, text):
        hashed, counts = w.hashes(fold_case=True), w.counts
        row = np.repeat(np.arange(first, stop), counts)
        grams = sequence_hashes(hashed, words)
        inside = row[: len(grams)] == row[words - 1 :]
        found.append((grams[inside], row[: len(grams)][inside]))
        short = np.flatnonzero((counts > 0) & (counts < words))
        if len(short):
            whole = [sequence_hashes(hashed[w.bounds[i] : w.bounds[i + 1]], int(counts[i]))[0] + np.uint64(counts[i]) for i in short]
            found.append((mix(np.array(whole, np.uint64)), short + first))
    if not found:
        return np.zeros(0, np.uint64)
    keys = np.concatenate([k for k, _ in found])
    rows = np.concatenate([r for _, r in found]).astype(np.uint64)
    return np.unique(keys >> _LOW << _LOW | rows)


def _doc_part(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _by_doc(ids: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Blocks of rows by the part of their document."""
    part = _doc_part(ids, parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[p] : cuts[p + 1]]
        yield int(p), pack(ids[rows], *(c[rows] for c in columns))


_SENT = pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())])
_FOUND = pa.schema([("doc_part", pa.int32()), ("is_size", pa.bool_()), ("data", pa.binary())])
_SETS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("digest", pa.int64()), ("prefix", pa.list_(pa.int64())), ("shared", pa.binary())])


def _bounded(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of at most 65,536 rows and ``SEND_BYTES`` of text, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at, before = 0, 0
    while at < batch.num_rows:
        stop = min(at + (1 << 16), max(at + 1, int(np.searchsorted(ends, before + SEND_BYTES, side="right"))))
        yield batch.slice(at, stop - at)
        at, before = stop, int(ends[min(stop, len(ends)) - 1])


def _send(words: int, parts: int):
    """Task: n-grams by key range, and set sizes (negative part) by document."""

    def run(batches):
        for whole in batches:
            for batch in _bounded(whole, "text"):
                ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                keys = ngram_sets(batch, "text", words)
                sizes = np.bincount((keys & _ROW).astype(np.int64), minlength=len(ids))
                blocks = range_blocks(keys, parts)
                names = pa.array([pack(ids)] * blocks.num_rows, pa.binary())
                yield pa.record_batch([blocks.column(0), names, blocks.column(1)], schema=_SENT)
                by_doc = list(_by_doc(ids, parts, sizes.astype(np.int64)))
                yield pa.record_batch([pa.array([-1 - p for p, _ in by_doc], pa.int32()), pa.nulls(len(by_doc), pa.binary()), pa.array([d for _, d in by_doc], pa.binary())], schema=_SENT)

    return run


def _find_shared(parts: int):
    """Task: the n-grams of one key range that several documents have."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        if part < 0:
            n = table.num_rows
            return pa.table([pa.array([-1 - part] * n, pa.int32()), pa.array([True] * n), table.column("data").combine_chunks()], schema=_FOUND)
        keys, docs = [], []
        for ids, data in zip(table.column("ids"), table.column("data"), strict=True):
            (key,) = merged(pa.table({"data": [data.as_py()]}), np.uint64)
            docs.append(unpack(ids.as_py(), np.int64)[0][(key & _ROW).astype(np.int64)])
            keys.append(key >> _LOW)
        key, doc = np.concatenate(keys), np.concatenate(docs)
        order = np.argsort(key)
        key, doc = key[order], doc[order]
        first = np.flatnonzero(np.diff(key, prepend=key[0] ^ np.uint64(1)))
        runs = np.diff(first, append=len(key))
        held = np.repeat(runs, runs)
        several = held > 1
        found = list(_by_doc(doc[several], parts, key[several], np.minimum(held[several], 1 << 31).astype(np.uint32)))
        return pa.table([pa.array([p for p, _ in found], pa.int32()), pa.array([False] * len(found), pa.bool_()), pa.array([d for _, d in found], pa.binary())], schema=_FOUND)

    return run


def _collect_sets(percent: int):
    """Task: each document's shared n-grams, rare ones first, if it can have a link."""

    def run(table: pa.Table) -> pa.Table:
        sizes, found = [], []
        for is_size, data in zip(table.column("is_size"), table.column("data"), strict=True):
            (sizes if is_size.as_py() else found).append(unpack(data.as_py(), np.int64, *([np.int64] if is_size.as_py() else [np.uint64, np.uint32])))
        ids, n = (np.concatenate(c) for c in zip(*sizes, strict=True))
        order = np.argsort(ids)
        ids, n = ids[order], n[order]
        starts = np.zeros(len(ids) + 1, np.int64)
        if found:
            doc, key, held = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((key, held, doc))
            doc, key = doc[order], key[order]
            starts = np.append(np.searchsorted(doc, ids), len(doc))
        count = np.diff(starts)
        least = -(-n * percent // 100)
        digests, prefixes, shared = [], [], []
        for i in range(len(ids)):
            if n[i] == 0 or count[i] < least[i]:
                digests.append(None)
                prefixes.append(None)
                shared.append(None)
                continue
            own = key[starts[i] : starts[i + 1]]
            named = hashlib.blake2b(np.sort(own).tobytes() + (b"" if count[i] == n[i] else ids[i].tobytes()), digest_size=8).digest()
            digests.append(int.from_bytes(named, "little", signed=True))
            prefixes.append(own[: count[i] - least[i] + 1].astype(np.int64))
            shared.append(pack(np.diff(np.sort(own), prepend=np.uint64(0))))
        return pa.table([pa.array(ids), pa.array(n), pa.array(digests, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(shared, pa.binary())], schema=_SETS)

    return run


def _labels(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest ``left`` or ``right`` label that each row reaches over ``linked``."""
    while True:
        across = np.where(linked, left[:, None], np.iinfo(np.int64).max).min(axis=0)
        new_right = np.minimum(right, across)
        back = np.where(linked, new_right[None, :], np.iinfo(np.int64).max).min(axis=1)
        new_left = np.minimum(left, back)
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def linked_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int, block: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, rows, matrix of links) of all tiles of pairs that may have links.

    ``sets`` hold every element that two of them share; ``sizes`` are the sizes
    of the full sets.  With ``block``, only pairs across two blocks count.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    centre = int(np.argmax(np.bincount(owner, weights=held[code], minlength=len(sets))))
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    middle = np.sort(code[bounds[centre] : bounds[centre + 1]])
    differ = [np.setxor1d(code[a:b], middle, assume_unique=True) for a, b in zip(bounds, bounds[1:], strict=False)]
    away = np.array([len(d) for d in differ])
    length = np.diff(bounds)
    order = np.argsort(away, kind="stable")
    for i in range(0, len(order), TILE):
        for j in range(i, len(order), TILE):
            a, b = order[i : i + TILE], order[j : j + TILE]
            least = -(-(sizes[a][:, None] + sizes[b][None, :]) * percent // (100 + percent))
            allowed = length[a][:, None] + length[b][None, :] - 2 * least
            if away[b[0]] - away[a[-1]] > allowed.max():
                continue  # a later tile may hold smaller sets, which allow more
            together = away[a][:, None] + away[b][None, :]
            linked = together <= allowed
            open_ = ~linked & (np.abs(away[a][:, None] - away[b][None, :]) <= allowed)
            if open_.any():
                linked |= open_ & (together - 2 * _common(differ, a, b) <= allowed)
            if i == j:
                linked &= ~np.eye(len(a), dtype=bool)
            if block is not None:
                linked &= block[a][:, None] != block[b][None, :]
            if linked.any():
                yield a, b, linked


def _common(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of two groups of sets of small integers."""

    def entries(rows):
        return np.repeat(np.arange(len(rows)), [len(sets[r]) for r in rows]), np.concatenate([sets[r] for r in rows])

    (row_a, code_a), (row_b, code_b) = entries(a), entries(b)
    both = np.intersect1d(code_a, code_b)
    total = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(both), columns):
        part = both[at : at + columns]
        dense = []
        for rows, row, code in ((a, row_a, code_a), (b, row_b, code_b)):
            place = np.minimum(np.searchsorted(part, code), len(part) - 1)
            hit = part[place] == code
            one = np.zeros((len(rows), len(part)), np.float32)
            one[row[hit], place[hit]] = 1
            dense.append(one)
        total += dense[0] @ dense[1].T
    return total.astype(np.int64)


_LINKS = pa.schema([("class_id", pa.int64()), ("links", pa.int64()), ("reaches", pa.int64())])


def _link_family(percent: int):
    """Task: links among the classes of one family, or across two of its blocks."""

    def run(table: pa.Table) -> pa.Table:
        ids, sizes, copies, block = (table.column(c).to_numpy() for c in ("class_id", "n", "copies", "block"))
        sets = [np.cumsum(unpack(s.as_py(), np.uint64)[0], dtype=np.uint64) for s in table.column("shared")]
        across = block if table.column("low")[0].as_py() != table.column("high")[0].as_py() else None
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for a, b, linked in linked_sets(sets, sizes, percent, across):
            links[a] += linked @ copies[b]
            if a[0] != b[0]:
                links[b] += copies[a] @ linked
            for rows, labels in zip((a, b), _labels(linked, a, b), strict=True):
                for x, y in zip(rows.tolist(), labels.tolist(), strict=True):
                    x, y = root(x), root(y)
                    if x != y:
                        parent[max(x, y)] = min(x, y)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        roots = np.array([root(i) for i in range(len(ids))])
        np.minimum.at(smallest, roots, ids)
        return pa.table([pa.array(ids), pa.array(links), pa.array(smallest[roots])], schema=_LINKS)

    return run


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link all documents whose sets of word n-grams are at least ``percent`` % similar.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored.
    Repeated rows count once, and null ids are replaced as in
    :func:`~wordloom.llm.documents.with_ids`.  Returns one row per document: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest ``doc_id``
    reachable over links, itself included) and ``n_links``.  Texts that are
    null, empty or only white space have an empty set and no links.  Equal texts
    are always linked.  A-Z counts as a-z.
    """
    parts = part_count(docs.sparkSession)
    sent = single_rows(docs.select("doc_id", "text")).select("doc_id", "text").mapInArrow(_send(words, parts), "part int, ids binary, data binary")
    shared = sent.groupBy("part").applyInArrow(_find_shared(parts), "doc_part int, is_size boolean, data binary")
    sets = shared.groupBy("doc_part").applyInArrow(_collect_sets(percent), "doc_id long, n long, digest long, prefix array<long>, shared binary")
    sets = stored(sets, "ngram-sets")

    classes = stored(sets.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")), "set-classes")
    own = sets.join(classes.select(F.col("class_id").alias("doc_id"), "copies"), "doc_id").withColumnRenamed("doc_id", "class_id")
    index = own.select("class_id", F.explode("prefix").alias("gram"))
    lists = index.groupBy("gram").agg(F.min("class_id").alias("leader"), F.max("class_id").alias("last")).where("leader != last")
    families = components(index.join(lists, "gram").where("class_id != leader").select("class_id", "leader"), "class_id", "leader")
    families = stored(families.toDF("class_id", "family"), "set-families")

    size = families.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks"))
    members = (
        families.join(size, "family")
        .withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("class_id", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(own.select("class_id", "n", "copies", "shared"), "class_id")
    )
    links = members.groupBy("family", "low", "high").applyInArrow(_link_family(percent), "class_id long, links long, reaches long")
    links = stored(links, "set-links")
    found = components(links.select("class_id", "reaches"), "class_id", "reaches").toDF("class_id", "component_id")
    counted = links.groupBy("class_id").agg(F.sum("links").alias("links"))

    answers = classes.join(counted, "class_id", "left").join(found, "class_id", "left").select(
        "digest",
        F.coalesce("component_id", "class_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return sets.select("doc_id", "n", "digest").join(answers, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents sharing at least 85 % of their four-word sequences."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)
