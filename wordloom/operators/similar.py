"""Each document's most similar others by the cosine of their term weights, exactly.

Documents are packed into blocks, and every block meets every other one.  A pair of
blocks is compared as a whole: terms that are common in both as a matrix product, the
others where two documents share them.  Of each comparison only the best partners leave
the task, so what is stored grows with the documents and not with their pairs.
Documents with equal weights are compared once and share their answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wordloom.runtime import ensure_checkpoint_dir, target_partitions

FIRST_PARTNERS = 1000
"""Partners that each document of a block is held against first, to learn what similarity to expect.

Changes the work, never the answers."""
DECIMALS = 12
SLACK = 1e-9
"""Room for rounding in bounds."""
BLOCK = 1000
"""Documents in a block."""
BLOCKS_AT_ONCE = 8
"""Blocks that a task holds to compare others with."""
MEETINGS = 1 << 22
"""Shared terms of document pairs that are added up at once."""


def _pack(size: int):
    """Task: blocks of ``size`` documents, each as its terms in order with the documents that have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                vectors = batch.column("vector")
                entries = vectors.flatten()
                length = vectors.value_lengths().to_numpy(zero_copy_only=False)
                term = entries.field("term").to_numpy(zero_copy_only=False)
                weight = entries.field("w").to_numpy(zero_copy_only=False) / np.repeat(batch.column("length").to_numpy(), length)
                doc = np.repeat(np.arange(len(length), dtype=np.int32), length)
                order = np.argsort(term, kind="stable")
                terms, count = np.unique(term[order], return_counts=True)
                packed = (batch.column("id").to_numpy(), count, doc[order], weight[order])
                columns = [pa.array([terms], pa.list_(entries.field("term").type)), *(pa.array([x.tobytes()], pa.binary()) for x in packed)]
                yield pa.record_batch(columns, names=["terms", "ids", "counts", "docs", "weights"])

    return run


def _unpack(batch: pa.RecordBatch, side: str, row: int) -> tuple[np.ndarray, ...]:
    """Terms, ids, number of documents by term, documents and weights of a packed block."""
    terms = batch.column(f"{side}_terms")[row].values.to_numpy(zero_copy_only=False)
    kinds = {"ids": np.int64, "counts": np.int64, "docs": np.int32, "weights": np.float64}
    return terms, *(np.frombuffer(batch.column(f"{side}_{c}")[row].as_buffer(), kind) for c, kind in kinds.items())


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def block_cosines(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> np.ndarray:
    """Cosines of all documents of block ``a`` (rows) with all of ``b`` (columns)."""
    rows, columns = len(a[1]), len(b[1])
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    start_a, start_b = (np.cumsum(x[2])[at] - x[2][at] for x, at in ((a, at_a), (b, at_b)))
    n_a, n_b = a[2][at_a], b[2][at_b]
    # A product costs the same for any term; meetings pay only where few documents share it.
    common = n_a * n_b > rows * columns / 200
    sides = []
    for block, start, n, size in ((a, start_a, n_a, rows), (b, start_b, n_b, columns)):
        taken = _ranges(start[common], n[common])
        side = np.zeros((size, common.sum()))
        side[block[3][taken], np.repeat(np.arange(common.sum()), n[common])] = block[4][taken]
        sides.append(side)
    found = sides[0] @ sides[1].T
    start_a, start_b, n_a, n_b = (x[~common] for x in (start_a, start_b, n_a, n_b))
    part = np.cumsum(n_a * n_b) // MEETINGS
    for p in np.unique(part):
        s_a, s_b, m_a, m_b = (x[part == p] for x in (start_a, start_b, n_a, n_b))
        one, width = _ranges(s_a, m_a), np.repeat(m_b, m_a)
        other = _ranges(np.repeat(s_b, m_a), width)
        one = np.repeat(one, width)
        cell = a[3][one].astype(np.int64) * columns + b[3][other]
        found += np.bincount(cell, a[4][one] * b[4][other], rows * columns).reshape(rows, columns)
    return found


def _best(k: int):
    """Task: the ``k`` best partners of each document among those its block meets here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = _unpack(batch, "a", row), _unpack(batch, "b", row)
                cosines = block_cosines(a, b)
                cosines[a[1][:, None] == b[1]] = 0
                none = np.zeros(0, np.int64)
                ids, doc, partner, cosine, least = known.get(a[1][0], (a[1], none, none, np.zeros(0), np.zeros(len(a[1]))))
                first = cosines[:, :FIRST_PARTNERS]
                if first.shape[1] >= k and not len(doc):
                    least = np.partition(first, -k, axis=1)[:, -k]
                near, column = np.nonzero((cosines > 0) & (cosines >= least[:, None] - SLACK))
                doc, partner = np.append(doc, near), np.append(partner, b[1][column])
                cosine = np.append(cosine, np.round(cosines[near, column], DECIMALS))
                order = np.lexsort((partner, -cosine, doc))
                doc, partner, cosine = doc[order], partner[order], cosine[order]
                place = np.arange(len(doc)) - np.searchsorted(doc, doc)
                last = place == k - 1
                least = least.copy()
                least[doc[last]] = cosine[last]
                known[ids[0]] = ids.copy(), doc[place < k], partner[place < k], cosine[place < k], least
        for ids, doc, partner, cosine, _ in known.values():
            yield pa.record_batch([pa.array(ids[doc]), pa.array(partner), pa.array(cosine)], names=["a", "b", "cosine"])

    return run


def most_similar(weights: DataFrame, key: str, term: str, weight: str, k: int = 5) -> DataFrame:
    """``key``, ``rank``, ``neighbour`` and ``cosine`` of the ``k`` documents most like each.

    ``weights`` has one row for each ``term`` of a document, with a ``weight`` of at least
    0.  Equal cosines go by the smaller key; documents without weight take no part.
    Cosines are rounded to 12 decimals.
    """
    ensure_checkpoint_dir(weights.sparkSession)
    rows = weights.where(F.col(weight) > 0).select(F.col(key).alias("key"), F.struct(F.col(term).alias("term"), F.col(weight).alias("w")).alias("row"))
    docs = rows.groupBy("key").agg(F.sort_array(F.collect_list("row")).alias("vector"))
    docs = docs.withColumn("name", F.sha2(F.to_json("vector"), 256)).checkpoint()
    texts = docs.groupBy("name").agg(F.min("key").alias("head"), F.first("vector").alias("vector"))
    # Numbers in the order of keys, so that the smaller number wins among equal cosines.
    texts = texts.sort("head").withColumn("id", F.monotonically_increasing_id()).checkpoint()

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, r: total + r["w"] * r["w"]))
    term_type = texts.schema["vector"].dataType.elementType["term"].dataType.simpleString()
    packed = texts.select("id", length.alias("length"), "vector").mapInArrow(_pack(BLOCK), f"terms array<{term_type}>, ids binary, counts binary, docs binary, weights binary").checkpoint()
    blocks = packed.count()
    one, other = (packed.select(*(F.col(c).alias(f"{side}_{c}") for c in packed.columns)) for side in "ab")
    one = one.repartition(max(1, min(blocks, target_partitions(weights.sparkSession))))
    met = one.crossJoin(other.repartition(-(-blocks // BLOCKS_AT_ONCE) or 1))
    cosines = met.mapInArrow(_best(k), "a long, b long, cosine double").checkpoint()

    heads = texts.select(F.col("id").alias("b"), "head", "name")
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "head")
    near = cosines.join(heads, "b").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    near = near.select("a", "name", "cosine").unionByName(texts.select(F.col("id").alias("a"), "name", F.lit(1.0).alias("cosine")))

    # Of each group of equal documents, no answer needs more than its first k + 1.
    copies = docs.select("name", "key").withColumn("place", F.row_number().over(Window.partitionBy("name").orderBy("key"))).where(F.col("place") <= k + 1)
    answer = F.struct((-F.col("cosine")).alias("far"), F.col("key").alias("neighbour"))
    answers = near.join(copies, "name").groupBy(F.col("a").alias("id")).agg(F.sort_array(F.collect_list(answer)).alias("answers"))
    answers = answers.join(texts.select("id", "name"), "id").select("name", "answers")
    own = F.filter("answers", lambda x: x["neighbour"] != F.col("key"))
    # Documents that share no term have a cosine of 0; the first ones fill short answers.
    some = F.array(*(F.lit(r.key) for r in docs.select("key").sort("key").limit(2 * k).collect())).cast(ArrayType(docs.schema["key"].dataType))
    unlike = F.array_except(some, F.array_append(F.transform(own, lambda x: x["neighbour"]), F.col("key")))
    own = F.slice(F.concat(own, F.transform(unlike, lambda other: F.struct(F.lit(0.0).alias("far"), other.alias("neighbour")))), 1, k)
    found = docs.select("key", "name").join(answers, "name").select("key", F.posexplode(own).alias("place", "answer"))
    return found.select(F.col("key").alias(key), (F.col("place") + 1).alias("rank"), F.col("answer.neighbour").alias("neighbour"), F.abs("answer.far").alias("cosine"))
