"""Approximate nearest neighbours with balanced posting lists.

Centroids of a bounded sample divide the vectors into lists.  A vector near a
boundary goes to several lists.  The centroids' neighbour graph, held in memory, is
searched for the lists of a vector or a query; lists much farther away than the
nearest are left out.  Spark joins queries and vectors by list, and lists of many
vectors are dealt out to several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.llm.graph import stored
from wordloom.sources import read_table

SAMPLE = 20_000
"""Most vectors that the centroids are fitted to."""
PER_LIST, PER_CENTROID = 1024, 16
"""The lists grow in number with the table: one for so many vectors, as long as the
sample has so many for each centroid."""
LIST_SIZE = 4096
"""Vectors of a list that one task compares."""
QUERY_BLOCK = 8192
"""Queries of a list that one task compares."""
DEGREE, ENTRIES, BEAM = 16, 16, 16
COPIES, COPY_RATIO = 2, 1.1
PROBE_RATIO = 1.3
"""A query goes to all lists within this ratio of its nearest one.  On vectors in all
directions alike, where few lists can be left out, this finds over 98 % of neighbours."""


def unit_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, unit vectors) of the vectors of a list column that have ``width`` parts.

    Null or zero vectors, and those with null or non-finite parts, are left out.
    """
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    parts = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == width)
    vectors = parts[(np.cumsum(lengths)[rows] - width)[:, None] + np.arange(width)]
    with np.errstate(all="ignore"):
        norm = np.linalg.norm(vectors, axis=1)
    good = np.isfinite(norm) & (norm > 0)
    return rows[good], vectors[good] / norm[good, None]


def _distance(score: np.ndarray) -> np.ndarray:
    """Distance of unit vectors from their cosine."""
    return np.sqrt(np.maximum(2 - 2 * score, 0))


class CentroidGraph:
    """Unit centroids, each linked to its nearest ones, with a beam search."""

    def __init__(self, sample: np.ndarray, count: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        sample = sample.astype(np.float32)
        self.centroids = sample[rng.permutation(len(sample))[:count]]
        for _ in range(12):
            nearest = np.concatenate([np.argmax(part @ self.centroids.T, axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
            order = np.argsort(nearest, kind="stable")
            first = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            mean = np.add.reduceat(sample[order], first)
            norm = np.linalg.norm(mean, axis=1, keepdims=True)
            self.centroids[nearest[order][first]] = mean / np.maximum(norm, 1e-9)
        near = self.centroids @ self.centroids.T
        np.fill_diagonal(near, -2)
        self.links = np.argsort(-near, axis=1)[:, :DEGREE]

    def search(self, queries: np.ndarray, ratio: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(lists, distances) of the ``width`` nearest centroids found for each query, nearest first.

        From some entries on, the best centroid whose links have not been followed is next,
        until all among the best ``width`` have been, or are farther than ``ratio`` times
        the nearest.
        """
        queries, n = queries.astype(np.float32), len(self.centroids)
        entries = np.unique(np.linspace(0, n - 1, min(n, ENTRIES)).astype(np.int64))
        width = max(width, len(entries))
        ids = np.full((len(queries), width), -1)
        score = np.full(ids.shape, -np.inf, np.float32)
        ids[:, : len(entries)], score[:, : len(entries)] = entries, queries @ self.centroids[entries].T
        followed = np.zeros(ids.shape, bool)
        rows = np.arange(len(queries))
        while len(rows):
            near = _distance(score[rows]) <= 1.05 * ratio * _distance(score[rows].max(axis=1, keepdims=True)) + 1e-3
            open_ = near & ~followed[rows]
            going = open_.any(axis=1)
            rows, open_ = rows[going], open_[going]
            at = np.argmax(np.where(open_, score[rows], -np.inf), axis=1)
            followed[rows, at] = True
            fresh = self.links[ids[rows, at]]
            value = np.einsum("bmd,bd->bm", self.centroids[fresh], queries[rows])
            value[(fresh[:, :, None] == ids[rows][:, None, :]).any(axis=2)] = -np.inf  # known already
            every = np.concatenate([score[rows], value], axis=1)
            best = np.argpartition(-every, width - 1, axis=1)[:, :width]
            score[rows] = np.take_along_axis(every, best, axis=1)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], fresh], axis=1), best, axis=1)
            followed[rows] = np.take_along_axis(np.concatenate([followed[rows], np.zeros(fresh.shape, bool)], axis=1), best, axis=1)
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(ids, order, axis=1), _distance(np.take_along_axis(score, order, axis=1))


def lists_of(graph: CentroidGraph, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, lists) that hold each vector: its nearest, and near a boundary the next."""
    lists, away = graph.search(unit, COPY_RATIO, BEAM)
    row, place = np.nonzero((away[:, :COPIES] <= np.maximum(COPY_RATIO * away[:, :1], 1e-3)) & (lists[:, :COPIES] >= 0))
    return row, lists[row, place]


def lists_to_search(graph: CentroidGraph, unit: np.ndarray, sizes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, lists) to search for each query's ``k`` neighbours.

    These are the lists within ``PROBE_RATIO``, and further ones while the nearer ones
    have too few vectors.  ``sizes`` are the vectors of each list.
    """
    lists, away = graph.search(unit, PROBE_RATIO, len(sizes))
    near = (away <= np.maximum(PROBE_RATIO * away[:, :1], 1e-3)) & (lists >= 0)
    enough = COPIES * (k + 1)  # a vector may be in several lists, and the query may be one
    held = (sizes[lists] * near).sum(axis=1)
    row, place = np.nonzero(near & (held >= enough)[:, None])
    found = [(row, lists[row, place])]
    for row in np.flatnonzero(held < enough):
        order = np.argsort(-(graph.centroids @ unit[row].astype(np.float32)), kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        chosen = order[(before < enough) | np.isin(order, lists[row][near[row]])]
        found.append((np.full(len(chosen), row), chosen))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _assign(width: int, choose):
    """Task: a row for every list that ``choose`` gives for a usable vector."""

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                rows, unit = unit_rows(batch.column("embedding"), width)
                if len(rows):
                    row, lists = choose(unit)
                    picked = pa.array(rows[row])
                    yield pa.record_batch([batch.column("vec_id").take(picked), batch.column("embedding").take(picked), pa.array(lists.astype(np.int32))], names=["vec_id", "embedding", "list"])

    return run


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def best_of(q: np.ndarray, q_ids: np.ndarray, v: np.ndarray, v_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, vector ids, cosines) of the ``k`` vectors nearest to each query."""
    rough = q @ v.T
    rough[q_ids[:, None] == v_ids[None, :]] = -2
    least = np.partition(rough, -k, axis=1)[:, -k] if len(v) > k else np.full(len(q), -2.0)
    row, place = np.nonzero((rough >= least[:, None] - 1e-9) & (rough > -2))
    # Summed part by part, so that equal vectors get equal scores; in portions, as there may be many.
    score = np.concatenate([np.zeros(0), *((q[row[a : a + 65536]] * v[place[a : a + 65536]]).sum(axis=1) for a in range(0, len(row), 65536))])
    order = np.lexsort((v_ids[place], -score, row))
    row, place, score = row[order], place[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return q_ids[row[kept]], v_ids[place[kept]], score[kept]


def _compare(width: int, k: int):
    """Task: a block of queries against a part of a list."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            (q_rows, q), (v_rows, v) = (unit_rows(t.column("embedding").combine_chunks(), width) for t in (queries, vectors))
            q_ids, v_ids = queries.column("vec_id").to_numpy()[q_rows], vectors.column("vec_id").to_numpy()[v_rows]
            out += [best_of(q[a : a + 512], q_ids[a : a + 512], v, v_ids, k) for a in range(0, len(q), 512)]
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], schema=_FOUND)

    return run


def _list_sizes(rows: DataFrame, graph: CentroidGraph) -> np.ndarray:
    """Rows of every list."""
    sizes = np.zeros(len(graph.centroids), np.int64)
    for row in rows.groupBy("list").count().collect():
        sizes[row.list] = row["count"]
    return sizes


def _dealt(rows: DataFrame, parts: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` with their part ``own`` of their list, once for each part ``other`` of it."""
    placed = rows.join(F.broadcast(parts), "list")
    mine, others = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"), F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
    return placed.select("vec_id", "embedding", "list", mine.alias(own), others.alias(other))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, found through posting lists.

    Both tables have ``vec_id`` (integer, unique) and ``embedding`` (array of numbers);
    a vector isn't compared with the query of the same id, and repeated rows count once.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go by
    the smaller id.  Every query gets ``k`` neighbours if there are as many.  Left out are
    rows without an id, vectors that are null, zero or hold null or non-finite parts, and
    those of another length than most (of equally frequent ones, the longest stays).
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id IS NOT NULL AND size(embedding) > 0") for t in (vectors, queries))
    lengths = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if lengths is None:
        return none
    total, width = lengths.n, lengths.width
    vectors, queries = (t.where(F.size("embedding") == width) for t in (vectors, queries))
    picked = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    _, sample = unit_rows(picked.column("embedding").combine_chunks(), width)
    if not len(sample):
        return none
    graph = spark.sparkContext.broadcast(CentroidGraph(sample, max(1, min(total // PER_LIST, len(sample) // PER_CENTROID))))

    kind = f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, list int"
    posted = stored(vectors.mapInArrow(_assign(width, lambda unit: lists_of(graph.value, unit)), kind), "posting-lists")
    sizes = _list_sizes(posted, graph.value)
    asked = stored(queries.mapInArrow(_assign(width, lambda unit: lists_to_search(graph.value, unit, sizes, k)), kind), "list-searches")
    parts = [(i, -(-n // LIST_SIZE), -(-q // QUERY_BLOCK)) for i, (n, q) in enumerate(zip(sizes.tolist(), _list_sizes(asked, graph.value).tolist(), strict=True)) if n and q]
    if not parts:
        return none
    posted, asked = (_dealt(rows, spark.createDataFrame(parts, "list int, shards int, blocks int"), *to) for rows, to in ((posted, ("shard", "block")), (asked, ("block", "shard"))))
    keys = ["list", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(posted.groupBy(*keys)).applyInArrow(_compare(width, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
