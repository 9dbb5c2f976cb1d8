"""Whitening of embeddings along their leading principal components.

Entries are rounded down to a fixed grid, so that sums over all vectors are exact and
equal vectors are recognised.  Spark reduces the distinct vectors to their sums and
their covariance; what comes to the caller has the size of the covariance alone.

The leading eigenvalues of the covariance come from *spectrum slicing*.  A shifted
matrix ``V - s I`` is factored into L D L^T; by Sylvester's law of inertia D has as
many positive pivots as V has eigenvalues above ``s``.  Bisection with these counts
encloses each eigenvalue, Rayleigh quotient iteration then converges to it with the
cube of the error, and two more counts certify which number it has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.graph import stored
from wordloom.sources import read_table

GRID = 256
"""Steps of the grid in a unit of an embedding's entries."""
COMPONENTS = 4

_PRECISION = 1e-13
"""Eigenvalues nearer than this part of the largest one count as equal."""
_LARGEST = 2.0**63 - 1024


def grid_rows(column: pa.Array, grid: int = GRID) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, integer vectors) of a list column, once for every length of vector.

    Each entry becomes ``floor(grid * entry)``, held within 64 bits.  Null and empty
    vectors, and those with null or non-finite entries, are left out.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    lengths = np.nan_to_num(lengths.astype(np.float64)).astype(np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null entries become NaN
    ends = np.cumsum(lengths)
    found = []
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        values = entries[(ends[rows] - width)[:, None] + np.arange(width)]
        good = np.isfinite(values).all(axis=1)
        with np.errstate(over="ignore"):
            whole = np.clip(np.floor(values[good] * grid), -_LARGEST, _LARGEST).astype(np.int64)
        found.append((rows[good], whole))
    return found


# Eigenvalues of a symmetric matrix ---------------------------------------


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of L D L^T = matrix - shift I."""
    a = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), abs(shift), np.finfo(float).tiny)
    above = 0
    for k in range(len(a)):
        pivot = a[k, k] if abs(a[k, k]) > tiny else -tiny
        above += pivot > 0
        column = a[k + 1 :, k]
        a[k + 1 :, k + 1 :] -= np.outer(column / pivot, column)
    return int(above)


def _enclose(matrix: np.ndarray, number: int, low: float, high: float, width: float) -> tuple[float, float]:
    """Narrow ``low < eigenvalue <= high`` to eigenvalue ``number`` alone, or to ``width``."""
    above_low, above_high = count_above(matrix, low), count_above(matrix, high)
    while high - low > width and (above_low != number or above_high != number - 1):
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return low, high


def _iterate(matrix: np.ndarray, shift: float, known: np.ndarray, scale: float, seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to the ``known`` vectors."""
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    best = (np.inf, shift, vector)
    for step in range(30):
        vector = vector - known.T @ (known @ vector)
        shifted = matrix - shift * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(shifted + _PRECISION * scale * np.eye(len(matrix)), vector)
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= best[0] and step > 2:
            break
        if error < best[0]:
            best = (error, value, vector)
        if step:  # the first solve only turns the vector towards the enclosed eigenvalue
            shift = value
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit vectors as rows.

    Each vector's largest entry (the first such, if several) is positive.  Eigenvalues
    that are zero to double precision are left out.
    """
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    if reach <= 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    width = _PRECISION * reach
    values, vectors = [], np.zeros((0, len(matrix)))
    floor = len(matrix) * width
    for number in range(1, min(most, count_above(matrix, floor)) + 1):
        low, high = _enclose(matrix, number, floor, reach * (1 + _PRECISION), width)
        value, vector = _iterate(matrix, (low + high) / 2, vectors, reach, number)
        while not count_above(matrix, value - 100 * width) >= number > count_above(matrix, value + 100 * width):
            if high - low <= width:
                raise ArithmeticError(f"eigenvalue {number} could not be certified")
            middle = (low + high) / 2  # the iteration went to another eigenvalue: start closer
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
            value, vector = _iterate(matrix, (low + high) / 2, vectors, reach, number)
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), vectors


# Whitening ---------------------------------------------------------------


@dataclass
class Whitening:
    """What turns grid vectors into whitened components."""

    n: int
    """Distinct vectors of the fit."""
    sums: np.ndarray
    """Their sum in each dimension."""
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, whole: np.ndarray) -> np.ndarray:
        """Whitened components of integer vectors, one column for each."""
        return (whole - self.sums.astype(np.float64) / self.n) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviation(self, whole: np.ndarray) -> np.ma.MaskedArray:
        """Exact sums of ``(n x - S)**2``; masked where they pass 64 bits."""
        n = self.n
        rough = ((whole.astype(np.float64) * n - self.sums.astype(np.float64)) ** 2).sum(axis=1)
        away = whole * np.int64(n) - np.array([int(s) % 2**64 for s in self.sums], np.uint64).view(np.int64)
        return np.ma.MaskedArray((away * away).sum(axis=1), rough >= 2.0**63 * (1 - 1e-12))


def _distinct(embeddings: DataFrame, grid: int) -> tuple[DataFrame, int]:
    """(distinct grid vectors, their length), for the most frequent length (of several, the longest)."""

    def run(batches):
        for batch in batches:
            for _, whole in grid_rows(batch.column(0), grid):
                whole = np.unique(whole, axis=0)
                yield pa.record_batch([pa.array([whole.shape[1]] * len(whole), pa.int32()), pa.array([row.tobytes() for row in whole], pa.binary())], names=["width", "x"])

    found = stored(embeddings.select("embedding").mapInArrow(run, "width int, x binary").distinct(), "grid-vectors")
    widths = found.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths.width if widths else 0
    return found.where(F.col("width") == width), width


def _moments(vectors: DataFrame, width: int, centre: np.ndarray, turn: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(sums, sums of products) of all vectors less ``centre``, turned by ``turn`` if given."""

    def run(batches):
        total = None
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, width).astype(np.float64) - centre
            x = x if turn is None else x @ turn
            part = np.vstack([x.sum(axis=0), x.T @ x])
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.repeat(np.arange(len(total)), total.shape[1])), pa.array(np.tile(np.arange(total.shape[1]), len(total))), pa.array(total.ravel())], names=["i", "j", "v"])

    cells = vectors.select("x").mapInArrow(run, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    size = width if turn is None else turn.shape[1]
    out = np.zeros((size + 1, size))
    out[cells.column("i").to_numpy(), cells.column("j").to_numpy()] = cells.column("v").to_numpy()
    return out[0], out[1:]


def _sums(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """(number, exact sums in each dimension) of all vectors."""

    def run(batches):
        n, total = 0, np.zeros(width, object)
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, width)
            high, low = x >> 32, x & 0xFFFFFFFF  # sums of halves can't pass 64 bits
            n, total = n + len(x), total + (high.sum(axis=0).astype(object) << 32) + low.sum(axis=0).astype(object)
        if n:
            yield pa.record_batch([pa.array(range(width + 1), pa.int32()), pa.array([str(v) for v in (n, *total)])], names=["i", "v"])

    rows = vectors.select("x").mapInArrow(run, "i int, v string").groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    by_place = {r.i: int(r.v) for r in rows}
    return by_place[0], np.array([by_place[i + 1] for i in range(width)], object)


def fit(embeddings: DataFrame, most: int = COMPONENTS, grid: int = GRID) -> Whitening | None:
    """Components of the distinct grid vectors in the column ``embedding``; None without any."""
    vectors, width = _distinct(embeddings, grid)
    if not width:
        return None
    n, sums = _sums(vectors, width)
    middle = np.array([int(s) // n for s in sums], np.int64)  # whole numbers keep the products exact
    rest, products = _moments(vectors, width, middle)
    rest = np.array([float(int(s) - n * int(m)) for s, m in zip(sums, middle, strict=True)]) / n
    covariance = products / n - np.outer(rest, rest)
    values, axes = leading_eigenpairs(covariance, most)
    found = Whitening(n, sums, values, axes, float(np.trace(covariance)))
    if len(values):
        shift, square = _moments(vectors, width, sums.astype(np.float64) / n, (axes / np.sqrt(values)[:, None]).T)
        found.identity_error = float(np.abs(square / n - np.outer(shift, shift) / n**2 - np.eye(len(values))).max())
    return found


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, most: int = COMPONENTS, grid: int = GRID) -> DataFrame:
    """Whitened leading components of every embedding, one row for each component.

    ``embeddings`` has ``vec_id`` (integer) and ``embedding`` (array of numbers); other
    columns are ignored.  Returns ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct grid vectors of the fit), ``deviation`` (squared distance
    from the mean, times ``n`` squared, on the grid; null beyond 64 bits), ``whitened``
    (the component at unit variance), ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the whitened fit vectors
    is from the identity).

    Left out are vectors that are null or empty, that hold null or non-finite entries,
    or that are of another length than most.  Repeated rows and null ids keep their rows,
    but equal vectors count once in the fit.  Directions without variance are no
    components, so a table of equal vectors, or an empty one, has no rows.
    """
    embeddings = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    found = fit(embeddings, most, grid)
    if found is None or not len(found.values):
        return embeddings.sparkSession.createDataFrame([], RESULT)
    width, parts = len(found.sums), len(found.values)
    explained = found.values / found.trace

    def run(batches):
        for batch in batches:
            for rows, whole in grid_rows(batch.column("embedding"), grid):
                if whole.shape[1] != width or not len(rows):
                    continue
                away = found.deviation(whole)
                size = len(rows)
                columns = [
                    batch.column("vec_id").take(pa.array(np.repeat(rows, parts))),
                    pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * parts, found.n)),
                    pa.array(np.repeat(away.data, parts), mask=np.repeat(np.ma.getmaskarray(away), parts)),
                    pa.array(found.project(whole).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * parts, found.identity_error)),
                ]
                yield pa.record_batch(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return embeddings.mapInArrow(run, RESULT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of all embeddings."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
