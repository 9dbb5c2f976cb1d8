"""Shuffles of very many small integers as packed blocks.

A row per n-gram costs Spark far more in row headers, sorting and code than the
few bytes it holds.  Map tasks therefore sort their keys, cut them at fixed key
ranges and send one compressed block for each range; Spark groups the blocks of
a range in one task, which sees every occurrence of its keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import SparkSession

BLOCK = pa.schema([("part", pa.int32()), ("data", pa.binary())])
BLOCK_DDL = "part int, data binary"


def part_count(spark: SparkSession) -> int:
    """Key ranges to use: as many as the session has shuffle partitions."""
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as one compressed block, byte plane by byte plane."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.dtype.itemsize).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(data: bytes, *types) -> list[np.ndarray]:
    """The columns of a block made by :func:`pack`."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    sizes = [np.dtype(t).itemsize for t in types]
    n, at, out = len(raw) // sum(sizes), 0, []
    for t, size in zip(types, sizes, strict=True):
        out.append(np.ascontiguousarray(raw[at : at + n * size].reshape(size, n).T).view(t).ravel())
        at += n * size
    return out


def pack_sorted(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Like :func:`pack`, storing the ascending unsigned ``keys`` as differences."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)), *columns)


def unpack_sorted(data: bytes, *types) -> list[np.ndarray]:
    keys, *rest = unpack(data, *types)
    return [np.cumsum(keys, dtype=keys.dtype), *rest]


def range_blocks(keys: np.ndarray, parts: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Blocks of ``keys`` (64-bit hashes, any order) and their columns by key range."""
    if columns:
        order = np.argsort(keys)
        keys, columns = keys[order], [c[order] for c in columns]
    else:
        keys = np.sort(keys)
    width = (1 << 64) // parts + 1
    cuts = np.searchsorted(keys, np.array([i * width for i in range(1, parts)], np.uint64))
    cuts = [0, *cuts.tolist(), len(keys)]
    found = [(p, pack_sorted(keys[a:b], *(c[a:b] for c in columns))) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pa.record_batch([pa.array([p for p, _ in found], pa.int32()), pa.array([d for _, d in found], pa.binary())], schema=BLOCK)


def merged(table: pa.Table, *types) -> list[np.ndarray]:
    """All blocks of one range together (not sorted across blocks)."""
    blocks = [unpack_sorted(d.as_py(), *types) for d in table.column("data")]
    return [np.concatenate(c) for c in zip(*blocks, strict=True)]
