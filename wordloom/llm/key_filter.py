"""A fixed-size filter of the keys that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wordloom.llm.packed import BLOCK_DDL, merged, part_count, range_blocks

FILTER_BITS = 28
"""The filter has 2**28 slots (32 MB) however large the corpus is.  With more
repeated keys than that it lets more through; it never misses a repeated key."""

_SLOTS = pa.schema([("first", pa.int64()), ("bits", pa.binary())])


class RepeatedKeys:
    """Tells for 64-bit hashes whether they may be among the marked ones."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (self.bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0


def pack_slots(keys: np.ndarray) -> tuple[int, bytes]:
    """First byte and compressed bits of the slots of some sorted keys, at least one."""
    slots = np.unique(keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    low = int(slots[0] >> 3)
    bits = np.zeros(((slots[-1] >> 3) - low + 1) * 8, np.uint8)
    bits[slots - low * 8] = 1
    return low, zstandard.compress(np.packbits(bits).tobytes(), 1)


def join_slots(packed: Iterable[tuple[int, bytes]]) -> np.ndarray:
    """The bits of a whole filter from its packed slots."""
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for first, data in packed:
        part = np.frombuffer(zstandard.decompress(bytes(data)), np.uint8)
        bits[first : first + len(part)] |= part
    return bits


def _mark(table: pa.Table) -> pa.Table:
    keys, count = merged(table, np.uint64, np.uint32)
    order = np.argsort(keys)
    keys, count = keys[order], count[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ np.uint64(1)))
    repeated = keys[first][np.add.reduceat(count.astype(np.int64), first) > 1]
    if not len(repeated):
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.binary())], schema=_SLOTS)
    low, data = pack_slots(repeated)
    return pa.table([pa.array([low]), pa.array([data], pa.binary())], schema=_SLOTS)


def repeated_keys(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> RepeatedKeys:
    """Filter of the keys that ``keys_of`` finds at least twice in all of ``docs``."""
    parts = part_count(docs.sparkSession)

    def send(batches):
        for batch in batches:
            found = list(keys_of(batch))
            keys, count = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield range_blocks(keys, parts, count.astype(np.uint32))

    blocks = docs.mapInArrow(send, BLOCK_DDL).groupBy("part").applyInArrow(_mark, "first long, bits binary")
    return RepeatedKeys(join_slots((row.first, row.bits) for row in blocks.toLocalIterator()))
