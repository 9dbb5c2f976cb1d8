"""Words and word sequences of whole Arrow text columns, as NumPy arrays.

A word is a maximal run of bytes other than space, tab, LF, VT, FF and CR.
These six are ASCII, so words are found in the UTF-8 bytes without decoding.
Every word gets a 64-bit hash of its bytes; sequences of words combine those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
"""Texts are handled in slices of about this many bytes, to bound memory."""

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA24BAED4963EE407)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of some consecutive texts.

    ``start`` and ``end`` are byte positions in ``data``; text ``i`` has the
    words ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self._totals = data, offsets, {}
        inside = np.zeros(len(data) + 1, bool)
        np.logical_not(_IS_SPACE[data], out=inside[:-1])
        first = inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        last = inside[:-1] & ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, fold_case: bool = False, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each word; ``fold_case`` lower-cases A-Z first.

        ``start`` and ``end`` may name other byte spans to hash, such as word ends.
        """
        start, end = self.start if start is None else start, self.end if end is None else end
        if fold_case not in self._totals:
            table = _BYTE_FOLDED if fold_case else _BYTE
            total = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(table[self.data] * _power_table(_BASE, len(self.data) + 1)[: len(self.data)], out=total[1:])
            self._totals[fold_case] = total
        total = self._totals[fold_case]
        shift = _power_table(_BASE_INVERSE, len(self.data) + 1)
        return mix((total[end] - total[start]) * shift[start])

    def strings(self, fold_case: bool = False) -> list[str]:
        """The words as Python strings."""
        raw = self.data.tobytes()
        if fold_case:
            raw = raw.translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(self.start.tolist(), self.end.tolist(), strict=True)]


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on (to the last full one)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, length):
        out *= _STEP
        out += words[k : k + n]
    return mix(out)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) of consecutive slices of a text column.

    Null texts count as empty.  A text longer than ``limit`` is a slice alone.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, ends, values = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        stop = min(stop, len(texts))
        yield row, stop, Words(data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop
