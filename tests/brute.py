"""Plain-Python statements of the text rules, used as brute-force oracles."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

WS = " \t\n\x0b\f\r"


def java_split(s: str, sep_chars: str) -> list[str]:
    """Java ``Pattern.split`` on a one-character class: trailing empties dropped."""
    if s == "":
        return [""]
    parts = re.split("[" + re.escape(sep_chars) + "]", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def space_words(line: str) -> list[str]:
    return java_split(line, " ")


def tokens(text: str) -> list[str]:
    return java_split(text.lower(), WS)


def file_lines(content: bytes) -> list[str]:
    if len(content) == 0:
        return []
    text = content.decode("utf-8", "replace")
    text = re.sub(r"(?:\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", text)


def java_trim(text: str) -> str:
    chars = "".join(chr(c) for c in range(0x21))
    return text.strip(chars)


def table(folder: str, name: str):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 (x86) of ``data``."""
    c1, c2, m32 = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data)
    body = n - n % 4

    def mix(k):
        k = (k * c1) & m32
        k = ((k << 15) | (k >> 17)) & m32
        return (k * c2) & m32

    for i in range(0, body, 4):
        h ^= mix(int.from_bytes(data[i : i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & m32
        h = (h * 5 + 0xE6546B64) & m32
    tail = data[body:]
    if tail:
        h ^= mix(int.from_bytes(tail, "little"))
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & m32
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & m32
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(term: str, n: int = 1000) -> int:
    return murmur3_32(term.encode("utf-8")) % n
