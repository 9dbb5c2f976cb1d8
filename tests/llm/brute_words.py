"""Plain Python versions of word rules, for comparison on small tables."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def words(text: str | None, fold: bool = False) -> list[str]:
    text = text or ""
    return WORD.findall(text.translate(FOLD) if fold else text)


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    found = words(text, fold=True)
    if not found:
        return set()
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))}
