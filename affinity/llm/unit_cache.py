"""Remember the token ids of text units, so that each distinct unit is encoded once.

The byte-level split pattern never joins a character to a following single space,
so a text can be cut before each single space and every unit encoded by itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from struct import pack

_WIDE_SPACE = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<!\s) (?!\s)")


class UnitCache:
    """Encodes texts to little-endian 32-bit ids through ``encode(list of strings)``.

    Up to twice ``limit`` units are remembered, which bounds the memory of a worker;
    beyond that, those not used of late are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], limit: int = 300_000):
        self._encode = encode
        self._limit = limit
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _learn(self, units: set[str]) -> None:
        if len(self._recent) > self._limit:
            self._recent, self._older = {}, self._recent
        new = []
        for unit in units:
            if (ids := self._older.get(unit)) is None:
                new.append(unit)
            else:
                self._recent[unit] = ids
        for unit, ids in zip(new, self._encode([" " + u for u in new])):
            self._recent[unit] = pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        """The ids of one whole text, four bytes each."""
        first, *rest = _SINGLE_SPACE.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        found = list(map(self._recent.get, rest))
        if None in found:
            self._learn({u for u, ids in zip(rest, found) if ids is None})
            recent = self._recent
            found = [recent[u] if ids is None else ids for u, ids in zip(rest, found)]
        head = next(iter(self._encode([first]))) if first else []
        return pack(f"<{len(head)}I", *head) + b"".join(found)
