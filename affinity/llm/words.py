"""Vectorised word hashes of whole texts, shared by the models that count words.

A word is a run of ASCII letters and digits and of non-ASCII characters, after
lower-casing; or, where ``spaced`` is set, whatever ASCII white space separates, with
only A to Z in lower case.  Each word becomes one 64-bit hash; texts are worked through in
blocks of about a megabyte, so memory does not follow the batch or the longest
text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SPACED_BYTE = np.array([not bytes([b]).isspace() for b in range(256)])
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        table = np.full(n * 5 // 4, base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batches in slices of so many rows, so that few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def runs(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """(first text, texts) in runs of up to BLOCK_CHARS; a longer text comes alone."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if held and size + len(text) > BLOCK_CHARS:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def parts(text: str) -> Iterator[str]:
    """The text in parts of about BLOCK_CHARS, each but the last ending in a space."""
    start = 0
    while len(text) - start > BLOCK_CHARS and (cut := text.find(" ", start + BLOCK_CHARS)) >= 0:
        yield text[start:cut + 1]
        start = cut + 1
    yield text[start:]


def _block_hashes(texts: list[str], spaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    data = [p.encode("utf-8", "replace").lower() if spaced else p.lower().encode("utf-8", "replace")
            for p in texts]
    begins = np.cumsum([0] + [len(d) + 1 for d in data])[:-1]
    buf = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    inside = (_SPACED_BYTE if spaced else _WORD_BYTE)[buf]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    total = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(buf)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(buf))[starts])
    return hashes, np.diff(np.searchsorted(starts, np.append(begins, len(buf))))


def word_hashes(texts: Sequence[str | None],
                spaced: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word hashes in order, words per text) for runs of whole texts.

    Null counts as empty.  Every text lies in exactly one run.
    """
    for first, run in runs(texts):
        if len(run) == 1:
            hashes = np.concatenate([_block_hashes([p], spaced)[0] for p in parts(run[0])])
            yield first, hashes, np.array([len(hashes)])
        else:
            yield first, *_block_hashes(run, spaced)


def shingles(texts: Sequence[str | None], width: int,
             spaced: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, distinct shingle hashes, number per text) for runs of texts.

    A shingle is ``width`` words in a row.  A text of fewer words has one shingle, one
    without words has none.
    """
    for first, words, sizes in word_hashes(texts, spaced):
        found, at = [], 0
        for n in sizes:
            own = words[at:at + n]
            at += n
            words_each = min(width, n)
            rolled = np.full(n - words_each + 1 if n else 0, words_each, np.uint64)
            for k in range(words_each):
                rolled = rolled * np.uint64(0x100000001B3) + own[k:k + len(rolled)]
            found.append(np.unique(mix(rolled)))
        yield first, np.concatenate(found), np.array([len(f) for f in found])
