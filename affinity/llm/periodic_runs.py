"""Passages that repeat themselves at once: "la la la", a list pasted three times over.

A run is a stretch of words that equals itself shifted by its period, at least twice
as long as the period and as long as it can be.  Shifted by its period it overlaps
itself in half its length or more, so every run leaves at least two equal k-grams, as
many words apart as its period:

1. The k-grams of a document are indexed, and occurrences of the same one are paired.
   ``k`` doubles with the distance looked at, as longer periods guarantee longer
   overlaps; only k-grams that repeat are looked at again.
2. A pair is a seed on the diagonal of its distance ("lag") and is extended both ways.
   A table of how far each lag is covered stops a stretch from being extended twice.

Where a k-gram overlaps itself it lies in a run of a shorter period that is already
known, and pairs within that run are left out.  So a word repeated a million times
takes about as many steps as a million different ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.words import mix, runs

#: Shorter runs are ordinary language.
LEAST_WORDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)),
                     ("collapsed", pa.large_string())])


def _seeds(name: np.ndarray, at: np.ndarray, k: int, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """(lag, position) of pairs of equal k-grams less than 2k apart, by lag and position.

    ``at`` holds the positions, those of equal ``name`` together and ascending.  Lags
    below k belong to shorter k-grams, except in the ``first`` call.
    """
    new = np.append(True, name[1:] != name[:-1])
    group = np.cumsum(new)
    # Occurrences up to k/2 apart overlap in one run of that period: a chain.
    linked = ~new[1:] & (at[1:] - at[:-1] <= k // 2)
    links = np.cumsum(np.append(True, ~linked))
    # Any pair can be slid along both chains until one of them ends.
    last = np.flatnonzero(np.append(~linked, True))
    span = int(at.max()) + 4 * k
    key = group * span + at
    nearest = 1 if first else k
    pairs = []
    for low, high in ((nearest, 2 * k), (1 - 2 * k, 1 - nearest)):
        begin = np.searchsorted(key, key[last] + low)
        count = np.searchsorted(key, key[last] + high) - begin
        one = np.repeat(last, count)
        other = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
        apart = links[one] != links[other]
        pairs.append((one[apart], other[apart]))
    if first:
        inside = np.flatnonzero(linked)
        pairs.append((inside, inside + 1))
    one, other = (at[np.concatenate(p)] for p in zip(*pairs))
    lag, start = np.abs(other - one), np.minimum(one, other)
    order = np.lexsort((start, lag))
    return lag[order], start[order]


def _equal_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    size, at, width = min(len(a), len(b)), 0, 32
    while at < size:
        differ = a[at:min(at + width, size)] != b[at:min(at + width, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, width = at + len(differ), width * 2
    return size


def maximal_runs(words: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, end, period) of every run in ``words``, sorted by start and period.

    ``owner`` numbers the document of each word; between two documents lies a word that
    occurs nowhere else.
    """
    k = (least + 1) // 2
    found: dict[tuple[int, int], int] = {}
    if len(words) < least:
        return np.empty((0, 3), np.int64)
    name = mix(owner.astype(np.uint64))[:len(words) - k + 1]
    for i in range(k):
        name = mix(name * np.uint64(3) + words[i:i + len(name)])
    at, first = np.arange(len(name)), True
    while len(at):
        own = name[at]
        order = np.argsort(own, kind="stable")
        own, at = own[order], at[order]
        same = own[1:] == own[:-1]
        repeated = np.append(same, False) | np.append(False, same)
        own, at = own[repeated], at[repeated]
        if not len(at):
            break
        lags, starts = _seeds(own, at, k, first)
        fresh = np.append(True, (lags[1:] != lags[:-1]) | (starts[1:] - starts[:-1] > k))
        covered: dict[int, int] = {}
        for lag, seed in zip(lags[fresh].tolist(), starts[fresh].tolist()) if len(lags) else ():
            if seed < covered.get(lag, 0):
                continue
            begin = seed - _equal_until(words[:seed][::-1], words[:seed + lag][::-1])
            end = seed + _equal_until(words[seed:], words[seed + lag:])
            covered[lag] = end
            if end + lag - begin >= max(least, 2 * lag):
                # A multiple of a period covers the same words; the period came first.
                found.setdefault((begin, end + lag), lag)
        # A gram of twice the length repeats only if both its halves do.
        alive = np.zeros(len(name) + k, bool)
        alive[at] = True
        at = np.sort(at)
        at = at[alive[at + k]]
        longer = name.copy()
        longer[at] = mix(name[at] * np.uint64(5) + name[at + k])
        name, k, first = longer, 2 * k, False
    out = np.array([(a, b, p) for (a, b), p in found.items()], np.int64).reshape(-1, 3)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _document_runs(texts: Sequence[str]) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """(number of words, runs, text without the repetitions) of each text."""
    # bytes.split() parts at space and \t to \r only: the characters that end a word.
    words = [t.encode("utf-8", "replace").split() for t in texts]
    sizes = np.array([len(w) for w in words])
    begins = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(words)), sizes + 1)
    codes = mix(np.arange(len(owner), dtype=np.uint64) + np.uint64(1 << 40))
    inside = np.ones(len(owner), bool)
    inside[begins + sizes] = False
    codes[inside] = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, sizes.sum()).view(np.uint64)
    found = maximal_runs(codes, owner)
    cuts = np.searchsorted(found[:, 0], np.append(begins, len(owner)))
    for i, own in enumerate(words):
        mine = found[cuts[i]:cuts[i + 1]] - [begins[i], begins[i], 0]
        if len(mine):
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, mine[:, 0] + mine[:, 2], 1)
            np.add.at(change, mine[:, 1], -1)
            own = [own[j] for j in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield int(sizes[i]), mine, b" ".join(own)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    Words are what white space separates, numbered from 0.  ``runs`` lists ``start``,
    ``length`` and smallest ``period`` of every run of 12 words or more, by start and
    period; runs may overlap.  ``collapsed`` keeps the first period of each run: the
    words that lie in no run or before the end of the first period of all runs they lie
    in, joined by single spaces.  Null and empty texts have no words, no runs and an
    empty result.  Repeated rows are treated one by one; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, part in runs(batch.column(1).to_pylist()):
                counts, found, collapsed = zip(*_document_runs(part))
                rows = np.concatenate(found)
                spans = pa.StructArray.from_arrays(
                    [pa.array(rows[:, 0]), pa.array(rows[:, 1] - rows[:, 0]), pa.array(rows[:, 2])],
                    fields=list(_RUN))
                offsets = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(part)), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), spans),
                     pa.array(collapsed, pa.large_binary()).cast(pa.large_string())], schema=_SCHEMA)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
              "collapsed string")
