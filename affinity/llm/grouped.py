"""Helpers for tasks that receive rows sorted by group: whole groups, links within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Each group of equal ``keys`` as one frame; the batches come sorted by them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        start = 0
        for cut in cuts:
            held.append(batch[start:cut])
            yield pd.concat(held) if len(held) > 1 else held[0]
            held, start = [], cut
        held.append(batch[start:])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def frames(rows: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pd.DataFrame]:
    """Column arrays gathered into frames of some thousand rows."""
    held: list[tuple[np.ndarray, ...]] = []
    for row in rows:
        held.append(row)
        if len(held) >= 2000:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))
            held = []
    if held:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared shingles of every left with every right set, counted exactly."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    codes, distinct = pd.factorize(np.concatenate(sets))
    often = np.bincount(codes, minlength=len(distinct)) > 1
    column = np.cumsum(often) - 1
    keep = often[codes]
    rows, columns = rows[keep], column[codes[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(left), len(right)), np.float64)
    width = 4096
    for start in range(0, int(often.sum()), width):
        a, b = np.searchsorted(columns, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        shared += part[left] @ part[right].T
    return shared


def spanning_pairs(linked: np.ndarray, left: np.ndarray,
                    right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all that ``linked`` connects: one per text at most."""
    free_left, free_right = np.ones(len(left), bool), np.ones(len(right), bool)
    for start in range(len(left)):
        frontier = [start] if free_left[start] else []
        free_left[start] = False
        while frontier:
            one = frontier.pop()
            new = np.flatnonzero(linked[one] & free_right)
            free_right[new] = False
            if len(new):
                yield np.full(len(new), left[one]), right[new]
                for other in new:
                    more = np.flatnonzero(linked[:, other] & free_left)
                    free_left[more] = False
                    frontier.extend(more)
                    if len(more):
                        yield left[more], np.full(len(more), right[other])
