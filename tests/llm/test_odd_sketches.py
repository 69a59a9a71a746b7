"""Near-duplicate groups of small texts made up for the test, against all pairs of texts."""

from __future__ import annotations

import random
import re

import numpy as np

from affinity.llm import odd_sketches
from affinity.llm.odd_sketches import near_duplicate_groups

WORDS = "red green blue stone river cloud maple otter lantern copper violet harbor".split()


def made_up(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)]


def plain_groups(texts: list[str | None]) -> list[tuple[int, int]]:
    """(number of shingles, smallest reachable text) of every text."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def copies(rng: random.Random) -> list[str | None]:
    """Texts with copies, copies of copies, and groups whose members are nearly similar enough."""
    texts: list[str | None] = [None, "", " \n", "One two", "one\ttwo", "one two three four five"]
    for _ in range(12):
        group = [made_up(rng, rng.randrange(30, 300))]
        for _ in range(rng.randrange(2, 25)):
            copy = list(rng.choice(group))
            for _ in range(rng.randrange(0, max(2, len(copy) // 50))):
                copy[rng.randrange(len(copy))] = f"changed{rng.randrange(999)}"
            group.append(copy)
        texts += [" ".join(g) for g in group]
    rng.shuffle(texts)
    return texts


def check(spark, seed: int) -> None:
    texts = copies(random.Random(seed))
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, entry int, component string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs.repartition(5)).collect()}
    for i, (size, group) in enumerate(plain_groups(texts)):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (size, group, group == i)


def test_groups_equal_all_pairs(spark):
    check(spark, 1)


def test_large_buckets_and_blocks_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(odd_sketches, "LARGEST_BUCKET", 4)
    monkeypatch.setattr(odd_sketches, "_BLOCK", 3)
    check(spark, 2)


def test_sketches_estimate_high_similarities():
    rng = np.random.default_rng(5)
    for similarity in (0.5, 0.85, 0.95):
        one = rng.integers(0, 1 << 62, (400, odd_sketches._SAMPLES)).astype(np.uint64)
        other = np.where(rng.random(one.shape) < similarity, one, one + np.uint64(1))
        apart = np.bitwise_count(odd_sketches.sketches(one) ^ odd_sketches.sketches(other)).sum(axis=1)
        assert abs(apart.mean() - odd_sketches.expected_bits(similarity)) < 2


def test_odd_rows(spark):
    rows = [(None, "no id here"), (None, "no id here"), (3, None), (4, "a b"), (4, "a b"), (5, "A  b\n"),
            (6, "word " * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id) == [
        (3, 0, 3, True), (4, 1, 4, True), (4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert near_duplicate_groups(docs.limit(0)).count() == 0
