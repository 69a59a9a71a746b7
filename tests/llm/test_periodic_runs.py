"""Periodic runs of small texts made up for the test, against a scan of every diagonal."""

from __future__ import annotations

import random

from affinity.llm.periodic_runs import find_periodic_runs

SCHEMA = "doc_id long, text string, runs string, n_words int"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(12, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def sample(rng: random.Random) -> str:
    """Few different words, often repeated as a whole, sometimes with a fault in between."""
    part = [rng.choice("abcde"[:rng.randrange(1, 6)]) for _ in range(rng.randrange(1, 30))]
    words = part * rng.randrange(1, 8)
    if rng.random() < 0.5:
        words.insert(rng.randrange(len(words)), rng.choice("abz"))
    return rng.choice([" ", "\n", " \t"]).join(words * rng.randrange(1, 3))


def test_runs_equal_a_scan_of_all_periods(spark):
    rng = random.Random(4)
    texts = [sample(rng) for _ in range(400)]
    # Fibonacci words hold runs of many periods that overlap.
    a, b = "x", "x y"
    for _ in range(9):
        a, b = b, f"{b} {a}"
    texts.append(b)
    docs = spark.createDataFrame([(i, t, "r", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for r in find_periodic_runs(docs).collect():
        words = texts[r.doc_id].split()
        runs = plain_runs(words)
        assert r.n_words == len(words)
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, " \n"), (3, "word " * 300_000),
            (4, " é 日本  😀 " * 12)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    assert find_periodic_runs(docs).count() == len(rows)
    assert all((got[i].n_words, got[i].runs, got[i].collapsed) == (0, [], "") for i in (1, 2, None))
    assert [tuple(x) for x in got[3].runs] == [(0, 300_000, 1)] and got[3].collapsed == "word"
    assert [x.period for x in got[4].runs] == [3]  # only ASCII white space parts words
    assert find_periodic_runs(docs.limit(0)).count() == 0
