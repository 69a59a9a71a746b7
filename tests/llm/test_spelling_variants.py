"""Spelling variants in small texts made up for the test, against all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from affinity.llm import spelling_variants
from affinity.llm.spelling_variants import group_variants


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def mistyped(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("aeé")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:],
                       word[:at] + letter + word[at + 1:]])


def plain_variants(words: Counter) -> dict:
    n = {w: c for w, c in words.items() if len(w) >= 7 and c >= 2}
    out = {}
    for w in n:
        near = [v for v in n if abs(len(v) - len(w)) < 2 and edits(v, w) == 1]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form = best if best and n[best] >= 10 * n[w] else None
        out[w] = (form, n[w], len(near), n.get(form))
    return out


def check(spark, monkeypatch, lookups: int) -> None:
    monkeypatch.setattr(spelling_variants, "LOOKUPS", lookups)
    rng = random.Random(8)
    words = Counter()
    for base in ("landscape", "landscapes", "harmony", "harmonía", "éclairage", "aaaaaaaa", "abababab"):
        variants = [mistyped(rng, base) for _ in range(12)]
        variants += [mistyped(rng, v) for v in variants]
        words += Counter(dict.fromkeys(variants, 3)) + Counter({base: 40, variants[0]: 400})
    many = [w for w, c in words.items() for _ in range(c)]
    rng.shuffle(many)
    rows = [(" ".join(many[i::50]).replace("l", "L"), "x", 1) for i in range(50)]
    docs = spark.createDataFrame(rows, "text string, word string, n int")
    want = plain_variants(words)
    got = group_variants(docs).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(want)
    for r in got:
        last = r.word
        while want[last][0]:
            last = want[last][0]
        assert r.root == last
    assert any(r.root not in (r.word, r.form) for r in got)


def test_variants_equal_all_pairs(spark, monkeypatch):
    check(spark, monkeypatch, 4096)


def test_long_lists_are_shared_by_several_tasks(spark, monkeypatch):
    check(spark, monkeypatch, 3)


def test_odd_rows(spark):
    rows = [(None,), ("",), ("12 34 \n",), ("Morning morning",), ("ÉCOLIER écolier",)]
    docs = spark.createDataFrame(rows, "text string")
    got = group_variants(docs).collect()
    assert [tuple(r) for r in got] == [("morning", None, "morning", 2, 0, None)]
    assert group_variants(docs.limit(0)).count() == 0
