"""The class models against a plain Kneser-Ney version, and labels that teach nothing.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from affinity.llm import language_id, toxicity
from affinity.llm.words import slices

SYLLABLES = "ka lo mi ra tes ond vu".split()


def made_up(rng: random.Random, marked: bool) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(40)]
    if marked:
        words[::8] = ["grim" + w for w in words[::8]]
    return " ".join(words)


class PlainModel:
    """Letters of one class, with dictionaries: discounts 3 and 0.75, shared after two letters."""

    def __init__(self, texts: list[str], corpus: list[str]):
        self.counts = {5: self.grams(texts, 5)}
        self.counts[4] = Counter(g[1:] for g in self.counts[5])
        self.counts |= {n: self.grams(corpus, n) for n in (1, 2, 3)}

    @staticmethod
    def grams(texts: list[str], n: int) -> Counter:
        found = Counter()
        for text in texts:
            for word in set(text.split()):
                padded = "^^^^" + word + "$"
                found.update(padded[i - n + 1:i + 1] for i in range(4, len(padded)))
        return found

    def chance(self, gram: str) -> float:
        if not gram:
            return 1 / 251
        counts, off = self.counts[len(gram)], 3 if len(gram) == 5 else 0.75
        after = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        below = self.chance(gram[1:])
        if not after:
            return below
        return (max(counts[gram] - off, 0) + sum(min(n, off) for n in after) * below) / sum(after)


def test_ratios_equal_a_plain_version(spark):
    rng = random.Random(3)
    texts = [(made_up(rng, i % 2 == 0), 1 - i % 2) for i in range(30)]
    corpus = [t for t, _ in texts] + [made_up(rng, False) for _ in range(20)]
    model = toxicity.fit_models(spark.createDataFrame(texts, "text string, toxic long"),
                                spark.createDataFrame([(t,) for t in corpus], "text string"))
    toxic, ordinary = (PlainModel([t for t, k in texts if k == c], corpus) for c in (1, 0))
    words = ["grimka", "kalo", "tesond", "grim", "vuvuvu", "zzz", "mixra"]
    for word, got in zip(words, toxicity.word_ratios(words, model)):
        padded = "^^^^" + word + "$"
        grams = [padded[i - 4:i + 1] for i in range(4, len(padded))]
        want = sum(math.log(toxic.chance(g) / ordinary.chance(g)) for g in grams)
        assert got == pytest.approx(want, abs=1e-4)


def test_without_examples_of_both_classes_nothing_is_toxic(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, made_up(rng, i < 9)) for i in range(60)] + [(99, None), (99, "")],
                                 "doc_id long, text string")
    schema = "doc_id long, toxic int"
    for labels in ([], [(i, 0) for i in range(60)], [(i, 1) for i in range(9)], [(None, 1), (500, 0), (501, 1)]):
        model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, schema))
        assert toxicity.score_toxicity(docs, model).where("predicted = 1 or score >= 0.5").count() == 0
        assert toxicity.drop_toxic(docs, model).count() == 62
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, int(i < 9)) for i in range(60)], schema))
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == set(range(9, 60)) | {99}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_short_texts_stay_in_the_language_stage(spark):
    rng = random.Random(5)
    known = [(i, made_up(rng, False), "xx") for i in range(40)]
    docs = spark.createDataFrame(known, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "Qwq.", "xx"), (2, "qpwxz " * 60, None), (3, "12 !", None), (4, None, None)],
                                docs.schema)
    kept = language_id.drop_unknown_languages(docs.union(odd), language_id.learn_languages(docs))
    assert kept.where("text in ('Qwq.')").count() == 1 and kept.count() == 41


def test_texts_are_unpacked_a_few_at_a_time():
    batches = [pa.record_batch({"text": [str(i) for i in range(n)]}) for n in (2500, 0, 3)]
    parts = list(slices(iter(batches)))
    assert max(map(len, parts)) == 1024
    assert [t for p in parts for t in p["text"].to_pylist()] == [str(i) for n in (2500, 3) for i in range(n)]
