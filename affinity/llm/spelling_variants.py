"""Words that differ from a much more frequent one by a single letter.

Two words one edit apart agree in the first half of the shorter one or in the rest of
it, counted from the end.  Each word is therefore listed by both parts, and only words
of one list are compared.  A list is sorted (by its letters in reverse for the second
part) and scanned once for each of its words:

* The edit matrix between the word and the list needs three cells a row, as more
  than one edit is of no interest.  Rows of letters that the next word of the list
  shares with the one before are kept.
* Once all three cells exceed one edit, every word with the same beginning is skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.session import materialize

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How much more frequent than a variant its usual form must be.
FORM_RATIO = 10
_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_HELD_WORDS = 200_000
#: Words of one list that are looked up in one task; all tasks of a list hold it whole.
LOOKUPS = 4096
_END = "\U0010FFFF"


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs, A to Z in lower case."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(_WORD.findall(text))
                if len(held) > _HELD_WORDS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held = Counter()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    lower = F.translate("word", "".join(map(chr, _UPPER)), "".join(map(chr, _UPPER.values())))
    return (docs.select("text").where("text is not null").mapInPandas(count, "word string, n long")
            .groupBy(lower.alias("word")).agg(F.sum("n").alias("n")))


def one_edit_apart(words: list[str], shared: int, lookups: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs (i, j), i < j, of ``words`` one edit apart, for every i in ``lookups``.

    ``words`` are sorted and distinct and agree in their first ``shared`` letters.
    """
    common = [shared]
    for a, b in zip(words, words[1:]):
        n, least = shared, min(len(a), len(b))
        while n < least and a[n] == b[n]:
            n += 1
        common.append(n)
    deepest = max(map(len, words)) + 1
    for i in lookups:
        size = len(words[i])
        letters = words[i] + "\0\0"
        # Edits between the first d letters of a listed word and d-1, d, d+1 of this one.
        rows = [(1, 0, 1)] * deepest
        j = i + 1
        while j < len(words):
            word, d = words[j], common[j]
            short, even, long = rows[d]
            while d < len(word):
                letter = word[d]
                short = min(short + (letters[d - 1] != letter), even + 1)
                even = min(even + (letters[d] != letter), long + 1, short + 1)
                long = min(long + (letters[d + 1:d + 2] != letter), even + 1)
                d += 1
                if short > 1 and even > 1 and long > 1:
                    j = bisect_left(words, word[:d] + _END, j + 1)
                    break
                rows[d] = (short, even, long)
            else:
                if -1 <= size - d <= 1 and (short, even, long)[size - d + 1] == 1:
                    yield i, j
                j += 1


def _lists(words: DataFrame) -> DataFrame:
    """``part, size, side, entry, n, own, task``: the lists that each word stands in.

    ``size`` is the length of the shorter word of a pair, so a word also stands in the
    lists of the next shorter words.  Lists of more than LOOKUPS words are given to
    several tasks, each of which looks up the words whose ``own`` number is its own.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    placed = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1))).where(
        F.col("size") >= LEAST_LETTERS)
    sides = [placed.select(F.substring(entry, F.lit(1), length).alias("part"), "size",
                           F.lit(side).alias("side"), entry.alias("entry"), "n")
             for side, entry, length in ((0, F.col("word"), half),
                                         (1, F.reverse("word"), F.col("size") - half))]
    entries = reduce(DataFrame.union, sides)
    keys = ["part", "size", "side"]
    tasks = entries.groupBy(*keys).count().where("count > 1").select(
        *keys, F.ceil(F.col("count") / LOOKUPS).cast("int").alias("tasks"))
    return (entries.join(tasks, keys)
            .withColumn("own", F.pmod(F.xxhash64("entry"), F.col("tasks")).cast("int"))
            .withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for ``words(word, n)`` with a word one edit apart.

    ``n_near`` counts them; ``best`` is a struct of the largest ``n`` among them, negated,
    and the first word in code-point order that has it.  Pairs themselves are never
    handed on, only these sums.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near: dict[str, list] = {}

        def found(word: str, other: str, n: int) -> None:
            entry = near.setdefault(word, [0, 0, ""])
            entry[0] += 1
            entry[1:] = min(entry[1:], [-n, other]) if entry[2] else [-n, other]

        def search(key: tuple, rows: list[tuple]) -> None:
            _, size, side, task = key
            half = size // 2
            entries = [r[0] for r in rows]
            lookups = [i for i, r in enumerate(rows) if r[2] == task]
            for i, j in one_edit_apart(entries, size - half if side else half, lookups):
                a, b = entries[i], entries[j]
                if min(len(a), len(b)) != size:
                    continue
                if side:
                    a, b = a[::-1], b[::-1]
                    if a[:half] == b[:half]:  # the list of beginnings has this pair
                        continue
                found(a, b, rows[j][1])
                found(b, a, rows[i][1])

        def frame() -> pd.DataFrame:
            return pd.DataFrame([(w, *e) for w, e in near.items()],
                                columns=["word", "n_near", "least", "other"])

        key, rows = None, []
        for batch in batches:
            for part, size, side, task, entry, n, own in zip(*(batch[c].tolist() for c in batch)):
                if (part, size, side, task) != key:
                    if len(rows) > 1:
                        search(key, rows)
                    key, rows = (part, size, side, task), []
                    if len(near) > _HELD_WORDS:
                        yield frame()
                        near.clear()
                rows.append((entry, n, own))
        if len(rows) > 1:
            search(key, rows)
        yield frame()

    order = ["part", "size", "side", "task"]
    found = (_lists(words).repartition(*order).sortWithinPartitions(*order, "entry")
             .select(*order, "entry", "n", "own")
             .mapInPandas(compare, "word string, n_near long, least long, other string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct("least", "other")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: where following the forms ends.

    Every step leads to a word at least FORM_RATIO times as frequent, so chains are
    short, and each round halves what is left of them.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def group_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of ``docs(text)``.

    Words are runs of Latin letters, A to Z in lower case, of 7 letters or more that
    occur twice or more (``n``).  ``n_near`` counts the words one inserted, deleted or
    replaced letter away.  ``form`` is the most frequent of them, the first in
    code-point order where several are, if it occurs ``form_n`` >= 10 * n times; else
    both are null.  ``root`` is where following the forms ends, the word itself without
    one.  Null and empty texts have no words; repeated rows count as often as they
    occur; other columns are ignored.
    """
    words = materialize(count_words(docs).where(
        (F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)))
    best_n = -F.col("best.least")
    usual = best_n >= FORM_RATIO * F.col("n")
    judged = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.other")).alias("form"), F.when(usual, best_n).alias("form_n")))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
