"""Toxicity scores from two Kneser-Ney letter models, one per class.

Each model says how probable the next letter of a word is after the four before it, one
as toxic texts have it, the other as ordinary texts do.  Both discount every count and
hand the freed probability to the next shorter context, where a letter counts by how many
different letters it follows.  From two letters of context down they share one
distribution, counted over all texts.  So expressions that labelled texts hardly show
weigh the same for both classes, and a word never seen is judged by the parts it has in
common with others.  A text's score compares its two log-likelihoods per word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.words import runs, slices

#: Labelled rows of each class that the models are fitted on, and rows that set the threshold.
MAX_PER_CLASS = 20_000
MAX_CALIBRATION = 10_000
#: Taken off each count of a class model, and off the shorter contexts' counts.
DISCOUNT = 3.0
SHORT_DISCOUNT = 0.75
_WORD = re.compile(r"[^\W_]+")
#: Letters of context that the class models begin with, and that they share.
CONTEXT, SHARED = 4, 2
#: Letters are told apart modulo this prime, so each takes 8 bits of a 64-bit code.
_SYMBOLS = 251
#: Words whose ratios a task remembers, and whose counts it gathers before handing them on.
_HELD_WORDS = 200_000
_COUNTED_WORDS = 40_000


@dataclass(frozen=True)
class Table:
    """Numbers by letter code; codes that are absent have none."""

    codes: np.ndarray
    values: np.ndarray

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which codes are known, the value of every code or 0)."""
        if not len(self.codes):
            return np.zeros(len(codes), bool), np.zeros(len(codes))
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return known, np.where(known, self.values[at], 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios (toxic over ordinary) of letters, and the score's scale.

    ``letters`` and ``contexts`` go from four letters of context to three: the ratio of a
    known letter there, and that of falling back from the context.  Without an example of
    both classes there is no threshold, and no text is called toxic.
    """

    letters: tuple[Table, ...] = ()
    contexts: tuple[Table, ...] = ()
    threshold: float = np.inf
    steepness: float = 1.0


def letter_codes(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, code of the letter and the CONTEXT before it) for every letter and word end."""
    start = "\0" * CONTEXT
    text = "".join([f"{start}{w}\1" for w in words])
    raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = np.where(raw > 1, raw % _SYMBOLS + 2, raw).astype(np.int64)
    codes = np.zeros(max(len(symbols) - CONTEXT, 0), np.int64)
    for i in range(CONTEXT + 1):
        codes = codes << 8 | symbols[i:i + len(codes)]
    owner = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
    return owner, codes[symbols[CONTEXT:] != 0]


def _last(codes: np.ndarray, letters: int) -> np.ndarray:
    """The part of the codes that holds the last so many letters."""
    return codes & ((1 << 8 * letters) - 1)


def _sums(codes: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct codes, and the sum of each count over equal ones."""
    distinct, at = np.unique(codes, return_inverse=True)
    return distinct, *(np.bincount(at, c, len(distinct)) for c in counts)


def _discounted(codes: np.ndarray, counts: np.ndarray, off: float,
                shorter: np.ndarray) -> tuple[np.ndarray, Table]:
    """Probability of each letter after its context, and what each context hands down."""
    contexts, total, freed = _sums(codes >> 8, counts, np.minimum(counts, off))
    seen = total > 0
    given = Table(contexts, np.where(seen, freed / np.maximum(total, 1e-9), 1.0))
    at = np.searchsorted(contexts, codes >> 8)
    kept = np.maximum(counts - off, 0) / np.maximum(total[at], 1e-9)
    return kept + given.values[at] * shorter, given


def _shared_chances(codes: np.ndarray, counts: np.ndarray) -> Table:
    """Probability of a letter after two others, from counts over all texts."""
    chance = np.full(1, 1 / _SYMBOLS)
    lower = np.zeros(1, np.int64)
    for letters in range(1, SHARED + 2):
        own, total = _sums(_last(codes, letters), counts)
        below = chance[np.searchsorted(lower, _last(own, letters - 1))]
        chance, _ = _discounted(own, total, SHORT_DISCOUNT, below)
        lower = own
    return Table(lower, chance)


def class_models(labelled: pd.DataFrame, corpus: pd.DataFrame) -> ToxicityModel:
    """The two models, compared, from the letter counts ``labelled(code, toxic, ordinary)``
    and, for a letter after two others in all texts, ``corpus(code, n)``."""
    classes = ("toxic", "ordinary")
    if not all(labelled[c].any() for c in classes):
        return ToxicityModel()
    labelled = labelled.sort_values("code")
    levels = [(labelled["code"].to_numpy(), [labelled[c].to_numpy(float) for c in classes])]
    for letters in range(CONTEXT, SHARED + 1, -1):
        codes, counts = levels[-1]
        shorter, *follows = _sums(_last(codes, letters), *((n > 0).astype(float) for n in counts))
        levels.append((shorter, follows))

    lower = _shared_chances(corpus["code"].to_numpy(), corpus["n"].to_numpy())
    chances = [lower.values, lower.values]
    known, contexts = [], []
    for letters, (codes, counts) in zip(range(SHARED + 2, CONTEXT + 2), reversed(levels)):
        at = np.searchsorted(lower.codes, _last(codes, letters - 1))
        off = DISCOUNT if letters > CONTEXT else SHORT_DISCOUNT
        chances, given = zip(*(_discounted(codes, n, off, c[at]) for n, c in zip(counts, chances)))
        for tables, keys, (one, other) in ((known, codes, chances),
                                           (contexts, given[0].codes, [g.values for g in given])):
            tables.insert(0, Table(keys, np.log(one / other).astype(np.float32)))
        lower = known[0]
    return ToxicityModel(tuple(known), tuple(contexts))


def word_ratios(words: Sequence[str], model: ToxicityModel) -> np.ndarray:
    """The log-likelihood ratio of each word: the sum over its letters and its end."""
    if not len(words):
        return np.zeros(0)
    owner, codes = letter_codes(words)
    total = np.zeros(len(codes))
    left = np.arange(len(codes))
    for i, (letters, contexts) in enumerate(zip(model.letters, model.contexts)):
        own = _last(codes[left], CONTEXT + 1 - i)
        known, value = letters.find(own)
        total[left] += np.where(known, value, contexts.find(own >> 8)[1])
        left = left[~known]
    return np.bincount(owner, total, len(words))


def text_ratios(texts: Sequence[str | None], model: ToxicityModel, memory: dict[str, float]) -> np.ndarray:
    """Log-likelihood ratio per word of each text; 0 for a text without words.

    ``memory`` keeps the ratios of words for the next call.
    """
    out = []
    for _, part in runs(texts):
        found = [_WORD.findall(text.lower()) for text in part]
        if len(memory) > _HELD_WORDS:
            memory.clear()
        new = [w for w in set(chain.from_iterable(found)) if w not in memory]
        memory.update(zip(new, word_ratios(new, model).tolist()))
        out += [sum(map(memory.__getitem__, words)) / max(len(words), 1) for words in found]
    return np.array(out, float)


def _letter_counts(docs: DataFrame, classes: Sequence[str], letters: int) -> DataFrame:
    """``code`` of so many letters and, by each column of ``classes``, how often its texts have it.

    A word counts once for each text that has it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Counter[str]] = [Counter() for _ in classes]

        def frame() -> pa.RecordBatch:
            words = list(set().union(*held))
            owner, codes = letter_codes(words)
            weights = (np.array([c[w] for w in words], float)[owner] for c in held)
            return pa.record_batch(dict(zip(["code", *classes], _sums(_last(codes, letters), *weights))))

        for batch in slices(batches):
            for text, group in zip(batch["text"].to_pylist(), batch["group"].to_pylist()):
                held[group].update(set(_WORD.findall(text.lower())))
                if sum(map(len, held)) > _COUNTED_WORDS:
                    yield frame()
                    for c in held:
                        c.clear()
        if any(held):
            yield frame()

    fields = ", ".join(f"{c} double" for c in classes)
    return docs.where("text is not null").select("text", "group").mapInArrow(
        count, f"code long, {fields}").groupBy("code").agg(*(F.sum(c).alias(c) for c in classes))


def fit_models(labelled: DataFrame, corpus: DataFrame) -> ToxicityModel:
    """The compared class models, from ``labelled(text, toxic)`` and ``corpus(text)``.

    Every text of the corpus counts for the shared distribution.  What reaches the driver
    is one row per distinct sequence of letters: five in the labelled texts, whose number
    the caller bounds, and three in all others.
    """
    own = _letter_counts(labelled.withColumn("group", 1 - F.col("toxic")), ["toxic", "ordinary"], CONTEXT + 1)
    shared = _letter_counts(corpus.withColumn("group", F.lit(0)), ["n"], SHARED + 1)
    return class_models(own.toPandas(), shared.toPandas())


def calibrate(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Set the threshold that errs least on ``labelled(text, toxic)``.

    The rows should not be among those the models were fitted on.  Without rows of both
    classes the model stays as it is.
    """
    rows = _ratios(labelled, model, "toxic").toPandas()
    toxic = np.sort(rows["ratio"][rows["toxic"] == 1])
    ordinary = np.sort(rows["ratio"][rows["toxic"] == 0])
    if not len(toxic) or not len(ordinary) or not model.letters:
        return model
    values = np.unique(rows["ratio"])
    cuts = np.append((values[:-1] + values[1:]) / 2, values[-1] + 1e-6)
    errors = np.searchsorted(toxic, cuts) + len(ordinary) - np.searchsorted(ordinary, cuts)
    best = cuts[errors == errors.min()]
    spread = max(np.median(toxic) - np.median(ordinary), 0.02)
    return replace(model, threshold=float(best[len(best) // 2]), steepness=float(6 / spread))


def _ratios(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """``keep`` and ``ratio`` for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory: dict[str, float] = {}
        for batch in batches:
            yield batch[list(keep)].assign(ratio=text_ratios(list(batch["text"]), shared.value, memory))

    fields = ", ".join(f"`{c}` long" for c in keep)
    return docs.select(*(F.col(c).cast("long").alias(c) for c in keep), "text").mapInPandas(
        score, f"{fields}, ratio double")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A calibrated model from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    The class models take up to MAX_PER_CLASS toxic and as many ordinary rows, and the
    threshold up to MAX_CALIBRATION others, chosen by a hash of ``doc_id``; so the labels that are joined to the texts have a known size.  Where
    those others lack a class, the fitted rows set the threshold.  The shared counts
    cover every text.  Labels that are null or name no document teach nothing; without
    labels of both classes, the model calls no text toxic.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("long").alias("toxic"))
    spare = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(5)) == 0
    order = F.xxhash64(F.lit(12), "doc_id")

    def with_text(chosen: DataFrame) -> DataFrame:
        return docs.select("doc_id", "text").where("text is not null").join(
            F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")

    if usable.where(~spare).select("toxic").distinct().count() < 2:
        return ToxicityModel()
    toxic, ordinary = (usable.where(~spare & (F.col("toxic") == c)).orderBy(order).limit(MAX_PER_CLASS)
                       for c in (1, 0))
    fitted = with_text(toxic.union(ordinary))
    model = fit_models(fitted, docs)
    judged = calibrate(model, with_text(usable.where(spare).orderBy(order).limit(MAX_CALIBRATION)))
    return judged if np.isfinite(judged.threshold) else calibrate(model, fitted)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``score`` runs from 0 to 1 and is 0.5 at the model's threshold; without a threshold it
    is 0.  Null and empty texts are as likely toxic as ordinary: their ratio is 0.
    Repeated rows are judged one by one; other columns are ignored.
    """
    z = F.lit(model.steepness) * (F.col("ratio") - F.lit(model.threshold))
    return _ratios(docs, model, "doc_id").select(
        "doc_id", (1 / (1 + F.exp(-F.greatest(F.least(z, F.lit(500.0)), F.lit(-500.0))))).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the model does not call toxic.

    Null and empty texts stay, as does every text when the model has no threshold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, float] = {}
        for batch in slices(batches):
            texts = batch.column(at).to_pylist()
            ratio = text_ratios(texts, shared.value, memory)
            empty = np.array([not t for t in texts], bool)
            yield batch.filter(pa.array((ratio < shared.value.threshold) | empty))

    return docs.mapInArrow(keep, docs.schema)
