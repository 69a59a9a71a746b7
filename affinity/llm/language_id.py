"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram is the product of
its letters' vectors, each shifted by its place; a text is the sum of its
trigrams, a language the sum of its texts.  A text gets the language whose sum
points most nearly the same way (largest cosine).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.words import parts, runs, slices

DIMENSIONS = 1024
UNKNOWN = "und"
#: Texts less like every language than this are noise, if they have so many letters;
#: a few words are too little to tell.
LEAST_COSINE = 0.1
JUDGED_LETTERS = 100
_SYMBOLS = 1024
_BLOCK_TEXTS = 64
_BLOCK_TRIGRAMS = 1024
_is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
_letters = np.random.default_rng(20240607).choice(
    np.array([-1, 1], np.float32), (_SYMBOLS, DIMENSIONS))
_by_place = [np.roll(_letters, shift, axis=1) for shift in (2, 1, 0)]


def _trigrams(text: str) -> np.ndarray:
    """Codes of the letter trigrams of a text; other characters part words."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter[codes]
    symbols = np.where(letter, codes % (_SYMBOLS - 1) + 1, 0).astype(np.int64)
    symbols = symbols[letter | np.append(True, letter[:-1])]  # one gap between words
    if len(symbols) < 3:
        return symbols[:0]
    return (symbols[:-2] << 20) | (symbols[1:-1] << 10) | symbols[2:]


def text_vectors(texts: list[str]) -> np.ndarray:
    """The sum of trigram vectors of each text, in double precision."""
    out = np.zeros((len(texts), DIMENSIONS))
    for first, run in runs(texts):
        for start in range(0, len(run), _BLOCK_TEXTS):
            block = run[start:start + _BLOCK_TEXTS]
            for segments in ([[p] for p in parts(block[0])] if len(block) == 1 else [block]):
                grams = [_trigrams(t) for t in segments]
                codes, distinct = pd.factorize(np.concatenate(grams))
                if not len(distinct):
                    continue
                rows = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
                counts = np.bincount(rows * len(distinct) + codes, minlength=len(grams) * len(distinct)
                                     ).reshape(len(grams), -1).astype(np.float32)
                at = first + start
                for i in range(0, len(distinct), _BLOCK_TRIGRAMS):
                    some = distinct[i:i + _BLOCK_TRIGRAMS]
                    vectors = _by_place[0][some >> 20] * _by_place[1][some >> 10 & 1023]
                    vectors *= _by_place[2][some & 1023]
                    out[at:at + len(grams)] += counts[:, i:i + _BLOCK_TRIGRAMS] @ vectors
    return out


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One prototype vector per language from all rows of ``labelled(text, lang)``.

    Rows with a null text or language teach nothing.  What reaches the driver is
    one vector per language, however many texts there are.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows in slices(batches):
            vectors = text_vectors(rows["text"].to_pylist())
            langs = np.array(rows["lang"].to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0)
        for lang, vector in sums.items():
            yield pa.record_batch({"lang": [lang] * DIMENSIONS,
                                   "place": np.arange(DIMENSIONS, dtype=np.int32),
                                   "total": np.rint(vector).astype(np.int64)})

    rows = (labelled.select("text", F.col("lang").cast("string").alias("lang"))
            .where("text is not null and lang is not null")
            .mapInArrow(bundle, "lang string, place int, total long")
            .groupBy("lang", "place").agg(F.sum("total").alias("total")).toPandas())
    profiles = {}
    for lang, group in rows.groupby("lang"):
        vector = np.zeros(DIMENSIONS)
        vector[group["place"]] = group["total"]
        if vector.any():
            profiles[lang] = vector / np.linalg.norm(vector)
    return profiles


def best_languages(texts: list[str | None],
                   profiles: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(language, cosine) of each text; ``und`` and 0 if it has no letters."""
    names = sorted(profiles)
    language = np.full(len(texts), UNKNOWN, object)
    score = np.zeros(len(texts))
    prototypes = np.array([profiles[n] for n in names]).T
    for start in range(0, len(texts) if names else 0, 1024):
        vectors = text_vectors(texts[start:start + 1024])
        length = np.linalg.norm(vectors, axis=1)
        cosine = vectors @ prototypes / np.maximum(length, 1e-9)[:, None]
        lettered = np.flatnonzero(length)
        language[start + lettered] = np.array(names, object)[cosine[lettered].argmax(axis=1)]
        score[start + lettered] = np.clip(cosine[lettered].max(axis=1), 0, 1)
    return language, score


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    ``score`` is the cosine with the language's prototype, 0 at least.  A text that
    is null or has no letters gets ``und`` and 0, as does every text when no
    language was learned.  Equal cosines go to the name first in the alphabet.
    Repeated rows are judged one by one; other columns are ignored.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            language, score = best_languages(list(batch["text"]), profiles)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": language, "score": score})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double")


def drop_unknown_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text resembles a learned language.

    A text of fewer than 100 letters stays if it has a letter.  Null and empty texts and
    those without a letter go.  Repeated rows are judged one by one.
    """
    def stays(text: str | None, score: float) -> bool:
        return score >= LEAST_COSINE or 0 < sum(map(str.isalpha, text or "")) < JUDGED_LETTERS

    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(at).to_pylist()
            _, scores = best_languages(texts, profiles)
            yield batch.filter(pa.array(list(map(stays, texts, scores)), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
