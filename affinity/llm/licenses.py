"""Find license notices: exact phrases, and passages that contain most of a known notice.

A passage matches a notice when it holds at least four fifths of the notice's distinct
words.  Passages are overlapping runs of words, so line breaks play no part.  The
search is an exact set-similarity join.  Words are ordered by how rare they are in
the corpus.  A match must share one of the rarest words of both sides
(prefix filter), be long enough (length filter), and leave enough words behind the
first shared one (positional filter); only what passes is counted in full.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import materialize

CONTAINMENT = 0.8
#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening sentences of common notices.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files, to deal in the Software without restriction",
    "apache-2": "Licensed under the Apache License, Version 2.0; you may not use this file except in "
                "compliance with the License",
    "gpl": "This work is licensed under the GNU General Public License",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms "
            "of the GNU Lesser General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike International "
                "License",
}
# A word is anything but ASCII punctuation, white space and control characters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _phrase_pattern(phrase: str) -> str:
    return f"(?i)(?<!{_LETTER}){f'{_GAP}+'.join(phrase.split())}(?!{_LETTER})"


def _words_in(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, f"{_GAP}+"), "")).cast("long")


def phrase_places(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_words, n_base, first_word, last_word, base`` for every document."""
    text = F.coalesce("text", F.lit(""))
    found, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        pattern = _phrase_pattern(phrase)
        # A plain search for one word of the phrase spares most texts the pattern.
        there = F.contains(F.lower(text), F.lit(max(phrase.split(), key=len))) & F.rlike(
            text, F.lit(pattern))
        found.append(F.when(there, F.regexp_count(text, F.lit(pattern))).otherwise(0).cast("long"))
        firsts.append(F.when(there, _words_in(F.get(F.split(text, pattern, 2), F.lit(0)))))
        lasts.append(F.when(there, _words_in(F.regexp_extract(text, rf"(?s)^(.*){pattern}", 1))))
        labels.append(F.when(there, F.lit(label)))
    return docs.select(
        "doc_id", F.xxhash64(text).alias("text_key"), _words_in(text).alias("n_words"),
        sum(found[1:], found[0]).alias("n_base"), F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base"))


def _notice_words() -> dict[str, set[str]]:
    return {label: set(re.findall("[a-z0-9]+", notice.lower())) for label, notice in NOTICES.items()}


def notice_matches(docs: DataFrame) -> DataFrame:
    """``text_key, label, containment``: every notice of which some run of words holds enough.

    A run starts at every ``reach``-th word and is twice as long, so any ``reach``
    words in a row lie within one.  That is half as many again as the longest notice
    has, which leaves room for comment marks and words put in between.

    Words outside all notices can't add to an overlap, so runs are compared by the
    words that notices use.  All tables made from the notices have a few hundred rows.
    """
    notices = _notice_words()
    needed = {label: math.ceil(CONTAINMENT * len(words) - 1e-9) for label, words in notices.items()}
    reach = max(len(re.findall("[A-Za-z0-9]+", notice)) for notice in NOTICES.values()) * 3 // 2
    vocabulary = F.array(*map(F.lit, sorted(set().union(*notices.values()))))
    texts = docs.where("text is not null").select(
        F.xxhash64("text").alias("text_key"), F.split(F.lower("text"), f"{_GAP}+").alias("all"))
    texts = texts.withColumn("used", F.array_intersect("all", vocabulary))
    frequency = {r["word"]: r["count"] for r in texts.select(
        F.explode_outer("used").alias("word")).groupBy("word").count().collect()}

    # Only a text that holds enough words of a notice at all can hold them in one run.
    possible = [F.size(F.array_intersect("used", F.array(*map(F.lit, sorted(words))))) >= needed[label]
                for label, words in notices.items()]
    last = F.greatest(F.ceil(F.size("all") / reach).cast("int") - 2, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.array_intersect(
        F.slice("all", i * reach + 1, F.lit(2 * reach)), vocabulary))
    # An outer explode, as Spark would evaluate the argument of a plain one twice.
    blocks = texts.select("text_key", F.explode_outer(F.when(reduce(or_, possible), runs)).alias("words"))

    rarity = sorted(set().union(*notices.values()), key=lambda w: (frequency.get(w, 0), w))
    rank = {word: i + 1 for i, word in enumerate(rarity)}
    entries = [(label, needed[label], len(words), ranks, ranks[at], at)
               for label, words in notices.items()
               for ranks in [sorted(rank[w] for w in words)]
               for at in range(len(words) - needed[label] + 1)]
    index = docs.sparkSession.createDataFrame(
        entries, "label string, needed int, size int, notice array<int>, token int, place int")

    ordered = F.array(*map(F.lit, rarity))
    long_enough = blocks.where(F.size("words") >= min(needed.values())).select(
        "text_key",
        F.sort_array(F.transform("words", lambda w: F.array_position(ordered, w).cast("int"))).alias("ranks"))
    postings = long_enough.select("*", F.posexplode("ranks").alias("at", "token"))
    behind = F.least(F.col("size") - F.col("place"), F.size("ranks") - F.col("at"))
    candidates = postings.join(F.broadcast(index), "token").where(
        (F.col("at") <= F.size("ranks") - F.col("needed")) & (behind >= F.col("needed")))
    shared = F.size(F.array_intersect("ranks", "notice"))
    return candidates.where(shared >= F.col("needed")).groupBy("text_key", "label").agg(
        F.max(shared / F.col("size")).alias("containment"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Phrases and notices in every row of ``docs(doc_id, text)``.

    Columns: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``.  ``n_base`` counts the places of a phrase, ``first_word`` and
    ``last_word`` are the numbers of the words where the first and the last of them
    start.  ``score`` is the largest containment, and 1 where a phrase stands.  Null
    and empty texts have no words and no labels; repeated rows are scanned alike;
    other columns are ignored.
    """
    notices = materialize(notice_matches(docs)).groupBy("text_key").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    nothing = F.array().cast("array<string>")
    return phrase_places(docs).join(notices, "text_key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", nothing))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
