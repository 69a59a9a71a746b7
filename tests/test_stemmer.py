"""Porter2 stems of known words, alone and through the Spark UDFs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from affinity.functions.porter2 import stem
from affinity.functions.stemming import stem_token, stem_tokens

KNOWN = {
    "Running": "run", "ponies": "poni", "ties": "tie", "skies": "sky", "dying": "die",
    "news": "news", "generously": "generous", "very": "veri", "running dogs": "running dog",
    "caresses": "caress", "cries": "cri", "hopping": "hop", "hoping": "hope",
    "relational": "relat", "conditional": "condit", "agreed": "agre", "feed": "feed",
    "national": "nation", "communication": "communic", "generate": "generat",
    "hopeful": "hope", "goodness": "good", "electrical": "electr", "adjustable": "adjust",
    "controll": "control", "knightly": "knight", "bowdlerize": "bowdler", "year": "year",
    "yelling": "yell", "enjoying": "enjoy", "abilities": "abil", "probably": "probabl",
    "traditional": "tradit", "fluently": "fluentli", "flying": "fli", "city": "citi",
    "innings": "inning", "’tis": "tis", "": "", "a": "a", "42": "42",
}


@pytest.mark.parametrize("word,expected", sorted(KNOWN.items()))
def test_known_stems(word, expected):
    assert stem(word) == expected


def test_stem_udfs_match_python(spark):
    words = sorted(KNOWN)
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.s for r in df.select("w", stem_token(F.col("w")).alias("s")).collect()}
    assert got == {w: stem(w) for w in words}
    lists = spark.createDataFrame([(words,), ([],), (None,)], "ws array<string>")
    out = lists.select(stem_tokens(F.col("ws")).alias("s")).collect()
    assert out[0].s == [stem(w) for w in words]
    assert out[1].s == []
    assert out[2].s is None
