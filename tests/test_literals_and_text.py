"""Literal-cell decoding and text functions on small invented cells."""

from __future__ import annotations

import ast
import string

from pyspark.sql import functions as F

from affinity.functions.literals import literal_names
from affinity.functions.text import analyze_text, split_words, strip_punctuation, tokenize
from affinity.operators.cleaning import crew_directors, lead_actor_names, parse_id

# Invented cells, shaped like the Python-literal lists of the catalogue and credits.
CELLS = [
    ("[{'id': 1, 'name': 'A b'}]", ["A b"]),
    ("""[{'name': "O'Hara"}]""", ["O'Hara"]),
    ("[{'name': 'k: None, z', 'p': None}]", ["k: None, z"]),
    (r"[{'name': 'a\xa0b'}]", ["a\xa0b"]),
    (r"[{'name': 'it\'s', 'flag': True, 'other': False}]", ["it's"]),
    ("[{'id': 3}, {'name': 'c'}]", ["c"]),
    ("[{'name': 'A',}, {'name': 'b,]',},]", ["A", "b,]"]),
    (r"[{'name': '\U0001F600 \\U0001F600'}]", ["\U0001F600 \\U0001F600"]),
    ("[{'name': 'A', 'ids': [1, 2], 'of': {'k': ['v', None,]}}, {'name': 'B'}]", ["A", "B"]),
    ("[{'name': 'A', 'ids': [1, 2}]", []),
    ("[{'name': 'A'} {'name': 'B'}]", []),
    ("[{'name': 'A'},,]", []),
    ("[]", []),
    ("{'name': 'solo'}", []),
    ("junk", []),
    ("nan", []),
    ("[{'name': 'cut", []),
    (None, []),
]


def test_literal_names_match_python_literals(spark):
    df = spark.createDataFrame([(c,) for c, _ in CELLS], "c string")
    got = [r.n for r in df.select(literal_names(F.col("c")).alias("n")).collect()]
    assert got == [e for _, e in CELLS]
    for cell, expected in CELLS:
        try:
            value = ast.literal_eval(cell) if cell else None
        except (ValueError, SyntaxError):
            value = None
        names = ([d["name"] for d in value if isinstance(d, dict) and "name" in d]
                 if isinstance(value, list) else [])
        assert names == expected


def test_lead_actors_character_rule(spark):
    # Invented cast list: A has character None, B has no key, C has '', D has 'x'.
    cast = ("[{'name': 'A', 'character': None}, {'name': 'B'}, "
            "{'name': 'C', 'character': ''}, {'name': 'D d', 'character': 'x'}]")
    df = spark.createDataFrame([(cast,), ("[]",), (None,)], "c string")
    got = [r.a for r in df.select(lead_actor_names(F.col("c")).alias("a")).collect()]
    assert got == [["A", "Dd"], [], []]


def test_directors_by_substring(spark):
    crew = ("[{'name': 'Ann Lee', 'job': 'Director'}, {'name': 'Bo', 'job': 'Art Direction'}, "
            "{'name': 'Cy\\xa0Di', 'job': 'Director of Photography'}, "
            "{'name': 'Ed', 'job': 'Casting Director'}, {'name': 'Fi', 'job': None}]")
    df = spark.createDataFrame([(crew,)], "c string")
    assert df.select(crew_directors(F.col("c")).alias("d")).first().d == ["AnnLee", "CyDi", "Ed"]


def test_words_tokens_and_ngrams(spark):
    text = "  Hello, world!\t--- don't a-b “q” "
    df = spark.createDataFrame([(text,)], "t string")
    words = df.select(strip_punctuation(split_words(F.col("t"))).alias("w")).first().w
    assert words == [w.strip(string.punctuation) for w in text.split()]
    doc = spark.createDataFrame([("Jean-LucO'Neil x_y a 42",)], "d string")
    assert doc.select(tokenize(F.col("d")).alias("t")).first().t == \
        ["jean", "luco", "neil", "x_y", "42"]
    genres = spark.createDataFrame([("Science Fiction Drama",), ("Drama",), ("",)], "d string")
    got = [r.t for r in genres.select(analyze_text(F.col("d"), 2).alias("t")).collect()]
    assert got == [["science", "fiction", "drama", "science fiction", "fiction drama"],
                   ["drama"], []]
    stops = spark.createDataFrame([("the very best of them all",)], "d string")
    assert stops.select(analyze_text(F.col("d")).alias("t")).first().t == ["best"]


def test_parse_id(spark):
    cases = [("862", 862), (" 862 ", 862), ("862.0", 862), ("0.065736", 0), ("-3.9", -3),
             ("1e3", 1000), ("nan", None), ("", None), ("2010-08-11", None), ("12d", None),
             ("/a/b.jpg", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.i for r in df.select(parse_id(F.col("s")).alias("i")).collect()]
    assert got == [e for _, e in cases]


def test_cells_that_are_no_literal_and_rare_escapes(spark):
    from pyspark.sql import functions as F

    from affinity.functions.literals import literal_names
    # Cells made up for this test, some deliberately broken.
    cells = {
        "[{'name': 'A'}] junk": [], "[{'name': 'A'}]]": [], "[{'name': 'A', 'p': null}]": [],
        "[{'name': 'A'},]": ["A"], r"[{'name': 'a\d'}]": [r"a\d"], r"[{'name': 'O\'B \xe9'}]": ["O'B é"],
    }
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = dict(rows.select("cell", literal_names(F.col("cell"))).collect())
    assert got == cells
