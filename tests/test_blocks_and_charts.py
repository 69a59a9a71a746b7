"""Sparse matrix blocks and genre charts, against plain versions."""

from __future__ import annotations

from collections import defaultdict

from affinity import jobs
from affinity.plans.charts import genre_charts


def test_charts_equal_a_plain_version(spark, odd_dir):
    scores = {r.tmdb_id: r for r in jobs.item_table(spark, odd_dir).collect()}
    genres = {}
    for r in jobs.prepared(spark, odd_dir).movies.orderBy("_file", "_row").collect():
        genres.setdefault(r.tmdb_id, r.genres)
    want = defaultdict(list)
    for title, item in scores.items():
        for genre in set(genres[title]) if item.imdb_score is not None else ():
            want[genre].append((-round(item.imdb_score, 9), title))
    got = defaultdict(list)
    for r in sorted(jobs.genre_charts(spark, odd_dir).collect(), key=lambda r: r["rank"]):
        got[r.genre].append(r.tmdb_id)
        assert r["rank"] == len(got[r.genre]) and r.title == scores[r.tmdb_id].title
    assert got == {g: [t for _, t in sorted(rows)[:20]] for g, rows in want.items()}


def test_charts_take_the_first_row_and_break_ties_by_id(spark):
    titles = spark.createDataFrame(
        [(2, "b", 5.0, "[{'name': 'X'}, {'name': 'X'}]", "f", 0),
         (1, "a", 5.0, "[{'name': 'X'}]", "f", 1), (1, "a2", 9.0, "[{'name': 'Y'}]", "f", 2),
         (3, "c", None, "[{'name': 'X'}]", "f", 3), (4, "d", 8.0, "[{'name': 'X'}]", "f", 4)],
        "tmdb_id long, title string, imdb_score double, genres string, _file string, _row long")
    keywords = spark.createDataFrame([(1,), (2,), (3,)], "tmdb_id long")
    assert [tuple(r) for r in genre_charts(titles, keywords).orderBy("rank").collect()] == \
        [("X", 1, 1, "a", 5.0), ("X", 2, 2, "b", 5.0)]
