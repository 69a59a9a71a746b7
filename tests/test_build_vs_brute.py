"""The Spark jobs against the single-process brute-force build on real test tables."""

from __future__ import annotations

import numpy as np
import pytest

import brute_force as BF
from affinity import jobs


def _edge_map(df):
    return {(int(a), int(b)): float(s) for a, b, s in df[["movie1_id", "movie2_id",
                                                           "similarity_score"]].itertuples(index=False)}


def _same_edges(got, expected, tol=1e-9):
    g, e = _edge_map(got), _edge_map(expected)
    assert set(g) == set(e)
    assert all(abs(g[k] - e[k]) <= tol for k in g)


def _rows(df):
    return sorted(repr([list(x) if hasattr(x, "__len__") and not isinstance(x, str) else x
                        for x in r]) for r in df.values.tolist())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    from conftest import data_dir
    d = data_dir(request.param)
    return d, BF.build(d)


def test_clean_tables(spark, case):
    d, ref = case
    got = jobs.clean_movies(spark, d).toPandas()
    assert _rows(got.drop(columns=["imdb_score"])) == _rows(ref["clean_movies"].drop(columns=["imdb_score"]))
    assert _rows(jobs.clean_keywords(spark, d).toPandas()) == _rows(ref["clean_keywords"])
    assert _rows(jobs.clean_credits(spark, d).toPandas()) == _rows(ref["clean_credits"])
    r = jobs.clean_ratings(spark, d).toPandas().merge(ref["clean_ratings"], on=["user_id", "tmdb_id"],
                                                      how="outer", indicator=True)
    assert (r["_merge"] == "both").all() and np.allclose(r.rating_x, r.rating_y)


def test_item_table(spark, case):
    d, ref = case
    got = jobs.item_table(spark, d).toPandas().sort_values("tmdb_id").reset_index(drop=True)
    exp = ref["item_table"].sort_values("tmdb_id").reset_index(drop=True)
    assert list(got.tmdb_id) == list(exp.tmdb_id) and list(got.title) == list(exp.title)
    assert np.allclose(got.imdb_score.fillna(-1), exp.imdb_score.fillna(-1), atol=1e-9)


@pytest.mark.parametrize("job,key", [("genre_edges", "genres_edges"), ("crew_edges", "crew_edges"),
                                     ("content_edges", "content_edges"),
                                     ("rating_edges", "rating_edges")])
def test_final_edges(spark, case, job, key):
    d, ref = case
    _same_edges(getattr(jobs, job)(spark, d).toPandas(), ref[key])


def test_raw_pairs(spark, case):
    d, ref = case
    raw = jobs.raw_cosine_pairs(spark, d).toPandas()
    for signal in ("genres", "crew", "content"):
        _same_edges(raw[raw.signal == signal], ref[f"raw_{signal}"])
    got = jobs.raw_pearson_pairs(spark, d).toPandas()
    _same_edges(got, ref["raw_pearson"])


def test_recommendations(spark, case):
    d, ref = case
    edges = {"genres": ref["genres_edges"], "crew": ref["crew_edges"],
             "content": ref["content_edges"], "ratings": ref["rating_edges"]}
    for seed in (7, 13):
        got = jobs.recommend_similar(spark, d, seed).toPandas()
        exp = BF.recommend(ref["item_table"], edges, seed)
        assert list(got.tmdb_id) == list(exp.tmdb_id)
        assert np.allclose(got.combined_score.astype(float), exp.combined_score.astype(float),
                           atol=1e-9)
        sql = jobs.recommendation_table_function(spark, d, seed).toPandas()
        assert sorted(sql.tmdb_id) == sorted(got.tmdb_id)
