"""Small inputs with answers worked out from the rules.

All inputs here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from affinity.operators import cleaning as C
from affinity.operators.edges import finalize_edges
from affinity.operators.similarity import blocked_self_pairs, cosine_similarity_join, pearson_similarity_join
from affinity.operators.vectorize import vectorize
from affinity.plans.build import Model


def test_weighted_rating(spark):
    items = spark.createDataFrame([(i, float(v), float(r)) for i, (v, r) in
                                   enumerate([(10, 5), (20, 6), (30, 7), (40, 8), (100, 9)])],
                                  "tmdb_id long, vote_count double, vote_average double")
    pri = C.vote_priors(items).first()
    assert pri.m == pytest.approx(76.0) and pri.c == pytest.approx(7.0)
    got = {r.tmdb_id: r.imdb_score for r in C.weighted_rating(items).collect()}
    assert got[4] == pytest.approx(8.136364, abs=1e-6)
    assert [got[i] for i in range(4)] == [None] * 4


def _vectors(spark):
    rows = spark.createDataFrame([(1, "red red blue"), (2, "red blue"), (3, "red green"),
                                  (4, "green violet"), (5, "")], "tmdb_id long, document string")
    return vectorize(rows, ngram_max=1, min_df=2, stop_words=())


def test_tfidf_weights(spark):
    v = _vectors(spark)
    idf = {r.term: r.idf for r in v.vocabulary.collect()}
    assert idf == pytest.approx({"red": 1.405465, "blue": 1.693147, "green": 1.693147}, abs=1e-6)
    w = {(r.tmdb_id, r.term): r.weight for r in v.weights.join(v.members, "doc").collect()}
    assert w == pytest.approx({(1, "red"): 0.856606, (1, "blue"): 0.515971,
                               (2, "red"): 0.638711, (2, "blue"): 0.769447,
                               (3, "red"): 0.638711, (3, "green"): 0.769447,
                               (4, "green"): 1.0}, abs=1e-6)


@pytest.mark.parametrize("block_rows", [1, 2, 2048])
def test_cosine_pairs(spark, block_rows):
    got = {(r.movie1_id, r.movie2_id): r.similarity_score
           for r in cosine_similarity_join(_vectors(spark), 0.1, block_rows).collect()}
    assert got == pytest.approx({(1, 2): 0.944136, (1, 3): 0.547123, (2, 3): 0.407951,
                                 (3, 4): 0.769447}, abs=1e-6)


def test_blocked_pairs_are_exact(spark):
    # One hot group of 40 members and a few small groups; every pair once.
    rows = [("hot", m, float(m)) for m in range(40)] + [("g1", 1, 1.0), ("g1", 2, 2.0), ("g2", 5, 5.0)]
    df = spark.createDataFrame(rows, "g string, m long, v double")
    sizes = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    postings = df.join(sizes, "g")
    for block_rows in (3, 7, 1000):
        pairs = blocked_self_pairs(postings, "g", "m", ["v"], F.col("n"), block_rows).collect()
        got = sorted((p.a, p.b) for p in pairs)
        expected = sorted([(a, b) for a in range(40) for b in range(a + 1, 40)] + [(1, 2)])
        assert got == expected


def test_pearson(spark):
    series = {1: [1, 2, 3, 4, 5, 4, 3], 2: [2, 2, 3, 5, 4, 4, 2], 3: [5, 4, 3, 2, 1, 2, 3],
              4: [3] * 7, 5: [1, 2, 3, 4, 5, 4, None]}
    rows = [(u + 1, item, float(v)) for item, vals in series.items()
            for u, v in enumerate(vals) if v is not None]
    ratings = spark.createDataFrame(rows, "user_id long, tmdb_id long, rating double")
    for block_rows in (2, 2048):
        got = {(r.movie1_id, r.movie2_id): (r.co_raters, r.similarity_score)
               for r in pearson_similarity_join(ratings, 7, block_rows=block_rows).collect()}
        assert got[(1, 2)][0] == 7 and got[(1, 2)][1] == pytest.approx(0.801235, abs=1e-6)
        assert got[(1, 3)][1] == pytest.approx(-1.0)
        assert not any(4 in k or 5 in k for k in got)


def _model(spark):
    items = spark.createDataFrame([(i, f"T{i}", None) for i in range(1, 6)],
                                  "tmdb_id long, title string, imdb_score double")
    schema = "movie1_id long, movie2_id long, similarity_score double"
    edges = {
        "genres": spark.createDataFrame([(1, 2, 1.0), (2, 3, 0.5), (1, 3, 0.9)], schema),
        "crew": spark.createDataFrame([(2, 3, 0.8)], schema),
        "content": spark.createDataFrame([(1, 2, 0.25), (2, 4, 0.6)], schema),
        "ratings": spark.createDataFrame([(2, 4, 0.9), (2, 5, None)], schema),
    }
    return Model(items, edges, "")


def test_finalize_edges(spark):
    items = spark.createDataFrame([(i,) for i in range(1, 5)], "tmdb_id long")
    edges = spark.createDataFrame(
        [(1, 2, 0.8), (2, 1, 0.9), (1, 3, 0.7), (2, 9, 0.6), (2, 3, 0.5), (3, 4, 0.1),
         (1, 4, 0.0999)], "movie1_id long, movie2_id long, similarity_score double")
    got = sorted(tuple(r) for r in finalize_edges(edges, items, k=1).collect())
    assert got == [(1, 2, 0.9), (3, 4, 0.1)]


def test_prune_singletons(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["c", "d"]), (3, ["d"]), (4, ["e"])],
                               "k long, xs array<string>")
    got = {r.k: r.xs for r in C.prune_singletons(df, "xs", ["k"]).collect()}
    assert got == {1: ["a", "a"], 2: ["d"], 3: ["d"], 4: []}


def test_rounding_half_even_on_scaled_double(spark):
    from affinity.functions.scores import round_scores
    df = spark.createDataFrame([(0.5015,), (0.1875,), (0.18749999999999997,), (0.0005,)],
                               "s double")
    got = [r.r for r in df.select(round_scores(F.col("s")).alias("r")).collect()]
    assert got == [0.501, 0.188, 0.188, 0.0]


@pytest.mark.parametrize("values", [
    [5.0], [1.0, 2.0], [3.0, 3.0, 3.0, 1.0], [10.0, 20.0, 30.0, 40.0, 100.0],
    [float(x % 17) for x in range(1000)] + [float("nan"), None],
    [0.1 * x for x in range(37)],
])
@pytest.mark.parametrize("q", [0.0, 0.5, 0.9, 0.95, 1.0])
def test_exact_quantile_matches_numpy(spark, values, q):
    import numpy as np
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = [v for v in values if v is not None and v == v]
    expected = float(np.quantile(clean, q))
    for local in (None, 0):  # the read-whole histogram and the distributed running count
        got = C.exact_quantile(df, "x", q, max_local_values=local)
        assert got == pytest.approx(expected, rel=0, abs=1e-12)
