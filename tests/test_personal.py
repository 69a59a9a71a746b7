"""Recommendations for users and their backtest, against plain loops over all users."""

from __future__ import annotations

from collections import defaultdict

import pytest

from affinity import jobs
from affinity.plans import build as B

WEIGHTS = {"genres": 0.3, "crew": 0.2, "content": 0.4, "ratings": 0.1}


def plain_scores(edges: dict[str, list], weights: dict[str, float]) -> dict:
    scores = defaultdict(lambda: defaultdict(float))
    for signal, weight in weights.items():
        for a, b, score in edges[signal]:
            scores[a][b] += weight * score
            scores[b][a] += weight * score
    return scores


def plain_liked(rated: dict[int, float]) -> list[int]:
    mean = sum(rated.values()) / len(rated)
    return [t for t, r in rated.items() if round(r, 9) >= round(mean, 9)]


def plain_recommendations(users: dict, scores: dict) -> dict:
    best = {}
    for user, rated in users.items():
        totals = defaultdict(float)
        for seed in plain_liked(rated):
            for title, score in scores[seed].items():
                if title not in rated:
                    totals[title] += score
        best[user] = sorted(totals.items(), key=lambda x: (-round(x[1], 9), x[0]))[:20]
    return best


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    model = B.ensure_model(spark, odd_dir)
    edges = {s: [tuple(r) for r in e.collect()] for s, e in model.edges.items()}
    users = defaultdict(dict)
    for r in jobs.clean_ratings(spark, odd_dir).collect():
        users[r.user_id][r.tmdb_id] = r.rating
    return model, edges, users


def test_every_user_gets_the_best_unrated_titles(spark, odd_dir, tables):
    _, edges, users = tables
    want = plain_recommendations(users, plain_scores(edges, WEIGHTS))
    got = defaultdict(list)
    for r in sorted(jobs.recommend_for_users(spark, odd_dir).collect(), key=lambda r: r["rank"]):
        assert r["rank"] == len(got[r.user_id]) + 1 and r.tmdb_id not in users[r.user_id]
        got[r.user_id].append((r.tmdb_id, r.score))
    assert got.keys() == {u for u, titles in want.items() if titles}
    for user, titles in got.items():
        assert [t for t, _ in titles] == [t for t, _ in want[user]]
        assert [s for _, s in titles] == pytest.approx([s for _, s in want[user]])


def test_backtest_equals_a_plain_run_without_the_test_ratings(spark, odd_dir, tables):
    model, edges, users = tables
    times = defaultdict(lambda: float("-inf"))
    for r in jobs._sources(spark, odd_dir).ratings.where("rating is not null").collect():
        if r.rated_at:
            key = r.user_id, r.movie_id
            times[key] = max(times[key], r.rated_at.timestamp())
    tests = {u: max(plain_liked(rated), key=lambda t: (times[u, t], t))
             for u, rated in users.items() if len(rated) > 1}
    rest = {u: {t: r for t, r in rated.items() if tests.get(u) != t} for u, rated in users.items()}
    rows = [(u, t, r) for u, rated in rest.items() for t, r in rated.items()]
    kept = spark.createDataFrame(rows, "user_id long, tmdb_id long, rating double")
    edges = edges | {"ratings": [tuple(r) for r in B.rating_edges(kept, model.items).collect()]}
    got = {r.signal: r for r in jobs.backtest_recommendations(spark, odd_dir).collect()}
    assert len(got) == 5
    for signal, r in got.items():
        weights = WEIGHTS if signal == "combined" else {signal: 1.0}
        best = plain_recommendations(rest, plain_scores(edges, weights))
        ranks = [[t for t, _ in best[u]].index(t0) + 1 for u, t0 in tests.items()
                 if t0 in [t for t, _ in best[u]]]
        assert (r.users, r.hits) == (len(tests), len(ranks))
        assert r.hit_rate == pytest.approx(len(ranks) / len(tests))
        assert r.mean_reciprocal_rank == pytest.approx(sum(1 / x for x in ranks) / len(tests))
