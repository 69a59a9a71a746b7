"""Audit and step queries against plain-Python versions on the dirty 'odd' tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import brute_force as BF
from affinity import jobs
from affinity.functions.porter2 import stem
from affinity.plans import build as B
from conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    d = data_dir("odd")
    raw = {t: BF.read(d, t) for t in ("movie_catalog", "movie_links", "movie_keywords",
                                      "movie_credits", "movie_ratings")}
    return d, raw, BF.build(d)


def _lists(df, key, col):
    return sorted((r[0], tuple(r[1])) for r in df[[key, col]].itertuples(index=False))


def test_decode_and_words(spark, odd):
    d, raw, _ = odd
    cat = raw["movie_catalog"]
    got = jobs.decode_genres(spark, d).toPandas()
    assert _lists(got, "id", "genre_names") == sorted(
        (i, tuple(BF.names(g))) for i, g in zip(cat["id"], cat["genres"]))
    got = jobs.overview_words(spark, d).toPandas()
    assert _lists(got, "id", "words") == sorted(
        (i, tuple(BF.overview_words(t, o))) for i, t, o in
        zip(cat["id"], cat["tagline"], cat["overview"]))


def test_credit_lists_and_records(spark, odd):
    d, raw, _ = odd
    cr = raw["movie_credits"]
    got = jobs.credit_directors(spark, d).toPandas()
    assert _lists(got, "id", "directors") == sorted(
        (i, tuple(BF.directors(c))) for i, c in zip(cr["id"], cr["crew"]))
    got = jobs.lead_actors(spark, d).toPandas()
    assert _lists(got, "id", "actors") == sorted(
        (i, tuple(BF.actors(c))) for i, c in zip(cr["id"], cr["cast"]))
    expected = []
    for i, cast, crew in zip(cr["id"], cr["cast"], cr["crew"]):
        for pos, rec in enumerate(BF.literal_list(cast) or []):
            if isinstance(rec, dict):
                ch = rec.get("character")
                expected.append((i, "cast", pos, rec.get("name"), None,
                                 None if ch is None else str(ch), "character" in rec))
        for pos, rec in enumerate(BF.literal_list(crew) or []):
            if isinstance(rec, dict):
                expected.append((i, "crew", pos, rec.get("name"), rec.get("job"), None, None))
    got = [tuple(r) for r in jobs.crew_entries(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_frequencies_pruning_and_stems(spark, odd):
    d, raw, ref = odd
    movies = ref["clean_movies"]
    kw = raw["movie_keywords"][raw["movie_keywords"]["id"].isin(set(movies["tmdb_id"]))]
    lists = [BF.names(k) for k in kw["keywords"]]
    counts = Counter(x for lst in lists for x in lst)
    got = {r.keyword: r.occurrences for r in jobs.keyword_frequencies(spark, d).collect()}
    assert got == dict(counts)
    pruned = sorted((i, tuple(l)) for i, l in zip(kw["id"], BF.prune(lists, counts)))
    assert _lists(jobs.prune_singleton_keywords(spark, d).toPandas(), "tmdb_id", "keywords") == pruned
    dirs = Counter(x for c in raw["movie_credits"]["crew"] for x in BF.directors(c))
    got = {r.director: r.occurrences for r in jobs.director_frequencies(spark, d).collect()}
    assert got == dict(dirs)
    cat = raw["movie_catalog"]
    tokens = {w for t, o in zip(cat["tagline"], cat["overview"]) for w in BF.overview_words(t, o)}
    tokens |= {x for _, l in pruned for x in l}
    got = {r.token: r.stem for r in jobs.stem_vocabulary(spark, d).collect()}
    assert got == {t: stem(t) for t in tokens}


def test_documents_terms_vocabulary_vectors(spark, odd):
    d, _, ref = odd
    f = ref["merge_features"]
    docs = jobs.signal_documents(spark, d).toPandas()
    for signal in ("genres", "crew", "content"):
        got = sorted(docs[docs.signal == signal][["tmdb_id", "document"]].itertuples(index=False))
        assert got == sorted(zip(f["tmdb_id"], BF.documents(f, signal)))
    content = BF.documents(f, "content")
    got = _lists(jobs.overview_terms(spark, d).toPandas(), "tmdb_id", "terms")
    assert got == sorted((i, tuple(BF.terms(doc))) for i, doc in zip(f["tmdb_id"], content))
    got = _lists(jobs.genre_ngrams(spark, d).toPandas(), "tmdb_id", "terms")
    assert got == sorted((i, tuple(BF.terms(doc, 2))) for i, doc in
                         zip(f["tmdb_id"], BF.documents(f, "genres")))
    vocab = jobs.signal_vocabulary(spark, d).toPandas()
    vectors = jobs.tfidf_vectors(spark, d).toPandas()
    for signal, (ng, mdf, _) in BF.SIGNALS.items():
        docs_s = BF.documents(f, signal)
        mat, terms, df, idf = BF.tfidf(docs_s, ng, mdf)
        v = vocab[vocab.signal == signal]
        assert dict(zip(v.term, v.df)) == df
        assert all(math.isclose(i, idf[t], abs_tol=1e-12) for t, i in zip(v.term, v.idf))
        expected = {}
        for row, (tid, doc) in enumerate(zip(f["tmdb_id"], docs_s)):
            for j in np.nonzero(mat[row])[0]:
                expected[(tid, doc, terms[j])] = mat[row, j]
        got = vectors[vectors.signal == signal]
        got = {(a, b, c): w for a, b, c, w in got[["tmdb_id", "document", "term", "weight"]]
               .itertuples(index=False)}
        assert set(got) == set(expected)
        assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_metadata_similarity(spark, odd):
    d, raw, ref = odd
    movies, kw = ref["clean_movies"], ref["clean_keywords"]
    cr = raw["movie_credits"]
    dirs = [BF.directors(c) for c in cr["crew"]]
    counts = Counter(x for lst in dirs for x in lst)
    credits = pd.DataFrame({"tmdb_id": cr["id"].values,
                            "actors": [BF.actors(c, 3, require_character=False) for c in cr["cast"]],
                            "director": [l * 3 for l in BF.prune(dirs, counts)]})
    credits = credits[credits["tmdb_id"].isin(set(movies["tmdb_id"]))]
    f = BF.merge_features(movies, kw, credits)
    docs = [" ".join([" ".join(o), " ".join(g), " ".join(k), " ".join(a), " ".join(r)])
            for o, g, k, a, r in zip(f["overview"], f["genres"], f["keywords"], f["actors"],
                                     f["director"])]
    f = f.assign(meta=docs)
    mat, *_ = BF.tfidf(docs, 2, 3)
    sims = mat @ mat.T
    ids = f["tmdb_id"].to_numpy()
    expected = {}
    for i in range(len(ids)):
        for j in range(i + 1, len(ids)):
            s = min(1.0, max(-1.0, sims[i, j]))
            if ids[i] != ids[j] and s > 0:
                key = (min(ids[i], ids[j]), max(ids[i], ids[j]))
                expected[key] = max(expected.get(key, -2.0), s)
    got = {(r.movie1_id, r.movie2_id): r.similarity_score
           for r in jobs.metadata_similarity(spark, d).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_model_audits(spark, odd):
    d, _, ref = odd
    edges = {"genres": ref["genres_edges"], "crew": ref["crew_edges"],
             "content": ref["content_edges"], "ratings": ref["rating_edges"]}
    deg = Counter()
    for signal, e in edges.items():
        for a, b in zip(e["movie1_id"], e["movie2_id"]):
            deg[(a, signal, 0)] += 1
            deg[(b, signal, 1)] += 1
    got = {(r.tmdb_id, r.signal): (r.as_first, r.as_second, r.degree)
           for r in jobs.item_degree(spark, d).collect()}
    keys = {(t, s) for t, s, _ in deg}
    assert got == {(t, s): (deg[(t, s, 0)], deg[(t, s, 1)], deg[(t, s, 0)] + deg[(t, s, 1)])
                   for t, s in keys}
    touched = {t for t, _ in keys}
    items = ref["item_table"]
    lonely = {r.tmdb_id for r in jobs.items_without_neighbors(spark, d).collect()}
    assert lonely == set(items["tmdb_id"]) - touched
    got = sorted((r.signal, r.neighbor_id, r.score) for r in jobs.seed_neighbors(spark, d).collect())
    exp = sorted((s, b if a == 7 else a, sc) for s, e in edges.items()
                 for a, b, sc in e[["movie1_id", "movie2_id", "similarity_score"]]
                 .itertuples(index=False) if 7 in (a, b))
    assert got == exp
    titles = [r.title for r in jobs.recommend_titles(spark, d).collect()]
    assert titles == list(BF.recommend(items, edges, 7)["title"])
    batch = jobs.recommend_for_all_items(spark, d).toPandas()
    for seed in (7, 13, int(items["tmdb_id"].iloc[0])):
        exp = BF.recommend(items, edges, seed)
        got = batch[batch.seed_id == seed].sort_values("rank")
        assert list(got.tmdb_id) == list(exp.tmdb_id)
        assert list(got["rank"]) == list(range(1, len(exp) + 1))


def test_profile_and_matrices(spark, odd):
    d, raw, ref = odd
    prof = {(r.table_name, r.column_name): (r.data_type, r.non_null, r.row_count)
            for r in jobs.table_profile(spark, d).collect()}
    for table, df in raw.items():
        for col in df.columns:
            assert prof[(table, col)][1:] == (int(df[col].notna().sum()), len(df))
    assert prof[("movie_ratings", "rating")][0] == "double"
    wide = jobs.wide_matrix(spark, d).toPandas().set_index("user_id")
    exp = ref["clean_ratings"].pivot_table(index="user_id", columns="tmdb_id", values="rating")
    exp.columns = [str(c) for c in exp.columns]
    assert sorted(wide.columns) == sorted(exp.columns)
    w, e = wide[exp.columns].sort_index(), exp.sort_index()
    assert np.allclose(w.fillna(-9).to_numpy(float), e.fillna(-9).to_numpy(float))
    back = {tuple(r) for r in jobs.wide_matrix_to_pairs(spark, d).collect()}
    stored = {tuple(r) for r in B.ensure_model(spark, d).edges["genres"].collect()}
    assert back == stored
