"""Approximate variants, sinks, streaming restarts and invariance to partitioning."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from affinity import jobs
from affinity.config import DEFAULT_CONFIG, EDGE_TABLES, ITEM_TABLE
from affinity.operators import cleaning as C
from affinity.operators.similarity import cosine_similarity_join, pearson_similarity_join
from affinity.operators.vectorize import vectorize_signal
from affinity.plans import build as B
from affinity.streaming import ratings as S
from conftest import data_dir


@pytest.fixture(scope="module")
def mid_dir():
    return data_dir("sf0.01")


def test_approx_vote_priors_rank_bound(spark, mid_dir):
    src = jobs._sources(spark, mid_dir)
    rows = C.filter_catalog(src.catalog, src.links)
    m = jobs.approx_vote_priors(spark, mid_dir).first()
    exact = jobs.vote_priors(spark, mid_dir).first()
    assert m.c == pytest.approx(exact.c)
    shares = rows.agg(F.avg((F.col("vote_count") <= m.m).cast("double")).alias("le"),
                      F.avg((F.col("vote_count") < m.m).cast("double")).alias("lt")).first()
    assert 0.89 <= shares.le <= 0.91 or shares.lt <= 0.9 <= shares.le
    assert shares.lt <= 0.91
    assert rows.where(F.col("vote_count") == m.m).count() > 0


def test_approx_content_pairs_exact_scores_and_recall(spark, mid_dir):
    approx = {(r.movie1_id, r.movie2_id): r.similarity_score
              for r in jobs.approx_content_edges(spark, mid_dir).collect()}
    raw = {(r.movie1_id, r.movie2_id): r.similarity_score
           for r in jobs.raw_cosine_pairs(spark, mid_dir).where("signal = 'content'").collect()}
    assert set(approx) <= set(raw)
    assert all(abs(approx[k] - raw[k]) < 1e-12 for k in approx)
    strong = [k for k, s in raw.items() if s >= 0.5]
    assert sum(k in approx for k in strong) >= 0.9 * len(strong)
    assert len(approx) >= 0.7 * len(raw)


def test_pairs_do_not_depend_on_blocking(spark, mid_dir):
    t = jobs.prepared(spark, mid_dir)
    vectors = vectorize_signal(t.features, DEFAULT_CONFIG.signal("genres"))
    whole = {tuple(r) for r in cosine_similarity_join(vectors, 0.1, 1 << 20).collect()}
    split = {tuple(r) for r in cosine_similarity_join(vectors, 0.1, 8).collect()}
    assert {k[:2] for k in whole} == {k[:2] for k in split}
    w = {k[:2]: k[2] for k in whole}
    assert all(abs(w[k[:2]] - k[2]) < 1e-12 for k in split)
    p1 = {tuple(r) for r in pearson_similarity_join(t.ratings, 7, block_rows=1 << 20).collect()}
    p2 = {tuple(r) for r in pearson_similarity_join(t.ratings.repartition(3), 7,
                                                     block_rows=16).collect()}
    assert {k[:3] for k in p1} == {k[:3] for k in p2}


def test_final_edge_properties(spark, mid_dir):
    items = {r.tmdb_id for r in jobs.item_table(spark, mid_dir).collect()}
    model = B.ensure_model(spark, mid_dir)
    ks = {s.name: s.k for s in DEFAULT_CONFIG.signals} | {"ratings": DEFAULT_CONFIG.rating_k}
    for signal, e in model.edges.items():
        rows = e.collect()
        pairs = [(r.movie1_id, r.movie2_id) for r in rows]
        assert len(pairs) == len(set(pairs))
        assert all(a < b and a in items and b in items for a, b in pairs)
        assert all(0.1 <= r.similarity_score <= 1.0 for r in rows)
        per_first = e.groupBy("movie1_id").count().agg(F.max("count")).first()[0] or 0
        assert per_first <= ks[signal]


def test_publish_serving_tables(spark, mid_dir):
    counts = {r.table_name: r.row_count for r in jobs.publish_serving_tables(spark, mid_dir).collect()}
    model = B.ensure_model(spark, mid_dir)
    assert counts[ITEM_TABLE] == model.items.count()
    for s, t in EDGE_TABLES.items():
        assert counts[t] == model.edges[s].count()


def test_stream_restart_does_not_double_count(spark, mid_dir):
    t = jobs.prepared(spark, mid_dir)
    work = tempfile.mkdtemp(prefix="affinity-stream-")
    path = f"{mid_dir}/movie_ratings.parquet"
    first = S.run_ratings_ingest(spark, path, t.movies, f"{work}/out", f"{work}/ckpt")
    again = S.run_ratings_ingest(spark, path, t.movies, f"{work}/out", f"{work}/ckpt")
    batch = t.ratings
    for got in (first, again):
        assert got.count() == batch.count()
        diff = got.join(batch.withColumnRenamed("rating", "b"), ["user_id", "tmdb_id"]) \
            .where(F.abs(F.col("rating") - F.col("b")) > 1e-12).count()
        assert diff == 0


def test_stream_rating_edges_equal_batch(spark, mid_dir):
    got = {tuple(r) for r in jobs.stream_rating_edges(spark, mid_dir).collect()}
    expected = {tuple(r) for r in jobs.rating_edges(spark, mid_dir).collect()}
    assert got == expected


def _top(df, k):
    from affinity.operators.edges import top_k_neighbors
    return {(r.movie1_id, r.movie2_id, round(r.similarity_score, 12))
            for r in top_k_neighbors(df, k).collect()}


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_k_expansion_equals_full_expansion(spark, mid_dir, k):
    from affinity.operators.similarity import (document_pairs, expand_document_pairs,
                                               expand_document_pairs_top_k)
    t = jobs.prepared(spark, mid_dir)
    v = vectorize_signal(t.features, DEFAULT_CONFIG.signal("genres"))
    dp = document_pairs(v, 0.1)
    assert _top(expand_document_pairs_top_k(dp, v.members, k), k) == \
        _top(expand_document_pairs(dp, v.members), k)


def test_top_k_expansion_with_titles_in_several_documents(spark):
    from affinity.operators.similarity import expand_document_pairs, expand_document_pairs_top_k
    # Made-up documents 1-3: titles 10-19 share document 1; 12 and 15 also hold 2 or 3.
    members = spark.createDataFrame(
        [(1, t) for t in range(10, 20)] + [(2, 12), (2, 30), (2, 5), (3, 15), (3, 1), (3, 40)],
        "doc long, tmdb_id long")
    dpairs = spark.createDataFrame(
        [(1, 1, 0.5), (2, 2, 1.0), (1, 2, 0.7), (1, 3, 0.9), (3, 3, 0.2), (2, 3, 0.3)],
        "a long, b long, score double")
    for k in (1, 2, 4):
        assert _top(expand_document_pairs_top_k(dpairs, members, k), k) == \
            _top(expand_document_pairs(dpairs, members), k)


def test_text_edges_same_on_both_expansion_paths(spark, mid_dir):
    from dataclasses import replace
    t = jobs.prepared(spark, mid_dir)
    pruned_cfg = replace(DEFAULT_CONFIG, direct_expansion_rows=0)
    for signal in ("genres", "crew"):
        direct = {tuple(r) for r in B.text_edges(t.features, t.items, signal).collect()}
        pruned = {tuple(r) for r in B.text_edges(t.features, t.items, signal, pruned_cfg).collect()}
        assert direct == pruned


def test_rebuild_replaces_the_model_as_a_whole(spark):
    from affinity.sources.raw import read_sources
    d = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="affinity-model-")
    first = B.build_model(spark, read_sources(spark, d), root)
    # A run stopped before its commit: tables written, never made current.
    first.items.limit(1).write.parquet(f"{root}/run-9999999999999-stopped/{ITEM_TABLE}")
    second = B.build_model(spark, read_sources(spark, d), root)
    current = B.load_model(spark, root)
    assert current.path == second.path != first.path
    for s in EDGE_TABLES:
        a = {tuple(r) for r in first.edges[s].collect()}
        assert a == {tuple(r) for r in current.edges[s].collect()}
    assert current.items.count() == first.items.count()


def test_many_small_rating_files_are_one_batch(spark, odd_dir, tmp_path):
    t = jobs.prepared(spark, odd_dir)
    files, out = str(tmp_path / "ratings"), str(tmp_path / "out")
    spark.read.parquet(f"{odd_dir}/movie_ratings.parquet").repartition(5).write.parquet(files)
    got = S.run_ratings_ingest(spark, files, t.ids, out, str(tmp_path / "progress"))
    assert got.count() == t.ratings.count()
    assert S.versions.committed(spark, out, "updates").count() == 1
