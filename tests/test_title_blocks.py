"""Pairs scored block against block equal those joined by their terms."""

from __future__ import annotations

from dataclasses import replace

import pytest

from affinity.config import DEFAULT_CONFIG
from affinity.operators import title_blocks as T
from affinity.operators.edges import top_k_neighbors
from affinity.operators.similarity import cosine_similarity_join
from affinity.operators.vectorize import vectorize

LARGE = replace(DEFAULT_CONFIG, direct_expansion_rows=0)


@pytest.fixture(scope="module")
def vectors(spark):
    # Invented documents: common words, copies, titles with two documents, an empty text.
    rows = [(i % 90, f"film story fam{i % 11} pair{i // 2} solo{i % 31}") for i in range(120)]
    return vectorize(spark.createDataFrame(rows + [(200, ""), (201, "film"), (202, "film")],
                                           "tmdb_id long, document string"))


def rounded(pairs):
    return sorted((a, b, round(s, 9)) for a, b, s in pairs.collect())


@pytest.mark.parametrize("min_score", [None, 0.1])
def test_blocks_give_every_pair_once(vectors, monkeypatch, min_score):
    monkeypatch.setattr(T, "ALL_ROWS", 40)
    monkeypatch.setattr(T, "ALL_COLUMNS", 30)
    monkeypatch.setattr(T, "COLUMNS", 25)
    want = cosine_similarity_join(vectors, min_score)
    assert rounded(T.cosine_pairs(vectors, min_score, config=LARGE)) == rounded(want)
    assert T.pair_count(vectors, min_score) == want.count()


def test_tasks_return_only_the_best_of_each_title(vectors, monkeypatch):
    want = top_k_neighbors(cosine_similarity_join(vectors, 0.1), 3)
    # In one block, a title's best are all that is returned: copies do not multiply the rows.
    assert rounded(T.cosine_pairs(vectors, 0.1, 3, LARGE)) == rounded(want)
    monkeypatch.setattr(T, "ROWS", 40)
    monkeypatch.setattr(T, "COLUMNS", 30)
    assert rounded(top_k_neighbors(T.cosine_pairs(vectors, 0.1, 3, LARGE), 3)) == rounded(want)


def test_partners_of_any_id(vectors, monkeypatch):
    monkeypatch.setattr(T, "ROWS", 40)
    monkeypatch.setattr(T, "COLUMNS", 30)
    pairs = cosine_similarity_join(vectors, None)
    both = pairs.union(pairs.select("movie2_id", "movie1_id", "similarity_score"))
    found = T.all_partners(T.title_vectors(vectors.weights, vectors.members), 4)
    assert rounded(top_k_neighbors(found, 4)) == rounded(top_k_neighbors(both, 4))


@pytest.mark.parametrize("per_batch", [7, 10_000])
def test_no_more_than_the_best_are_returned_however_many_blocks(spark, vectors, monkeypatch, per_batch):
    monkeypatch.setattr(T, "ROWS", 40)
    monkeypatch.setattr(T, "COLUMNS", 10)
    want = top_k_neighbors(cosine_similarity_join(vectors, 0.1), 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", per_batch)
    try:
        assert rounded(T.cosine_pairs(vectors, 0.1, 3, LARGE)) == rounded(want)
        assert T.pair_count(vectors, 0.1) == cosine_similarity_join(vectors, 0.1).count()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
