"""Physical-plan shape of the hot paths: pushdown, pruning, no Cartesian products,
group limits, and Python only where stemming needs it."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from affinity import jobs
from affinity.config import DEFAULT_CONFIG
from affinity.operators import similarity
from affinity.operators.similarity import document_pairs, pearson_similarity_join
from affinity.operators.vectorize import vectorize_signal
from conftest import data_dir


def _plan(df) -> str:
    return _explain(df, "simple")


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_recommend_pushes_the_seed_filter_into_the_scan(spark, folder):
    text = _explain(jobs.recommend_similar(spark, folder, 7), "formatted")
    assert "PushedFilters: [Or(EqualTo(movie1_id,7),EqualTo(movie2_id,7))]" in text
    assert "ReadSchema: struct<movie1_id:bigint,movie2_id:bigint,similarity_score:double>" in text


def test_pair_joins_have_no_cartesian_product(spark, folder):
    t = jobs.prepared(spark, folder)
    v = vectorize_signal(t.features, DEFAULT_CONFIG.signal("content"))
    for df in (document_pairs(v, 0.1), pearson_similarity_join(t.ratings)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_tasks_that_sum_rating_pairs_grow_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 50)
    ratings = spark.range(400).selectExpr("id % 20 as user_id", "id div 20 as tmdb_id",
                                          "double(id * id % 7) as rating")
    # 20 users with 20 titles each: 20 * 20 * 20 / 2 pairs.
    plan = _plan(pearson_similarity_join(ratings))
    assert re.search(r"hashpartitioning\(a#\w+, b#\w+, 80\), REPARTITION_BY_NUM", plan)


def test_top_k_uses_group_limit_and_no_python(spark, folder):
    t = jobs.prepared(spark, folder)
    from affinity.plans.build import text_edges
    plan = _plan(text_edges(t.features, t.items, "genres"))
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan


def test_python_runs_only_for_stemming(spark, folder):
    src = jobs._sources(spark, folder)
    from affinity.operators import cleaning as C
    stemmed = _plan(C.clean_movies(src.catalog, src.links))
    plain = _plan(C.clean_movies(src.catalog, src.links, stem=False))
    assert "ArrowEvalPython" in stemmed
    assert "EvalPython" not in plain


def test_credit_cells_are_decoded_once(spark, odd_dir):
    plan = jobs.prepared(spark, odd_dir).credits._jdf.queryExecution().toString()
    # Director counts and kept rows read the decoded names, not the cells.
    assert "from_json" not in plan
