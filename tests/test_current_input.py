"""Jobs follow the raw tables as they are now and open only those they need."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from affinity import jobs


@pytest.fixture
def folder(small_dir, tmp_path):
    """A copy of the tables that a test may change."""
    copy = tmp_path / "tables"
    copy.mkdir()
    for name in ("catalog", "links", "keywords", "credits", "ratings"):
        source = os.path.join(small_dir, f"movie_{name}.parquet")
        if os.path.isdir(source):
            shutil.copytree(source, copy / f"movie_{name}.parquet")
        else:
            shutil.copyfile(source, copy / f"movie_{name}.parquet")
    return copy


def test_results_change_with_the_catalogue(spark, folder):
    def sizes():
        return [job(spark, str(folder)).count()
                for job in (jobs.item_table, jobs.clean_ratings, jobs.genre_edges)]

    before = sizes()
    catalog = pq.read_table(folder / "movie_catalog.parquet")
    (folder / "movie_catalog.parquet").unlink()
    pq.write_table(catalog.slice(0, catalog.num_rows // 2), folder / "movie_catalog.parquet")
    spark.catalog.refreshByPath(str(folder))
    assert all(after < old for after, old in zip(sizes(), before))


def test_unneeded_tables_may_be_absent_and_no_model_is_built(spark, folder, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a cleaning job built the model")

    monkeypatch.setattr(jobs.B, "build_model", refuse)
    (folder / "movie_credits.parquet").unlink()
    assert jobs.clean_keywords(spark, str(folder)).count() > 0
    (folder / "movie_keywords.parquet").unlink()
    assert jobs.clean_ratings(spark, str(folder)).count() > 0
    assert jobs.catalog_preview(spark, str(folder)).count() > 0
