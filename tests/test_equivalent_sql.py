"""Each job that has equivalent SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from affinity import jobs, jobs_sql
from conftest import data_dir

TABLES = ("movie_catalog", "movie_links", "movie_keywords", "movie_credits", "movie_ratings")
SQL_JOBS = sorted(n[:-4].lower() for n in dir(jobs_sql) if n.endswith("_SQL"))


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    d = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    yield d, con
    con.close()


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, folder, name):
    d, con = folder
    sql = getattr(jobs_sql, f"{name.upper()}_SQL")
    expected = con.execute(sql).fetchall()
    df = getattr(jobs, name)(spark, d)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
