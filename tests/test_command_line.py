"""The command-line entry runs jobs by name."""

from __future__ import annotations

import contextlib
import io

from affinity.__main__ import _job_names, main
from conftest import data_dir


def test_job_names_are_dataframe_jobs():
    names = _job_names()
    assert "recommend_similar" in names and "lookup_movie" in names
    assert "prepared" not in names and "entry" in names


def test_runs_a_job_by_name(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["job", "lookup_movie", data_dir("sf0.001"), "--rows", "5"])
    text = out.getvalue()
    assert "tmdb_id" in text and "|7 " in text
