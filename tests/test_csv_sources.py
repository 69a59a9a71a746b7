"""The CSV reader (the public dataset's file and column names) gives the same
cleaned tables as the Parquet reader."""

from __future__ import annotations

import tempfile

import pandas as pd

from affinity.operators import cleaning as C
from affinity.sources.raw import MISSING_WORDS, read_sources, read_table
from conftest import data_dir


def _write_csv_copy(src: str) -> str:
    out = tempfile.mkdtemp(prefix="affinity-csv-")
    def read(table: str) -> pd.DataFrame:
        return pd.read_parquet(f"{src}/{table}.parquet")

    read("movie_catalog").to_csv(f"{out}/movies_metadata.csv", index=False)
    read("movie_links").rename(columns={"movie_id": "movieId", "imdb_id": "imdbId",
                                        "tmdb_id": "tmdbId"}).to_csv(f"{out}/links_small.csv",
                                                                     index=False)
    read("movie_keywords").to_csv(f"{out}/keywords.csv", index=False)
    read("movie_credits").to_csv(f"{out}/credits.csv", index=False)
    ratings = read("movie_ratings")
    seconds = ratings["rated_at"].astype("int64") // 10**9
    ratings["rated_at"] = seconds.astype("Int64").where(ratings["rated_at"].notna())
    ratings.rename(columns={"user_id": "userId", "movie_id": "movieId",
                            "rated_at": "timestamp"}).to_csv(f"{out}/ratings_small.csv", index=False)
    return out


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_csv_and_parquet_clean_alike(spark):
    src = data_dir("odd")
    pq = read_sources(spark, src)
    csv = read_sources(spark, _write_csv_copy(src), fmt="csv")
    assert csv.catalog.count() == pq.catalog.count()
    assert csv.ratings.where("rated_at IS NOT NULL").count() == \
        pq.ratings.where("rated_at IS NOT NULL").count()
    cols = ["tmdb_id", "title", "genres", "overview"]
    # In the CSV files these words stand for a missing value, also where they are a title.
    catalog = pq.catalog.replace(list(MISSING_WORDS), None)
    m_pq = C.clean_movies(catalog, pq.links, stem=False)
    m_csv = C.clean_movies(csv.catalog, csv.links, stem=False)
    assert _rows(m_pq.select(*cols)) == _rows(m_csv.select(*cols))
    k_pq = C.clean_keywords(pq.keywords, m_pq, stem=False).select("tmdb_id", "keywords")
    k_csv = C.clean_keywords(csv.keywords, m_csv, stem=False).select("tmdb_id", "keywords")
    assert _rows(k_pq) == _rows(k_csv)
    c_pq = C.clean_credits(pq.credits, m_pq).select("tmdb_id", "actors", "director")
    c_csv = C.clean_credits(csv.credits, m_csv).select("tmdb_id", "actors", "director")
    assert _rows(c_pq) == _rows(c_csv)
    assert _rows(C.clean_ratings(pq.ratings, m_pq)) == _rows(C.clean_ratings(csv.ratings, m_csv))


def test_csv_cells_come_back_unchanged(spark):
    # Invented titles: words for a missing value, edge spaces, quotes, backslashes, line breaks.
    titles = ["NA", " NA", "na", "null", "", "a,b", '"q" and \\"', "\\N", "one\ntwo\r\nthree", " x "]
    folder = tempfile.mkdtemp(prefix="affinity-csv-")
    frame = pd.DataFrame({"id": range(len(titles)), "title": titles})
    for c in ("imdb_id", "genres", "tagline", "overview", "vote_count", "vote_average"):
        frame[c] = "1"
    frame.to_csv(f"{folder}/movies_metadata.csv", index=False, lineterminator="\n")
    rows = read_table(spark, f"{folder}/movies_metadata.csv", "movie_catalog", "csv") \
        .orderBy("_row").collect()
    assert [r.title for r in rows] == [None if t in ("NA", "null", "") else t for t in titles]
