"""Charts: the best-rated titles of each genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.literals import literal_names
from affinity.functions.scores import at_precision
from affinity.operators.cleaning import dedupe_first, restrict_to_keys
from affinity.sources.raw import ORDER_COLUMNS


def genre_charts(titles: DataFrame, keywords: DataFrame, n: int = 20) -> DataFrame:
    """genre, rank, tmdb_id, title, imdb_score: the ``n`` best titles of each genre.

    ``titles`` are the filtered catalogue rows with their vote-weighted score.  The first
    row of an id speaks for it, and only titles with a row in ``keywords`` count, as in the
    item table.  Titles without a score are left out; a name listed twice counts once.
    Each map task keeps its own ``n`` best of a genre before the shuffle.
    """
    known = restrict_to_keys(titles, keywords, "tmdb_id")
    first = dedupe_first(known.select("tmdb_id", "title", "imdb_score", "genres", *ORDER_COLUMNS),
                         ["tmdb_id"]).where(F.col("imdb_score").isNotNull())
    listed = first.select(F.explode(F.array_distinct(literal_names(F.col("genres")))).alias("genre"),
                          "tmdb_id", "title", "imdb_score")
    best = Window.partitionBy("genre").orderBy(at_precision(F.col("imdb_score")).desc(), "tmdb_id")
    return (listed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("genre", "rank", "tmdb_id", "title", "imdb_score"))
