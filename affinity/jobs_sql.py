"""Equivalent SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes the same rows as the job of the same name in
:mod:`affinity.jobs`, over the raw tables registered as views under their names
(``movie_catalog``, ``movie_links``, ``movie_keywords``, ``movie_credits``,
``movie_ratings``).  Text signals are left out: they need the Porter2 stemmer and
the Python-literal decoding, which SQL does not have.  Input order comes from
``row_number() OVER ()`` on the scan.
"""

from __future__ import annotations

# Title id text -> BIGINT: a decimal number with edge white space, truncated.
_PARSE_ID = (r"TRY_CAST(trunc(TRY_CAST(regexp_extract({col}, "
             r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))"
             r" AS BIGINT)")

_CATALOG = f"""
parsed AS (
    SELECT {_PARSE_ID.format(col='id')} AS tmdb_id, id, imdb_id, title, vote_count, vote_average,
           ord
    FROM (SELECT *, row_number() OVER () AS ord FROM movie_catalog)
    WHERE {_PARSE_ID.format(col='id')} IS NOT NULL
)"""

_CLEAN = _CATALOG + f""",
linked AS (
    SELECT * FROM parsed
    WHERE tmdb_id IN (SELECT {_PARSE_ID.format(col='tmdb_id')} FROM movie_links
                      WHERE {_PARSE_ID.format(col='tmdb_id')} IS NOT NULL)
),
deduped AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY imdb_id, tmdb_id ORDER BY ord) AS rn
        FROM linked)
    WHERE rn = 1
),
cleaned AS (
    SELECT tmdb_id, imdb_id, title, vote_count, vote_average, ord FROM deduped
    WHERE title IS NOT NULL AND title <> '' AND vote_count IS NOT NULL
      AND vote_average IS NOT NULL AND NOT isnan(vote_count) AND NOT isnan(vote_average)
),
priors AS (
    SELECT quantile_cont(vote_count, 0.9) AS m, avg(vote_average) AS c FROM cleaned
),
scored AS (
    SELECT cleaned.*, CASE WHEN vote_count >= m
                           THEN (vote_count * vote_average + m * c) / (vote_count + m) END
                      AS imdb_score
    FROM cleaned, priors
)"""

_RATINGS_DIRECT = _CLEAN + """,
rated AS (
    SELECT user_id, movie_id AS tmdb_id, rating FROM movie_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)
      AND movie_id IN (SELECT tmdb_id FROM cleaned)
),
clean_ratings AS (
    SELECT user_id, tmdb_id, avg(rating) AS rating FROM rated GROUP BY user_id, tmdb_id
)"""

_RATINGS_LINKED = _CLEAN + f""",
link_map AS (
    SELECT movie_id, {_PARSE_ID.format(col='tmdb_id')} AS tmdb_id FROM movie_links
    WHERE {_PARSE_ID.format(col='tmdb_id')} IS NOT NULL
),
rated AS (
    SELECT r.user_id, l.tmdb_id, r.rating FROM movie_ratings r JOIN link_map l USING (movie_id)
    WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)
      AND l.tmdb_id IN (SELECT tmdb_id FROM cleaned)
),
clean_ratings AS (
    SELECT user_id, tmdb_id, avg(rating) AS rating FROM rated GROUP BY user_id, tmdb_id
)"""

_ITEMS = """,
items AS (
    SELECT tmdb_id, title, imdb_score FROM (
        SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY ord) AS rn FROM scored
        WHERE tmdb_id IN (SELECT id FROM movie_keywords))
    WHERE rn = 1
)"""

_PEARSON = """,
pairs AS (
    SELECT a.tmdb_id AS movie1_id, b.tmdb_id AS movie2_id, count(*) AS co_raters,
           corr(a.rating, b.rating) AS r,
           var_pop(a.rating) AS va, var_pop(b.rating) AS vb
    FROM clean_ratings a JOIN clean_ratings b ON a.user_id = b.user_id AND a.tmdb_id < b.tmdb_id
    GROUP BY 1, 2
),
pearson AS (
    SELECT movie1_id, movie2_id, co_raters, greatest(-1.0, least(1.0, r)) AS similarity_score
    FROM pairs WHERE co_raters >= 7 AND va > 0 AND vb > 0 AND NOT isnan(r)
)"""

_RATING_EDGES = _PEARSON + _ITEMS + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movie1_id
                                 ORDER BY round_even(similarity_score * 1e9, 0) DESC, movie2_id)
           AS rk
    FROM pearson
    WHERE similarity_score > 0 AND round_even(similarity_score * 1e9, 0) / 1e9 >= 0.1
)
SELECT movie1_id, movie2_id,
       round_even(round_even(similarity_score * 1e9, 0) / 1e9 * 1000, 0) / 1000 AS similarity_score
FROM ranked
WHERE rk <= 150 AND movie1_id IN (SELECT tmdb_id FROM items)
  AND movie2_id IN (SELECT tmdb_id FROM items)
"""

LOAD_SOURCES_SQL = """
SELECT 'movie_catalog' AS source, count(*) AS row_count FROM movie_catalog
UNION ALL SELECT 'movie_links', count(*) FROM movie_links
UNION ALL SELECT 'movie_keywords', count(*) FROM movie_keywords
UNION ALL SELECT 'movie_credits', count(*) FROM movie_credits
UNION ALL SELECT 'movie_ratings', count(*) FROM movie_ratings
"""

CATALOG_ID_FREQUENCIES_SQL = f"WITH {_CATALOG}\n" + """
SELECT tmdb_id, count(*) AS row_count FROM parsed GROUP BY tmdb_id
"""

DUPLICATED_CATALOG_IDS_SQL = f"WITH {_CATALOG}\n" + """
SELECT tmdb_id, count(*) AS row_count FROM parsed GROUP BY tmdb_id HAVING count(*) >= 2
"""

DUPLICATE_CATALOG_ROWS_SQL = f"WITH {_CATALOG}\n" + """
SELECT tmdb_id, imdb_id, title, vote_count, vote_average FROM parsed
WHERE tmdb_id IN (SELECT tmdb_id FROM parsed GROUP BY tmdb_id HAVING count(*) >= 2)
"""

LOOKUP_MOVIE_SQL = f"WITH {_CATALOG}\n" + """
SELECT tmdb_id, imdb_id, title, vote_count, vote_average FROM parsed WHERE tmdb_id = 7
"""

CATALOG_PREVIEW_SQL = f"WITH {_CATALOG}\n" + """
SELECT CAST(row_number() OVER (ORDER BY tmdb_id, imdb_id NULLS LAST, ord) AS INTEGER) AS position,
       tmdb_id, imdb_id, title
FROM parsed ORDER BY tmdb_id, imdb_id NULLS LAST, ord LIMIT 100
"""

COERCE_CATALOG_IDS_SQL = f"WITH {_CATALOG}\n" + "SELECT tmdb_id, id FROM parsed"

COMPLETE_CATALOG_ROWS_SQL = f"WITH {_CATALOG}\n" + """
SELECT tmdb_id, title, vote_count, vote_average FROM parsed
WHERE title IS NOT NULL AND title <> '' AND vote_count IS NOT NULL AND vote_average IS NOT NULL
  AND NOT isnan(vote_count) AND NOT isnan(vote_average)
"""

LINKED_CATALOG_SQL = f"WITH {_CLEAN}\n" + "SELECT tmdb_id, imdb_id, title FROM linked"

DEDUPE_CATALOG_SQL = f"WITH {_CATALOG}\n" + """
SELECT tmdb_id, imdb_id, title, vote_count, vote_average FROM (
    SELECT *, row_number() OVER (PARTITION BY imdb_id, tmdb_id ORDER BY ord) AS rn FROM parsed)
WHERE rn = 1
"""

ORPHAN_LINKS_SQL = f"WITH {_CATALOG}\n" + f"""
SELECT movie_id, {_PARSE_ID.format(col='tmdb_id')} AS tmdb_id FROM movie_links
WHERE {_PARSE_ID.format(col='tmdb_id')} IS NOT NULL
  AND {_PARSE_ID.format(col='tmdb_id')} NOT IN (SELECT tmdb_id FROM parsed)
"""

MERGE_OVERVIEW_TEXT_SQL = """
SELECT id, coalesce(tagline, '') || ' ' || coalesce(overview, '') AS text FROM movie_catalog
"""

VOTE_PRIORS_SQL = f"WITH {_CLEAN}\n" + "SELECT m, c FROM priors"

WEIGHTED_RATING_SQL = f"WITH {_CLEAN}\n" + """
SELECT tmdb_id, vote_count, vote_average, imdb_score FROM scored
"""

MEAN_RATINGS_SQL = """
SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS n_ratings FROM movie_ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id, movie_id
"""

CLEAN_RATINGS_SQL = f"WITH {_RATINGS_DIRECT}\n" + "SELECT user_id, tmdb_id, rating FROM clean_ratings"

CLEAN_RATINGS_LINKED_SQL = f"WITH {_RATINGS_LINKED}\n" + \
    "SELECT user_id, tmdb_id, rating FROM clean_ratings"

ITEM_TABLE_SQL = f"WITH {_CLEAN}{_ITEMS}\n" + "SELECT tmdb_id, title, imdb_score FROM items"

ORPHAN_RATINGS_SQL = f"WITH {_CLEAN}\n" + """
SELECT r.movie_id, count(*) AS row_count,
       r.movie_id IN (SELECT movie_id FROM movie_links) AS linked
FROM movie_ratings r WHERE r.movie_id NOT IN (SELECT tmdb_id FROM cleaned)
GROUP BY r.movie_id
"""

TITLE_RATING_SUMMARY_SQL = f"WITH {_RATINGS_DIRECT}\n" + """
SELECT tmdb_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM rated GROUP BY tmdb_id
"""

ORPHAN_FEATURE_ROWS_SQL = f"WITH {_CLEAN}\n" + """
SELECT 'keywords' AS source, id, count(*) AS row_count FROM movie_keywords
WHERE id NOT IN (SELECT tmdb_id FROM cleaned) GROUP BY id
UNION ALL
SELECT 'credits', id, count(*) FROM movie_credits
WHERE id NOT IN (SELECT tmdb_id FROM cleaned) GROUP BY id
"""

RATING_ID_SPACE_CHECK_SQL = f"WITH {_RATINGS_LINKED}" + """,
direct AS (
    SELECT user_id, movie_id AS tmdb_id FROM movie_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND movie_id IN (SELECT tmdb_id FROM cleaned)
)
SELECT 'direct' AS mode, count(*) AS ratings, count(DISTINCT tmdb_id) AS titles,
       count(DISTINCT user_id) AS users FROM direct
UNION ALL
SELECT 'linked', count(*), count(DISTINCT tmdb_id), count(DISTINCT user_id) FROM rated
"""

RAW_PEARSON_PAIRS_SQL = f"WITH {_RATINGS_DIRECT}{_PEARSON}\n" + """
SELECT movie1_id, movie2_id, co_raters, similarity_score FROM pearson
"""

RATING_EDGES_SQL = f"WITH {_RATINGS_DIRECT}{_RATING_EDGES}"

RATING_EDGES_LINKED_SQL = f"WITH {_RATINGS_LINKED}{_RATING_EDGES}"
